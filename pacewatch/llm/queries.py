"""Queries that run each operator with its production settings on the tables in a directory.

The tables are ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text) and
``pages`` (page_id, url, html). Large outputs are reduced to checksums so runs can be compared.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from pacewatch.llm.decontamination import find_contamination
from pacewatch.llm.encoding import TextEncoder, ids_crc32
from pacewatch.llm.language_id import identify_language, train_identifier
from pacewatch.llm.lm.scoring import score_documents
from pacewatch.llm.lm.training import train_model
from pacewatch.llm.packing import pack_documents
from pacewatch.llm.quality import BASE_RULES, assess_quality
from pacewatch.llm.simhash import near_duplicate_groups
from pacewatch.llm.token_counts import count_tokens, sentencepiece_vocabulary
from pacewatch.llm.token_store import read_token_store, write_token_store
from pacewatch.llm.warc.pages import read_pages, write_pages
from pacewatch.llm.workers import tokenizer_path
from pacewatch.sources.scratch import new_scratch_path

STORE_END_ID = 1
PACKING_END_ID = 2

_ALPHANUMERIC_WORDS = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_encoder(end_id: int) -> TextEncoder:
    """Load the tokenizer used to store and pack the corpus."""
    return TextEncoder.from_file(
        tokenizer_path("word_bpe_49k.json"), end_id, by_word=True
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's greedy WordPiece tokens, for sizing a training run."""
    vocabulary = sentencepiece_vocabulary(tokenizer_path("piece_bpe_32k.model"))
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), vocabulary)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and flag contamination."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = f"""
WITH items AS (SELECT CAST(item_id AS VARCHAR) AS item_id, {_ALPHANUMERIC_WORDS} FROM benchmark),
texts AS MATERIALIZED (SELECT doc_id, {_ALPHANUMERIC_WORDS} FROM documents),
windows AS MATERIALIZED (
    SELECT item_id, words[start:start + 12] AS run
    FROM items, generate_series(1, greatest(len(words) - 12, 1)) starts(start)
    WHERE len(words) > 0),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + len(run))) AS place
    FROM (SELECT doc_id, start, words[start:start + size - 1] AS run
          FROM (SELECT *, generate_subscripts(words, 1) AS start FROM texts),
               (SELECT DISTINCT len(run) AS size FROM windows))
    JOIN windows USING (run))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter out of training for evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, folds=4)
    predictions = identify_language(
        documents, train_identifier(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token ids and return each document's offset, length and checksum."""
    path = new_scratch_path(spark, "token-store")
    documents = read_corpus_table(spark, data_dir, "documents")
    write_token_store(documents, path, word_encoder(STORE_END_ID))
    stored = read_token_store(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with an n-gram model trained on the corpus, with a fifth held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, folds=5)
    model = train_model(
        documents.filter(~held_out), new_scratch_path(spark, "ngram-model")
    )
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic counts, whether it passes, and which quality rules it fails."""
    assessed = assess_quality(read_corpus_table(spark, data_dir, "documents"))
    base_metrics = lit([rule.measure for rule in BASE_RULES])
    return assessed.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_metrics).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, then read back each page's record metadata."""
    path = new_scratch_path(spark, "page-archive")
    write_pages(read_corpus_table(spark, data_dir, "pages"), path, min_revisit_bytes=0)
    archived = read_pages(spark, path)
    return archived.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences matching the corpus's source mix and return piece positions."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(documents, word_encoder(PACKING_END_ID)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def _in_fold(fold: int, folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
