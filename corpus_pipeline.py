"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage consumes the output of the previous one. All but the last only filter rows, so extra
columns pass through and empty input yields empty output. Each result is materialised before the
next stage reads it, so losing an executor never recomputes an earlier stage.

Run as a script to write the final sequences: ``corpus_pipeline.py --data FOLDER --out FOLDER``.
"""

import argparse
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from pacewatch.llm.decontamination import drop_contaminated
from pacewatch.llm.language_id import filter_by_language, train_identifier
from pacewatch.llm.packing import assemble_sequences, pack_documents
from pacewatch.llm.quality import filter_by_quality
from pacewatch.llm.queries import PACKING_END_ID, read_corpus_table, word_encoder
from pacewatch.llm.simhash import drop_near_duplicates
from pacewatch.session import create_session
from pacewatch.sources.scratch import materialize_to_parquet


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short or fail the prose quality heuristics."""
    return filter_by_quality(docs)


def require_known_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop texts in unknown languages.

    Classification uses only the text, so a document without ``lang`` can still be kept. If no
    document is labelled, there is no training data and the input is returned unchanged.
    """
    identifier = train_identifier(docs)
    return filter_by_language(docs, identifier) if identifier.languages else docs


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token ids and pack them into evenly mixed sequences."""
    # Earlier stages have grown the executor heaps, leaving less memory for Python workers.
    return pack_documents(docs, replace(word_encoder(PACKING_END_ID), frugal=True))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("language_id", require_known_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_overlap),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Clean a corpus and write it as training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder of documents and benchmark"
    )
    parser.add_argument("--out", required=True, help="a new folder")
    parser.add_argument("--pad-id", type=int, default=PACKING_END_ID)
    args = parser.parse_args(arguments)
    chunks = run(spark or create_session(), args.data)
    assemble_sequences(chunks, args.pad_id).write.parquet(args.out)


if __name__ == "__main__":
    main()
