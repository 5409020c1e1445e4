"""Detect benchmark contamination in training documents by winnowing, using only Spark built-ins.

Based on Schleimer, Wilkerson and Aiken, "Winnowing" (SIGMOD 2003). The fingerprint of a word
sequence is the minimum hash of its k-grams. Identical sequences have the same fingerprint and
adjacent ones usually share theirs, so a document emits only about one fingerprint per five words
with no false negatives. Each fingerprint that matches the benchmark is expanded into candidate
windows, which are compared word for word. Hash collisions therefore cannot cause false positives.

Both joins match at most one benchmark row per join key, so a phrase shared by many documents and
items does not cause fan-out. The documents are scanned once.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode_outer,
    flatten,
    get,
    inline_outer,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pacewatch.llm.expressions import (
    NOT_ALPHANUMERIC,
    let,
    split_lowercase_words,
    window_starts,
)
from pacewatch.operators.sizing import broadcast_if_small, materialise_lookup_table
from pacewatch.sources.scratch import materialize_to_parquet

WINDOW_WORDS = 13
GRAM_WORDS = 5
CONTAMINATED_PERCENT = 5

# About twenty million words of benchmark text. A larger index uses a shuffle join.
MAX_BROADCAST_FINGERPRINTS = 4_000_000

# A k-gram's hash ends in the low bits of its position, to distinguish nearby identical k-grams.
_PLACE_BITS = 8


class _WinnowingConfig(NamedTuple):
    """Winnowing parameters that detect every shared sequence of at least ``reach`` words."""

    reach: int
    gram_words: int

    @property
    def span(self) -> int:
        """The number of consecutive k-grams from which one fingerprint is selected."""
        return self.reach - self.gram_words + 1

    def grams(self, words: Column) -> Column:
        """Return the hash of the k-gram starting at each word."""

        def hash_gram(word: Column, position: Column) -> Column:
            next_words = (
                get(words, position + offset) for offset in range(1, self.gram_words)
            )
            gram_hash = shiftleft(
                xxhash64(lit(self.reach), word, *next_words), _PLACE_BITS
            )
            return gram_hash.bitwiseOR(position.bitwiseAND(2**_PLACE_BITS - 1))

        return transform(words, hash_gram)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
    contaminated_percent: float = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Measure the overlap between each document's ``text`` and a benchmark (``item_id``, ``text``).

    Text is split on non-alphanumeric ASCII characters, and A to Z are lowercased. A window is
    ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter.
    Returns one row per ``doc_id``, with:

    - ``n_words``, the word count, and ``n_hit``, the number of words inside a matched window;
    - ``spans``, the ranges of matched words, as ``start`` (zero-based) and ``end`` (exclusive);
    - ``item_ids``, the distinct ids of the matched items, as sorted strings;
    - ``contaminated``, true if ``n_hit`` is positive and at least ``contaminated_percent`` percent
      of ``n_words``.

    Null text has no words. Items with a null id count towards hits but are not listed. Rows that
    share a ``doc_id``, including null, are merged into one row with the union of their hits, so
    duplicates do not affect the result.
    """
    if gram_words < 1 or not 1 <= window_words < 2**_PLACE_BITS:
        raise ValueError(
            f"grams need a word, and windows 1 to {2**_PLACE_BITS - 1} words"
        )
    windows = materialize_to_parquet(
        _build_benchmark_windows(benchmark, window_words), "benchmark-windows"
    )
    lengths = [row.length for row in windows.select("length").distinct().collect()]
    configs = _build_winnowing_configs(
        lengths or [window_words], window_words, gram_words
    )
    index = materialize_to_parquet(
        _build_fingerprint_index(windows, configs), "benchmark-fingerprints"
    )
    if index.count() <= MAX_BROADCAST_FINGERPRINTS:
        index = broadcast(index)

    # Keep position 0 even without a match so that every document appears in the output.
    seeds = (
        _winnow(documents, configs, window_words)
        .join(index, "fingerprint", "left")
        .filter(col("lengths").isNotNull() | (col("place") == 0))
    )
    is_match = col("length").isNotNull()
    matches = (
        _extend_seeds(seeds)
        .join(broadcast_if_small(windows), "window", "left")
        .filter(is_match | (col("start") == 0))
        .groupBy("doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            collect_set(when(is_match, struct("start", "length"))).alias("occurrences"),
            collect_set("item_ids").alias("item_lists"),
        )
    )
    matched_positions = transform(
        "occurrences", lambda o: sequence(o.start, o.start + o.length - 1)
    )
    hits = matches.select(
        "doc_id",
        "n_words",
        _sorted_union(matched_positions).alias("hit"),
        _sorted_union("item_lists").alias("item_ids"),
    )
    n_hit = size("hit").cast("long")
    meets_threshold = 100 * n_hit >= contaminated_percent * col("n_words")
    return hits.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        let(col("hit"), _consecutive_runs).alias("spans"),
        "item_ids",
        ((n_hit > 0) & meets_threshold).alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop documents flagged by ``find_contamination``. Rows with a null ``doc_id`` are kept."""
    contaminated_docs = find_contamination(documents, benchmark, **options).filter(
        "contaminated"
    )
    clean_docs = documents.join(
        materialise_lookup_table(contaminated_docs.select("doc_id")),
        "doc_id",
        "left_anti",
    )
    return clean_docs.select(documents["*"])


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct ``window`` with its ``length`` and the ``item_ids`` containing it."""
    n_words = size("words")
    return (
        benchmark.select(col("item_id").cast("string"), _words())
        .select("*", explode_outer(window_starts(n_words, window_words)).alias("start"))
        .groupBy(
            concat_ws(" ", F.slice("words", col("start") + 1, window_words)).alias(
                "window"
            ),
            least(n_words - col("start"), lit(window_words)).alias("length"),
        )
        .agg(collect_set("item_id").alias("item_ids"))
        .filter(col("length") > 0)
    )


def _build_winnowing_configs(
    lengths: Iterable[int], window_words: int, gram_words: int
) -> list[_WinnowingConfig]:
    """Return the winnowing configs needed for these window lengths, largest ``reach`` first.

    Items shorter than a full window need a smaller ``reach``. Their lengths are rounded down to a
    power of two so that they can share configs.
    """
    min_match_lengths = {
        length if length == window_words else 1 << length.bit_length() - 1
        for length in lengths
    }
    return [
        _WinnowingConfig(length, min(gram_words, length // 2 + 1))
        for length in sorted(min_match_lengths)[::-1]
    ]


def _build_fingerprint_index(
    windows: DataFrame, configs: list[_WinnowingConfig]
) -> DataFrame:
    """Map each ``fingerprint`` to the ``lengths`` of the windows whose prefix produces it."""

    def compute_fingerprint(words: Column) -> Column:
        min_hashes = (
            when(
                size(words) >= config.reach,
                array_min(F.slice(config.grams(words), 1, config.span)),
            )
            for config in configs
        )
        return shiftright(coalesce(*min_hashes), _PLACE_BITS)

    grouped = windows.groupBy(
        let(split("window", " "), compute_fingerprint).alias("fingerprint")
    )
    return grouped.agg(collect_set("length").alias("lengths"))


def _winnow(
    documents: DataFrame, configs: list[_WinnowingConfig], window_words: int
) -> DataFrame:
    """Emit each ``fingerprint`` at the first position that selects it, with the following words."""
    position = col("place")
    span = col("span")
    n_words = size("words")
    hashes_by_config = [
        struct(
            lit(config.reach).alias("reach"),
            lit(config.span).alias("span"),
            config.grams(col("words")).alias("grams"),
        )
        for config in configs
    ]

    def min_hash_from(start: Column) -> Column:
        offsets = range(max(2, *(config.span for config in configs)))
        return least(
            *(get("grams", start + least(lit(offset), span - 1)) for offset in offsets)
        )

    # Outer generators stop Spark from inferring a non-empty filter that would split each text again.
    return (
        documents.select("doc_id", _words())
        .select("*", array(*hashes_by_config).alias("sieves"))
        .select("doc_id", "words", inline_outer("sieves"))
        .select("*", explode_outer(window_starts(n_words, col("reach"))).alias("place"))
        .filter(
            (position == 0) | (min_hash_from(position) != min_hash_from(position - 1))
        )
        .select(
            "doc_id",
            n_words.cast("long").alias("n_words"),
            "place",
            "span",
            shiftright(min_hash_from(position), _PLACE_BITS).alias("fingerprint"),
            F.slice("words", position + 1, span - 1 + window_words).alias("context"),
        )
    )


def _extend_seeds(seeds: DataFrame) -> DataFrame:
    """Expand each seed into every ``window`` that could have selected it, with its ``start``."""
    max_shift = when(col("lengths").isNull(), 0).otherwise(col("span") - 1)
    lengths = coalesce("lengths", array(size("context")))
    return (
        seeds.select("*", explode_outer(sequence(lit(0), max_shift)).alias("shift"))
        .select("*", explode_outer(lengths).alias("tried"))
        .select(
            "doc_id",
            "n_words",
            (col("place") + col("shift")).alias("start"),
            concat_ws(" ", F.slice("context", col("shift") + 1, "tried")).alias(
                "window"
            ),
        )
    )


def _words() -> Column:
    return split_lowercase_words("text", NOT_ALPHANUMERIC).alias("words")


def _sorted_union(arrays: Column | str) -> Column:
    return sort_array(array_distinct(flatten(arrays)))


def _consecutive_runs(places: Column) -> Column:
    """Collapse a sorted array of positions into ``[start, end)`` ranges of consecutive values."""
    run_starts = F.filter(
        places, lambda pos, i: ~get(places, i - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(places, lambda pos, i: ~get(places, i + 1).eqNullSafe(pos + 1))
    return zip_with(
        run_starts,
        run_ends,
        lambda a, b: struct(a.alias("start"), (b + 1).alias("end")),
    )
