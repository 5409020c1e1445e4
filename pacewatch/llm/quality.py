"""Rule-based quality filtering, based on Rae et al., "Scaling Language Models" (2021), appendix A.

A table of thresholds is compiled into a single projection of built-in functions. Each document is
evaluated independently, so there is no shuffle and no Python runs on the executors.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    arrays_zip,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    ltrim,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from pacewatch.llm.expressions import let, coalesce_empty
from pacewatch.operators.sizing import collect_small


class Rule(NamedTuple):
    """Inclusive bounds on a quality metric. None leaves that side unbounded."""

    measure: str
    minimum: float | None = None
    maximum: float | None = None


COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}

# These two rules apply regardless of language or content type.
BASE_RULES = (Rule("n_words", minimum=50), Rule("repeat_word_share", maximum=0.5))

PROSE_RULES = (
    *BASE_RULES,
    Rule("mean_word_length", minimum=3, maximum=10),
    Rule("symbols_per_word", maximum=0.1),
    Rule("stop_word_share", minimum=0.02),
    Rule("dup_line_share", maximum=0.5),
    Rule("bullet_line_share", maximum=0.9),
    Rule("ellipsis_line_share", maximum=0.3),
)

# The most common function words in English, French, German and Spanish, one language per line.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it of on that the this to was with
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    al con de del el en es la las lo los no para por que se su un una y
    """.split())

_SYMBOL = "[#*$%&|<>]"
_BULLETS = ("-", "*", "•", "‣", "◦")


def rules_from_table(thresholds: DataFrame) -> list[Rule]:
    """Load rules from a table with the columns ``measure``, ``minimum`` and ``maximum``."""
    return [
        Rule(*row)
        for row in collect_small(thresholds.select(*Rule._fields), "rules", 1_000)
    ]


def assess_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, the ``COUNTS`` of ``text``, ``failed_rules`` and ``kept`` for each row.

    Words are split on ASCII whitespace, and blank lines are ignored. A duplicate line is identical
    to an earlier one. A repeated word is part of a trigram that occurs at least twice in the text.
    Null text is treated as empty, ratios with a zero denominator are 0, and rows are not
    deduplicated.
    """
    counts = col("counts")
    failed = _failed_rules(counts, rules)
    return documents.select("doc_id", _text_counts(stop_words).alias("counts")).select(
        "doc_id",
        "counts.*",
        failed.alias("failed_rules"),
        (size(failed) == 0).alias("kept"),
    )


def filter_by_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their original columns."""
    failed = let(_text_counts(stop_words), lambda counts: _failed_rules(counts, rules))
    return documents.filter(size(failed) == 0)


def _failed_rules(counts: Column, rules: Sequence[Rule]) -> Column:
    failures = []
    for rule in rules:
        value = _metric_value(counts, rule.measure)
        out_of_bounds = (value < lit(rule.minimum)) | (value > lit(rule.maximum))
        failures.append(when(out_of_bounds, rule.measure))
    return array_compact(array(*failures).cast("array<string>"))


def _metric_value(counts: Column, name: str) -> Column:
    if name in COUNTS:
        return counts[name]
    if name not in RATIOS:
        raise ValueError(f"unknown measure {name!r}; choose from {[*COUNTS, *RATIOS]}")
    numerator, denominator = RATIOS[name]
    return counts[numerator] / greatest(counts[denominator], lit(1))


def _text_counts(stop_words: Iterable[str]) -> Column:
    """Compute the ``COUNTS`` of the ``text`` column as a struct."""
    text = coalesce_empty("text")
    # Match the common case variants to avoid lowercasing every word in the corpus.
    stop_forms = sorted(
        {form for word in stop_words for form in (word, word.title(), word.upper())}
    )

    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": size(F.filter(words, lambda word: word.isin(stop_forms))),
            "n_lines": size(lines),
            "n_bullet_lines": size(F.filter(lines, _starts_with_bullet)),
            "n_ellipsis_lines": size(F.filter(lines, _ends_in_ellipsis)),
        }
        return struct(*(counts[name].cast("long").alias(name) for name in COUNTS))

    words = array_remove(split(text, r"\s"), "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(struct(words.alias("words"), lines.alias("lines")), compute_counts)


def _starts_with_bullet(line: Column) -> Column:
    return substring(ltrim(line, lit(" \t")), 1, 1).isin(*_BULLETS)


def _ends_in_ellipsis(line: Column) -> Column:
    return (line.contains("...") | line.contains("…")) & line.rlike(r"(\.\.\.|…)\s*\z")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to make duplicates adjacent."""
    n_trigrams = size(words) - 2
    fields = ("first", "second", "third")
    shifted = [
        F.slice(words, pos, n_trigrams).alias(name)
        for pos, name in enumerate(fields, 1)
    ]
    trigrams = sort_array(
        arrays_zip(*shifted, sequence(lit(1), n_trigrams).alias("place"))
    )

    def is_equal(a: Column, b: Column) -> Column:
        first, second, third = (a[name] == b[name] for name in fields)
        return third & second & first

    def count_covered_words(ordered: Column) -> Column:
        repeated = F.filter(
            ordered,
            lambda x, i: is_equal(x, get(ordered, i - 1))
            | is_equal(x, get(ordered, i + 1)),
        )
        positions = transform(repeated, lambda x: sequence(x["place"], x["place"] + 2))
        return size(array_distinct(flatten(positions)))

    return when(n_trigrams > 1, let(trigrams, count_covered_words)).otherwise(0)
