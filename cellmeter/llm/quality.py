"""Rejects documents whose text statistics are outliers for their language and source, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    col,
    expr,
    get,
    greatest,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from cellmeter.llm.covariance import with_robust_distances
from cellmeter.llm.expressions import count_covered_positions, let, span, text_or_empty
from cellmeter.llm.tables import ScratchDir, row_key, stored, join_document_results

REPEAT_WINDOW = 5
REPORTED_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# In a text of this many words, chance moves a ratio about as much as texts differ in it anyway.
_NOISY_WORDS = 15
_SYMBOL_PATTERN = "[#*$%&|<>]"

# The statistic vector. Logarithms and square roots even out the variance of ratios. Beside each is
# the deviation that counts as ordinary even in a cohort that has none.
_FEATURES = {
    "ln(word_chars / n_words)": 0.06,
    "sqrt(n_symbols / word_chars)": 0.025,
    "sqrt(n_capitals / word_chars)": 0.04,
    "sqrt(n_non_letters / word_chars)": 0.06,
    "sqrt(n_stutters / n_words)": 0.05,
    "sqrt(n_dup_lines / n_lines)": 0.12,
    "sqrt(n_repeat_words / n_words)": 0.12,
}


def _window_hashes(runs: Column, width: int = 1) -> Column:
    """A hash of each window, from the runs of ``width`` words. Each pass joins two runs, and so doubles the width."""
    step = min(width, REPEAT_WINDOW - width)
    if not step:
        return runs
    count = greatest(size(runs) - step, lit(0))
    wider = zip_with(
        F.slice(runs, 1, count),
        F.slice(runs, 1 + step, count),
        lambda a, b: xxhash64(a, b),
    )
    return let(wider, lambda hashes: _window_hashes(hashes, width + step))


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that the text has more than once. Windows are compared by 64-bit hash."""

    def in_twins(ordered: Column) -> Column:
        def has_twin(window: Column, rank: Column) -> Column:
            before = get(ordered, rank - 1)
            after = get(ordered, rank + 1)
            return (window["hash"] == before["hash"]) | (
                window["hash"] == after["hash"]
            )

        starts = sort_array(F.filter(ordered, has_twin)["start"])
        return count_covered_positions(
            transform(starts, lambda start: span(start, start + REPEAT_WINDOW))
        )

    def count(hashes: Column) -> Column:
        windows = transform(
            hashes,
            lambda value, start: struct(value.alias("hash"), start.alias("start")),
        )
        all_differ = size(array_distinct(hashes)) == size(hashes)
        return when(all_differ, 0).otherwise(let(sort_array(windows), in_twins))

    return let(_window_hashes(words), count)


def text_statistics(text: Column) -> Column:
    """A struct of counts over a text that is not null. Only lines that have a word count as lines."""

    def count(words: Column, lines: Column, marks: Column) -> Column:
        def characters(pattern: str) -> Column:
            return length(marks) - length(regexp_replace(marks, f"{pattern}+", ""))

        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": characters(_SYMBOL_PATTERN),
            "n_capitals": characters(r"\p{Lu}"),
            "n_non_letters": characters(r"[^\p{L}\p{M}\x09-\x0D]"),
            "n_stutters": size(
                F.filter(words, lambda word, place: word == get(words, place - 1))
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    parts = struct(
        array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "").alias(
            "words"
        ),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
        # Characters are classed only in the small part of the text that is neither a space nor a to z.
        regexp_replace(text, "[a-z ]+", "").alias("marks"),
    )
    return let(parts, lambda part: count(part["words"], part["lines"], part["marks"]))


def judge_quality(
    docs: DataFrame,
    min_words: int = 10,
    max_repeat_percent: float = 20,
    max_distance: float = 7.0,
    support: float = 0.6,
    min_cohort: int = 50,
) -> DataFrame:
    """Adds the ``REPORTED`` counts, ``base_failed``, the robust Mahalanobis ``distance`` and ``kept``.

    The base rules fail a text with fewer than ``min_words``, null and empty ones included, or with over
    ``max_repeat_percent`` of its words in repeated windows. Such a text has no distance. Any other is kept
    unless it lies over ``max_distance`` from the minimum-covariance-determinant estimate for its language
    and source, which holds as long as the share ``support`` of them are sound. Very short texts, whose
    ratios are noisy, are allowed somewhat further.

    A pair with fewer than ``min_cohort`` such texts is judged by its language, and else by the whole
    corpus; if that is too small as well, the base rules alone decide. A null language or source is a value
    like any other. Repeated rows each count in the estimate, and get the same verdict.
    """
    key = row_key("text", "lang", "source")
    cohorts = array(
        xxhash64("lang", lit(2), "source"), xxhash64("lang", lit(1)), lit(0)
    )
    base_failed = (col("n_words") < max(min_words, 1)) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
    with ScratchDir(docs.sparkSession) as scratch:
        counted = docs.select(
            key,
            cohorts.alias("cohorts"),
            text_statistics(text_or_empty()).alias("counts"),
        )
        counted = (
            scratch.store(counted)
            .select("row", "cohorts", "counts.*")
            .withColumn("base_failed", base_failed)
        )
        points = counted.filter("NOT base_failed").withColumn(
            "vector", array(*map(expr, _FEATURES))
        )
        measured = with_robust_distances(
            points, list(_FEATURES.values()), support, min_cohort
        )
        judged = measured.unionByName(
            counted.filter("base_failed"), allowMissingColumns=True
        )
        limit = max_distance * sqrt(1 + try_divide(lit(_NOISY_WORDS), "n_words"))
        kept = ~col("base_failed") & (zeroifnull("distance") <= limit)
        verdicts = stored(
            judged.select(
                "row",
                *REPORTED_STATISTICS,
                "base_failed",
                kept.alias("kept"),
                "distance",
            ).distinct()
        )
    return join_document_results(docs, key, verdicts)
