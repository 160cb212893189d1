"""Column expressions for text and arrays of spans."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    translate,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``body``.

    The optimizer may inline a named column into the lambda of an array function, where it would be
    evaluated once per element. Binding the value to a lambda argument prevents this.
    """
    return transform(array(value), body)[0]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def span(start: Column, end: Column) -> Column:
    """Return a struct for the half-open interval ``[start, end)``."""
    return struct(start.alias("start"), end.alias("end"))


def count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span. The spans must be sorted by start."""

    def merge_span(acc: Column, next_span: Column) -> Column:
        max_end = greatest(acc["reach"], next_span["end"])
        newly_covered = max_end - greatest(acc["reach"], next_span["start"])
        return struct(
            (acc["total"] + newly_covered).alias("total"), max_end.alias("reach")
        )

    zero = lit(0).cast("long")
    return aggregate(
        spans, struct(zero.alias("total"), zero.alias("reach")), merge_span
    )["total"]
