"""Keeps the memory of Python tasks bounded by bytes rather than by rows."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_MAX_BATCH_ROWS = 64


def python_values(batch: pa.Array | pa.RecordBatch) -> Iterator[Any]:
    """The values or rows of an Arrow batch, converted a few at a time."""
    for start in range(0, len(batch), _MAX_BATCH_ROWS):
        yield from batch.slice(start, _MAX_BATCH_ROWS).to_pylist()


def batch_by_size(
    items: Iterable, budget: int, size: Callable[[Any], int] = len
) -> Iterator[list]:
    """Cuts items into consecutive batches of at most ``budget``. A larger item is a batch by itself."""
    batch, used = [], 0
    for item in items:
        needed = size(item)
        if batch and used + needed > budget:
            yield batch
            batch, used = [], 0
        batch.append(item)
        used += needed
    if batch:
        yield batch


def make_arrow_udf(
    prepare: Callable[[], Callable[[Iterator], Iterable]], returns: str
) -> Callable[[Column], Column]:
    """A column function. ``prepare`` runs once per task and gives what turns a batch's values into their results."""
    result_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(result_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        convert = prepare()
        for batch in batches:
            yield pa.array(list(convert(python_values(batch))), arrow_type)

    return arrow_udf(apply, result_type)
