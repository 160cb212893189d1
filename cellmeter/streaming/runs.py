"""Helpers for managing the lifecycle of streaming queries and running jobs on stored tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from cellmeter.sources.replay import Replay, split_into_equal_intervals
from cellmeter.sources.tables import Tables
from cellmeter.workspace import Workspace

Queries = list[StreamingQuery]

# A streaming job starts its queries on an input stream and stores its tables and checkpoints in a workspace.
Job = Callable[[DataFrame, Workspace], Queries]


@contextmanager
def starting() -> Iterator[Queries]:
    """Collect a job's queries as they start. If one fails to start, stop those already running."""
    queries: Queries = []
    try:
        yield queries
    except BaseException:
        _stop_queries(queries)
        raise


@contextmanager
def running(queries: Queries) -> Iterator[Queries]:
    """Stop the queries when the block exits, even on error."""
    try:
        yield queries
    finally:
        _stop_queries(queries)


def _stop_queries(queries: Queries) -> None:
    for query in queries:
        query.stop()


def await_queries(queries: Queries) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    with running(queries):
        active = queries
        while active:
            active = [query for query in active if not query.awaitTermination(1)]


def run_as_single_batch(job: Job, tables: Tables, table_name: str) -> Workspace:
    """Run a job in a new workspace, processing the table as a single micro-batch so that no event is late."""
    workspace = Workspace.fresh(tables, table_name).draining()
    await_queries(job(tables.stream(table_name), workspace))
    return workspace


def replay_table(
    job: Job, tables: Tables, table_name: str, deliveries: Column | int
) -> Workspace:
    """Replay a table through a job in a new workspace. ``deliveries`` is a delivery ID column or a delivery count."""
    workspace = Workspace.fresh(tables, table_name)
    df = tables.read(table_name)
    delivery_id = (
        split_into_equal_intervals(df, deliveries)
        if isinstance(deliveries, int)
        else deliveries
    )
    replay = Replay(df, delivery_id, workspace.path("replay"))
    with running(job(replay.stream(), workspace)) as queries:
        replay.feed(queries)
    return workspace
