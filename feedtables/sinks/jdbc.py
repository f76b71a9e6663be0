"""Appending rows to existing database tables with Spark's JDBC writer.

Every writer appends (never creates or replaces the table) from all
partitions in parallel; ``max_connections`` bounds the partitions writing at
once.  Connection details come from the caller: ``url`` and ``properties``
(user, password, driver).
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def _writer(df: DataFrame, max_connections: int | None):
    w = df.write.mode("append")
    if max_connections is not None:
        w = w.option("numPartitions", max_connections)
    return w


def append_batched(
    df: DataFrame, url: str, table: str, properties: dict, *, batch_size: int = 10_000,
    max_connections: int | None = None,
) -> None:
    """Append in JDBC batches of ``batch_size`` rows, the last one shorter.

    Each partition writes in one transaction, so a failing batch (a repeated
    key) fails the job and leaves none of that partition's rows stored.
    """
    _writer(df, max_connections).option("batchsize", batch_size).jdbc(url, table, properties=properties)


def append_rowwise(df: DataFrame, url: str, table: str, properties: dict, *, max_connections: int | None = None) -> None:
    """Append one statement per row, each committed on its own.

    Rows before a failing row stay stored; the failing row fails its
    partition's task and no later row of that partition is written.
    """
    (
        _writer(df, max_connections)
        .option("batchsize", 1)
        .option("isolationLevel", "NONE")
        .jdbc(url, table, properties=properties)
    )


def append_mapped(
    records: DataFrame,
    mapper: Callable[[DataFrame], DataFrame],
    names: Sequence[str],
    url: str,
    table: str,
    properties: dict,
    *,
    max_connections: int | None = None,
    batch_size: int = 10_000,
) -> None:
    """Map every record with the caller's DataFrame function, name the columns, append."""
    rows = mapper(records).toDF(*names)
    append_batched(rows, url, table, properties, batch_size=batch_size, max_connections=max_connections)


def trimmed_segment_times(segments: DataFrame) -> DataFrame:
    """A mapper for :func:`append_mapped`: departure and arrival without trailing blanks."""
    return segments.select(
        "service_id", "tiploc", F.rtrim("departure").alias("departure"), F.rtrim("arrival").alias("arrival")
    )


def append_parent_child(
    parents: DataFrame,
    children: DataFrame,
    url: str,
    parent_table: str,
    child_table: str,
    properties: dict,
    *,
    key: str = "id",
    parent_key: str = "service_id",
    batch_size: int = 10_000,
    max_connections: int | None = None,
) -> None:
    """Append parents, then the children that have a parent among them.

    All parent rows are stored before any child row is sent, so every chunk's
    parents precede its children and a foreign key from child to parent
    holds throughout.  A failure is logged with the table it hit and raised.
    """
    owned = children.join(parents.select(F.col(key).alias(parent_key)), parent_key, "left_semi")
    for frame, table in ((parents, parent_table), (owned, child_table)):
        try:
            append_batched(frame, url, table, properties, batch_size=batch_size, max_connections=max_connections)
        except Exception:
            log.exception("appending to %s failed", table)
            raise
