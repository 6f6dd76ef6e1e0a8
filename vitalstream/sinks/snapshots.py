"""Tables that a streaming query delivers whole with every micro-batch.

Each batch goes to a folder of its own, and the table is what the newest
complete folder holds.  So a batch becomes visible when it is complete,
and readers of the one before it are not disturbed.  A folder belongs to
one streaming query, whose batch numbers rise over all its restarts.
Folders of earlier batches stay until they are removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vitalstream.sources.tables import names_in


def _complete(spark: SparkSession, root: str) -> list[str]:
    """Names of the complete batch folders, oldest first."""
    names = sorted(name for name in names_in(spark, root) if name.startswith("batch-"))
    return [name for name in names if "_SUCCESS" in names_in(spark, f"{root}/{name}")]


def write_snapshot(table: DataFrame, root: str, batch_id: int) -> None:
    """Stores the table as a batch has it, unless that batch is stored already."""
    name = f"batch-{batch_id:012d}"
    if any(done.startswith(name) for done in _complete(table.sparkSession, root)):
        return
    # An attempt that broke off leaves a folder without a mark of success, which nothing reads.
    table.write.parquet(f"{root}/{name}-{uuid.uuid4().hex[:12]}")


def snapshot_sink(root: str, change: Callable[[DataFrame], DataFrame] = lambda table: table) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` callback that stores what ``change`` makes of each batch."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(change(batch), root, batch_id)

    return sink


def read_batches(spark: SparkSession, root: str) -> DataFrame | None:
    """The rows of all complete batches, for queries whose batches bring new rows only; None before the first."""
    names = _complete(spark, root)
    return spark.read.parquet(*(f"{root}/{name}" for name in names)) if names else None


def read_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    """The table of the newest complete batch; None before the first."""
    names = _complete(spark, root)
    return spark.read.parquet(f"{root}/{names[-1]}") if names else None
