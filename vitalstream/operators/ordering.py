"""Sorted reports: global positions and top-n by key.

A window ordered over a whole table runs in one task.  ``global_position``
instead range-partitions the rows, numbers them inside each partition and
adds the row count of all earlier partitions.  The only table gathered in
one place holds one row per partition, a size fixed by the partition
count and independent of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalstream.session import materialize

_LOW_BITS = (1 << 33) - 1


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def global_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``name``: the 1-based rank of each row by ``order`` over the whole table.

    ``order`` must be unique per row for positions to be reproducible.
    Rows are range-partitioned on ``order`` into a fixed number of
    partitions (a fixed number is never coalesced at run time, so
    partition ids stay stable), sorted inside each partition, and given a
    monotonically increasing id whose high bits are the partition and low
    bits the row index.  Per-partition counts are summed into offsets in a
    table of at most ``partitions`` rows, broadcast back.  The numbered
    rows are written once to the checkpoint folder so that both uses see
    the same partitioning.
    """
    n = partitions or _partitions(df)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    numbered = ranged.withColumn("_mid", F.monotonically_increasing_id()).withColumns(
        {
            "_pid": F.shiftright(F.col("_mid"), 33),
            "_idx": F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)),
        }
    )
    # Range boundaries come from sampling, so two evaluations of the range
    # shuffle may split the rows differently.  The numbered rows are
    # materialised once; counts and positions then come from the same ids.
    numbered = materialize(numbered)
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    out = numbered.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, F.col("_start") + F.col("_idx") + 1).drop(
        "_mid", "_pid", "_idx", "_start"
    )


def first_n_by_key(df: DataFrame, key: str, n: int = 10, name: str = "position") -> DataFrame:
    """The ``n`` rows with the lowest ``key``, numbered 1..n.

    ``orderBy().limit()`` plans as a top-k (each task keeps n rows), so
    only n rows per task ever move; the final numbering runs on at most n
    rows.
    """
    top = df.orderBy(F.col(key).asc_nulls_first()).limit(n)
    w = Window.orderBy(F.col(key).asc_nulls_first())
    return top.withColumn(name, F.row_number().over(w).cast("int"))


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """All rows by ascending key, the null key first."""
    return df.orderBy(F.col(key).asc_nulls_first())
