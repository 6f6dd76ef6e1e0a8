"""Ordered per-key scans that stay parallel for very busy keys.

Questions such as "the previous reading of this patient" or "the start of
the run this reading belongs to" are scans over each key's readings in
time order.  A window partitioned by the key alone sends all readings of
a key to one task, and one patient may carry a third of all readings.

These operators split each key's sequence into time buckets.  The scan
runs inside each (key, bucket) partition; what crosses a bucket boundary
is read from a per-bucket summary (the bucket's last row, or last
non-null value), a table with one row per non-empty bucket.  The summary
is scanned per key in bucket order: its length per key is bounded by the
time span over the bucket width, not by the number of readings.  The
final join reuses the (key, bucket) partitioning of the local scan, so
the readings themselves move through one shuffle.

The first ``order`` column must be a non-null epoch-microsecond time and
keys must be non-null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalstream.functions.time import MICROS_PER_MINUTE

# Default bucket: ten minutes of reading time.  A bucket is the largest unit
# of one key's readings that one task handles.
DEFAULT_BUCKET_MICROS = 10 * MICROS_PER_MINUTE

_B = "_bucket"


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _bucketed(df: DataFrame, time_col: str, width: int) -> DataFrame:
    """Adds the time bucket, unless an earlier scan left it in place.

    Reusing the column lets a second scan over the same rows find them
    already partitioned by (key, bucket), so the readings do not move again.
    """
    if _B in df.columns:
        return df
    return df.withColumn(_B, F.floor(F.col(time_col) / F.lit(width)).cast("long"))


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def with_previous(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    out: str = "prev",
    bucket_micros: int = DEFAULT_BUCKET_MICROS,
    keep_bucket: bool = False,
) -> DataFrame:
    """Adds ``out``: a struct of ``cols`` of the previous row of the same key by ``order``.

    Null for each key's first row.  Exact: equal to ``lag`` over a window
    partitioned by the key, without sending a key to one task.  With
    ``keep_bucket`` the bucket column stays for a following scan.
    """
    keys = _keys(key)
    payload = F.struct(*[F.col(c) for c in cols])
    local_w = Window.partitionBy(*keys, _B).orderBy(*order)
    local = _bucketed(df, order[0], bucket_micros).withColumn(
        "_prev_local", F.lag(payload).over(local_w)
    )
    summary = local.groupBy(*keys, _B).agg(F.max_by(payload, _order_struct(order)).alias("_last"))
    carried = summary.select(
        *keys,
        _B,
        F.lag("_last").over(Window.partitionBy(*keys).orderBy(_B)).alias("_carried"),
    )
    joined = local.join(carried, [*keys, _B], "left")
    out_df = joined.withColumn(out, F.coalesce("_prev_local", "_carried"))
    return out_df.drop("_prev_local", "_carried", *([] if keep_bucket else [_B]))


def fill_forward(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    bucket_micros: int = DEFAULT_BUCKET_MICROS,
    keep_bucket: bool = False,
) -> DataFrame:
    """Adds ``out``: the last non-null ``value`` at or before each row of its key.

    Equal to ``last(value, ignorenulls=True)`` over a window partitioned by
    the key from the first row to the current one.  With ``keep_bucket`` the
    bucket column stays for a following scan.
    """
    keys = _keys(key)
    local_w = (
        Window.partitionBy(*keys, _B)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = _bucketed(df, order[0], bucket_micros).withColumn(
        "_fill_local", F.last(value, ignorenulls=True).over(local_w)
    )
    present = F.when(F.col(value).isNotNull(), _order_struct(order))
    summary = local.groupBy(*keys, _B).agg(F.max_by(value, present).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        *keys, _B, F.last("_last", ignorenulls=True).over(earlier).alias("_carried")
    )
    joined = local.join(carried, [*keys, _B], "left")
    return joined.withColumn(out, F.coalesce("_fill_local", "_carried")).drop(
        "_fill_local", "_carried", *([] if keep_bucket else [_B])
    )


def runs(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    starts: Column,
    out: str = "run_start",
    bucket_micros: int = DEFAULT_BUCKET_MICROS,
) -> DataFrame:
    """Adds ``out``: the order struct of the run start each row belongs to.

    ``starts`` is a boolean column true on the first row of each run (it
    may use a ``prev`` column from :func:`with_previous`).  Grouping by
    the key and ``out`` then aggregates each run.
    """
    marked = df.withColumn("_start_at", F.when(starts, _order_struct(order)))
    return fill_forward(marked, key, order, "_start_at", out, bucket_micros).drop("_start_at")


def runs_by_boundary(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    boundary,
    out: str = "run_start",
    prev_out: str | None = None,
    bucket_micros: int = DEFAULT_BUCKET_MICROS,
) -> DataFrame:
    """Adds ``out``, the order struct of the run start of each row, in one bucketed scan.

    A run starts at each key's first row and wherever
    ``boundary(prev, cur)`` is true, ``prev`` being the struct of ``cols``
    of the previous row and ``cur(name)`` a column of the current row.
    Inside each (key, bucket) partition the previous row and the latest
    start are found with one window.  What a bucket cannot know (whether
    its first row starts a run, and the run carried in from earlier
    buckets) comes from a summary with one row per bucket: its first and
    last rows and its last start.  One join brings that back.
    ``prev_out`` also keeps the previous row's struct.
    """
    keys = _keys(key)
    payload = F.struct(*[F.col(c) for c in cols])
    order_s = _order_struct(order)
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    local = _bucketed(df, order[0], bucket_micros).withColumn("_prev_local", F.lag(payload).over(w))
    local = local.withColumn(
        "_start_local",
        F.when(F.col("_prev_local").isNotNull() & boundary(F.col("_prev_local"), F.col), order_s),
    ).withColumn(
        "_run_local",
        F.last("_start_local", ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    first_cols = [F.col(c).alias(c) for c in cols]
    summary = local.groupBy(*keys, _B).agg(
        F.min_by(F.struct(*first_cols, order_s.alias("_order")), order_s).alias("_first"),
        F.max_by(payload, order_s).alias("_last"),
        F.max("_start_local").alias("_last_start"),
    )
    by_bucket = Window.partitionBy(*keys).orderBy(_B)
    summary = summary.withColumn("_prev_last", F.lag("_last").over(by_bucket))

    def first_field(name: str):
        return F.col("_first")[name]

    first_starts = F.col("_prev_last").isNull() | F.coalesce(
        boundary(F.col("_prev_last"), first_field), F.lit(False)
    )
    summary = summary.withColumn("_first_start", first_starts)
    own = F.coalesce(F.col("_last_start"), F.when(F.col("_first_start"), F.col("_first._order")))
    summary = summary.withColumn("_own", own).withColumn(
        "_carried",
        F.last("_own", ignorenulls=True).over(
            by_bucket.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    carried = summary.select(
        *keys, _B, "_prev_last", "_first_start", F.col("_first._order").alias("_first_order"), "_carried"
    )
    joined = local.join(carried, [*keys, _B], "left")
    run = F.coalesce(
        F.col("_run_local"),
        F.when(F.col("_first_start"), F.col("_first_order")),
        F.col("_carried"),
    )
    result = joined.withColumn(out, run)
    if prev_out:
        result = result.withColumn(prev_out, F.coalesce("_prev_local", "_prev_last"))
    return result.drop(
        "_prev_local", "_start_local", "_run_local", "_prev_last", "_first_start",
        "_first_order", "_carried", _B,
    )


def running_sum(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    bucket_micros: int = DEFAULT_BUCKET_MICROS,
) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over each row of its key and all rows before it by ``order``."""
    keys = _keys(key)
    up_to_now = (
        Window.partitionBy(*keys, _B)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = _bucketed(df, order[0], bucket_micros).withColumn("_sum_local", F.sum(value).over(up_to_now))
    summary = local.groupBy(*keys, _B).agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*keys, _B, F.sum("_total").over(earlier).alias("_carried"))
    zero = F.lit(0)
    total = F.coalesce("_sum_local", zero) + F.coalesce("_carried", zero)
    return local.join(carried, [*keys, _B], "left").withColumn(out, total).drop("_sum_local", "_carried", _B)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    ties: Sequence[str],
    cols: Sequence[str],
    out: str,
    bucket_micros: int = DEFAULT_BUCKET_MICROS,
) -> DataFrame:
    """Adds to ``left`` the newest row of ``right`` at or before each row's time.

    ``out`` is a struct of the ``right`` columns ``cols``; among ``right``
    rows of one key and time the highest by ``ties`` counts.  It is null
    where no such row exists, and where key or time are null.  Times are
    epoch microseconds, or null.  Both tables are laid over one another and
    scanned in time buckets, so a busy key is shared among tasks.
    """
    matches = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("_key"),
        F.col(right_time).alias("_time"),
        F.lit(0).alias("_side"),
        F.struct(*ties).alias("_tie"),
        F.struct(*cols).alias("_match"),
        F.lit(None).cast(left.select(F.struct("*")).schema[0].dataType).alias("_row"),
    )
    rows = left.select(
        F.col(key).alias("_key"),
        F.col(left_time).alias("_time"),
        F.lit(1).alias("_side"),
        F.lit(None).cast(matches.schema["_tie"].dataType).alias("_tie"),
        F.lit(None).cast(matches.schema["_match"].dataType).alias("_match"),
        F.struct(*left.columns).alias("_row"),
    )
    filled = fill_forward(matches.union(rows), "_key", ["_time", "_side", "_tie"], "_match", "_found", bucket_micros)
    return filled.where("_side = 1").select("_row.*", F.col("_found").alias(out))
