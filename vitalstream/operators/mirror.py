"""Rebuilding a keyed table from its change feed.

Each change either sets a key's row to an image (snapshot reads, creates
and updates) or removes the key (deletes).  The table after the last
change holds, for each key, the image of its last change when that change
is a set.  That is a "last by arrival" aggregate per key, which Spark
combines map-side; replaying the feed in any batch split gives the same
table, so a restarted job cannot apply a change twice with a different
result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SET_OPS = ["r", "c", "u"]
DELETE_OP = "d"


def change_actions(
    decoded: DataFrame,
    key: str,
    fields: Sequence[str],
    after_present: Column,
    before_key: str,
    message_key: str,
    carry: Sequence[str],
) -> DataFrame:
    """Turns decoded change records into (target key, is_set, image) rows.

    A set targets the ``after`` key; a delete targets the ``before`` key or,
    without one, the record key.  Records with no recognised op, an empty
    ``after`` on a set, or no target key are dropped.  ``carry`` lists the
    columns that order the changes.
    """
    op = F.col("op")
    is_set = op.isin(*SET_OPS) & after_present
    is_delete = op == DELETE_OP
    target = F.when(is_set, F.col(key)).when(
        is_delete, F.coalesce(F.col(before_key), F.col(message_key))
    )
    image = F.struct(*[F.col(f) for f in fields if f != key])
    actions = decoded.select(
        "*", target.alias("_target"), is_set.alias("_is_set")
    ).where((is_set | is_delete) & F.col("_target").isNotNull())
    return actions.select(
        F.col("_target").alias("_target"),
        F.col("_is_set").alias("_is_set"),
        F.when(F.col("_is_set"), image).alias("_image"),
        *carry,
    )


def apply_changes(actions: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The table after the last change: last action per key by ``order``, sets kept."""
    last = F.max_by(
        F.struct(F.col("_is_set"), F.col("_image")), F.struct(*[F.col(c) for c in order])
    )
    final = actions.groupBy("_target").agg(last.alias("_last"))
    return final.where(F.col("_last._is_set")).select(
        F.col("_target").alias(key), "_last._image.*"
    )
