"""Running vectorised per-text code inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Texts handled at once in a task; long texts of one Arrow batch are freed slice by slice.
SLICE = 500


def map_texts(
    docs: DataFrame,
    columns: Callable[[list[bytes]], list],
    fields: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: its id and what ``columns`` makes of its text.

    ``columns`` gets the UTF-8 bytes of some texts (null texts come as
    empty ones) and returns one list or Arrow array per field of the DDL
    text ``fields``.  Only the two named columns are read, so other
    columns of ``docs`` may have any names.  No shuffle takes place.
    """
    schema = T.StructType(
        [T.StructField(id_col, docs.schema[id_col].dataType), *T.StructType.fromDDL(fields).fields]
    )
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                made = columns(part.column(1).to_pylist())
                arrays = [
                    a if isinstance(a, pa.Array) else pa.array(a, f.type)
                    for a, f in zip(made, list(arrow)[1:], strict=True)
                ]
                yield pa.RecordBatch.from_arrays([part.column(0).cast(arrow[0].type), *arrays], schema=arrow)

    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    return docs.select(F.col(id_col), text.alias("text")).mapInArrow(run, schema)


def id_lists(ids: list[bytes]) -> pa.ListArray:
    """A list column from one string of 32-bit integers per row."""
    offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def kept_in_worker(name: str, version: object, make: Callable[[], object]) -> object:
    """An object that the tasks of one Python worker share, such as a memory of words.

    The first task makes it, and so does the first one that comes with
    another name or version.  A worker keeps one object at a time.
    """
    store = _worker_store()
    if store.get("kept", (None,))[0] != (name, version):
        store.pop("kept", None)
        store["kept"] = (name, version), make()
    return store["kept"][1]


def free_worker() -> None:
    """Drops what earlier tasks have kept in this Python worker.

    Spark hands idle workers on from job to job.  Tasks that need much
    memory themselves call this first.
    """
    _worker_store().pop("kept", None)


def _worker_store() -> dict[str, object]:
    return sys.modules.setdefault("_kept_in_worker", ModuleType("_kept_in_worker")).__dict__


class WordMemory:
    """Results by word, of bounded size; words that keep coming stay.

    It holds twice ``size`` words of ordinary length, and fewer long ones,
    such as whole texts of a script without spaces.
    ``recent`` is what callers look words up in and add them to.
    """

    def __init__(self, size: int):
        self.size, self.characters = size, 0
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def missing(self, texts: list[list[str]]) -> set[str]:
        """The words of some texts that have no result yet."""
        if len(self.recent) > self.size or self.characters > 16 * self.size:
            self.recent, self.older, self.characters = {}, self.recent, 0
        recent = self.recent
        words = {word for text in texts for word in text if word not in recent}
        back = self.older.keys() & words
        recent.update((word, self.older[word]) for word in back)
        self.characters += sum(map(len, words))
        return words - back


def sample_by_id(rows: DataFrame, size: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``size`` rows, chosen by a hash of their id: the same rows in every run."""
    return rows.orderBy(F.xxhash64(id_col, F.lit(7)), id_col).limit(size)
