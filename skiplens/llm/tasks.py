"""Shared plumbing for operators that work on Arrow batches inside tasks."""

from __future__ import annotations

import ctypes
import sys
import types
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from skiplens.session import new_run_folder

#: Rows handed to a computation at once, so that batches of long texts stay small in memory.
ROWS_AT_ONCE = 1024


def per_process(key: tuple, build: Callable[[], object]) -> object:
    """The value built under ``key`` by an earlier task of this Python process, or a new one.

    Loading a vocabulary costs more than many small tasks; Spark reuses its
    Python workers, so one load serves all tasks that a worker runs.  The first
    part of ``key`` names the operator: a worker keeps the values of one
    operator only, so those of finished stages don't add up.
    """
    cache = sys.modules.setdefault("_skiplens_worker_cache", types.ModuleType("_skiplens_worker_cache")).__dict__.setdefault("values", {})
    if key not in cache:
        if any(other[0] != key[0] for other in cache):
            cache.clear()
            release_memory()
        cache[key] = build()
    return cache[key]


def bounded(memory: dict, size: int = 1 << 17) -> dict:
    """``memory``, emptied first if it has grown beyond ``size`` entries; for results that can be computed again."""
    if len(memory) > size:
        memory.clear()
    return memory


def release_memory() -> None:
    """Return freed memory to the system, where the C library can: idle workers would hold on to it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def free_kept() -> None:
    """Drop what earlier tasks of this Python process kept, for a computation that needs the memory itself."""
    sys.modules.pop("_skiplens_worker_cache", None)
    release_memory()


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``ROWS_AT_ONCE``."""
    for whole in batches:
        for at in range(0, whole.num_rows, ROWS_AT_ONCE):
            yield whole.slice(at, ROWS_AT_ONCE)


def add_columns(df: DataFrame, new: StructType, prepare: Callable[[], Callable[[pa.RecordBatch], list]]) -> DataFrame:
    """Append the columns of ``new``, computed from Arrow batches of all columns of ``df``.

    ``prepare`` runs once per task and returns the function that computes the
    new columns of one batch.  An input column whose name a new column takes
    (whatever its case) is replaced.
    """
    taken = {f.name.lower() for f in new}
    kept = [i for i, name in enumerate(df.columns) if name.lower() not in taken]
    schema = StructType([df.schema[i] for i in kept] + list(new))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in in_slices(batches):
            columns = [batch.column(i) for i in kept] + compute(batch)
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in schema])
        release_memory()

    return df.mapInArrow(run, schema)


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a batch; null reads as the empty text."""
    return [t or "" for t in batch.column(batch.schema.get_field_index(column)).to_pylist()]


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This ends the lineage: later steps reread the files and recompute nothing
    when an executor is lost.
    """
    folder = new_run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
