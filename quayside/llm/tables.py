"""Small helpers around tables that an operator writes while it runs."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_dir

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The new folders that ``stored`` has written in this run.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    This cuts the lineage: a lost executor costs a read, not the work behind the table.  The
    shuffle files behind it serve nobody afterwards, so Spark may delete them at once.
    """
    spark, path = df.sparkSession, scratch_dir(df.sparkSession, name)
    before = spark.conf.get(_CLEAN_UP)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files behind tables that ``stored`` returned, once nothing reads them any more.

    Any other table, also one derived from a stored table, is left alone.
    """
    for table in tables:
        if path := _folders.pop(table, None):
            context = table.sparkSession.sparkContext
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def sent_if_small(df: DataFrame, most_rows: int = 250_000) -> DataFrame:
    """Marks a stored table of a few short columns for broadcast, if its rows are few enough.

    Beyond that the join shuffles both sides.
    """
    return F.broadcast(df) if df.count() <= most_rows else df


def text_key(column: str = "text") -> Column:
    """16 bytes that stand for a whole text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col(column), F.lit(""))))


def lean(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """The same work for ``mapInArrow``, which gives freed memory back to the system when a task ends.

    Spark reuses Python workers, and their allocators would keep some hundred megabytes for good.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from work(batches)
        finally:
            gc.collect()
            pa.default_memory_pool().release_unused()
            if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries have it
                trim(0)
    return run
