"""Warehouse tables on plain Parquet that are changed by key, bucket by bucket.

A table is a folder.  Its rows lie in buckets by the hash of their key, each bucket in one or
more data folders.  A version is a small file that names the data folders of every bucket.
A change writes new data folders for the buckets it touches, then a new version that points to
them and, for all other buckets, to the folders of the version before.  Creating the version
file is the one step that makes a change visible, and of two writers only one can create it.

So a small batch rewrites few buckets however large the table is, readers always see a whole
version, and a run that fails leaves the table as it was.  Data folders are never changed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from quayside.session import scratch_dir
from quayside.sources import fs

BUCKET = "_bucket"
#: Rows without a whole key never match others; their bucket only grows.
NO_KEY = "none"


@dataclass(frozen=True)
class Version:
    """What one version of a table consists of; folders are relative to the table's."""

    number: int
    schema: StructType
    key: list[str]
    buckets: int | None
    folders: dict[str, list[str]] = field(default_factory=dict)
    #: The last micro-batch of a stream that the table holds.
    batch: int | None = None

    def text(self) -> str:
        return json.dumps({**self.__dict__, "schema": self.schema.jsonValue()})

    @classmethod
    def of(cls, text: str) -> Version:
        parts = json.loads(text)
        return cls(**{**parts, "schema": StructType.fromJson(parts["schema"])})


class KeyedTable:
    """The table in folder ``root``.  ``key`` and ``buckets`` count when its first version is made.

    A bucket is rewritten as a whole, so choose ``buckets`` for about 1 GB in each.  With None,
    every value of the one key column, such as a day, is a bucket.
    """

    def __init__(self, spark: SparkSession, root: str, key: str | list[str], buckets: int | None = 16):
        self.spark, self.root = spark, root.rstrip("/")
        self.key, self.buckets = [key] if isinstance(key, str) else list(key), buckets

    def current(self) -> Version | None:
        names = fs.list_names(self.spark, f"{self.root}/versions")
        done = [n for n in names if n.endswith(".json") and not n.startswith(".")]
        if not done:
            return None
        now = Version.of(fs.read_text(self.spark, f"{self.root}/versions/{done[-1]}"))
        if now.key != self.key:
            raise ValueError(f"{self.root} is keyed by {now.key}, not by {self.key}")
        return now

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """The rows of the current version, or of the buckets in which the keys of ``near`` lie."""
        now = self.current()
        if now is None:
            raise FileNotFoundError(f"{self.root} holds no table")
        names = now.folders if near is None else [
            r[0] for r in near.select(self._bucket(now.buckets)).distinct().collect()]
        return self._rows(now.schema, [f for b in names for f in now.folders.get(b, [])])

    def create(self, df: DataFrame) -> None:
        """Make the table with the columns and rows of ``df``, unless it exists."""
        if self.current() is None:
            self._commit(self._next(None, df), self._written(df, self.buckets))

    def replace(self, df: DataFrame, even_by_nothing: bool = False) -> bool:
        """Replace all rows.  Says whether it did: a table isn't emptied, unless ``even_by_nothing``."""
        before = self._next(self.current(), df)
        written = self._written(df, before.buckets)
        return bool(written or even_by_nothing) and self._commit(replace(before, schema=df.schema), written)

    def append(self, df: DataFrame) -> DataFrame:
        """Add rows, whatever their keys; ``df`` is computed once.  Gives them as the table holds them."""
        before = self._next(self.current(), df)
        written = self._written(self._conformed(df, before), before.buckets)
        if written:
            self._commit(before, _added(before.folders, written))
        return self._rows(before.schema, [f for folders in written.values() for f in folders])

    def upsert(self, df: DataFrame) -> bool:
        """Delete every row whose key is in ``df``, then insert all of ``df``.

        Repeated keys in ``df`` all stay; a key with a null matches nothing.  Says whether
        ``df`` had rows.  Rows that stay are rewritten only in the buckets of ``df``.
        """
        before = self._next(self.current(), df)
        written = self._written(self._conformed(df, before), before.buckets)
        touched = [b for b in written if b in before.folders and b != NO_KEY]
        kept = {}
        if touched:
            batch = self._rows(before.schema, [f for b in touched for f in written[b]])
            rows = self._rows(before.schema, [f for b in touched for f in before.folders[b]])
            kept = self._written(without_keys(rows, batch, self.key), before.buckets)
        others = {b: folders for b, folders in before.folders.items() if b not in touched}
        return bool(written) and self._commit(before, _added(_added(others, kept), written))

    def merge(self, df: DataFrame, combine: Callable[[DataFrame], DataFrame], batch: int | None = None) -> bool:
        """Rewrite the buckets of ``df`` as ``combine`` of their rows and those of ``df`` together.

        ``batch`` numbers the micro-batches of the one stream that feeds the table; a batch that
        it already holds changes nothing.
        """
        before = self._next(self.current(), df)
        if batch is not None and before.batch is not None and batch <= before.batch:
            return False
        written = self._written(self._conformed(df, before), before.buckets)
        old = [f for b in written for f in before.folders.get(b, [])]
        rows = self._rows(before.schema, [f for folders in written.values() for f in folders] + old)
        merged = self._written(combine(rows), before.buckets) if written else {}
        others = {b: folders for b, folders in before.folders.items() if b not in written}
        return bool(written) and self._commit(replace(before, batch=batch), _added(others, merged))

    def _next(self, now: Version | None, df: DataFrame) -> Version:
        return now or Version(-1, df.schema, self.key, self.buckets)

    def _conformed(self, df: DataFrame, to: Version) -> DataFrame:
        return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in to.schema.fields])

    def _rows(self, schema: StructType, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{f}" for f in folders])

    def _bucket(self, buckets: int | None) -> Column:
        keys = [F.col(f"`{k}`") for k in self.key]
        place = keys[0] if buckets is None else F.pmod(F.xxhash64(*keys), F.lit(buckets))
        return F.when(reduce(or_, [k.isNull() for k in keys]), NO_KEY).otherwise(place.cast("string"))

    def _written(self, df: DataFrame, buckets: int | None) -> dict[str, list[str]]:
        """Write rows to a new data folder; the folders of the buckets that have any.

        Spark splits a bucket with many rows over tasks and gives small ones to one task.
        """
        where = f"data/{uuid.uuid4().hex[:12]}"
        (df.withColumn(BUCKET, self._bucket(buckets)).hint("rebalance", BUCKET)
         .write.partitionBy(BUCKET).parquet(f"{self.root}/{where}"))
        names = fs.list_names(self.spark, f"{self.root}/{where}")
        return {n.partition("=")[2]: [f"{where}/{n}"] for n in names if n.startswith(f"{BUCKET}=")}

    def _commit(self, before: Version, folders: dict[str, list[str]]) -> bool:
        new = replace(before, number=before.number + 1, folders=folders)
        fs.create_text(self.spark, f"{self.root}/versions/{new.number:012d}.json", new.text())
        return True


def _added(folders: dict[str, list[str]], more: dict[str, list[str]]) -> dict[str, list[str]]:
    return folders | {b: folders.get(b, []) + new for b, new in more.items()}


def without_keys(rows: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """The rows whose key is not in the batch; null keys never match."""
    return rows.join(batch.select(*key), key, "left_anti").select(*rows.columns)


def latest_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key: the one greatest in ``order`` (partially aggregated)."""
    return df.groupBy(*key).agg(F.max_by(F.struct(*df.columns), F.struct(*order)).alias("_r")).select(
        *[F.col(f"_r.{c}").alias(c) for c in df.columns])


def warehouse_table(spark: SparkSession, target: str | None, name: str, key: str | list[str],
                    start: DataFrame | None = None) -> KeyedTable:
    """The table in folder ``target``, or a new one under the shared scratch folder.

    A table that doesn't exist yet starts with the rows of ``start``, if given.
    """
    table = KeyedTable(spark, target or scratch_dir(spark, name), key)
    if start is not None:
        table.create(start)
    return table
