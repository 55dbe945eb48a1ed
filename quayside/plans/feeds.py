"""Successive runs of several feeds on one table that lasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.tables import warehouse_table
from quayside.plans.files import file_upload_upsert
from quayside.plans.ingest import engagement_sync
from quayside.session import scratch_dir


def prospects_feed_runs(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """One prospects table after four runs: upload files, engagement pages, the same pages again, and nothing.

    Each run starts from what the last one left in the folder ``target``, by default a new one.
    The last two runs change no row.
    """
    where = target or scratch_dir(spark, "prospects-feeds")
    file_upload_upsert(spark, tables_dir, where)
    for _ in range(2):
        synced = engagement_sync(spark, tables_dir, where)
    table = warehouse_table(spark, where, "prospects-feeds", "id")
    table.upsert(synced.limit(0))
    return table.read()
