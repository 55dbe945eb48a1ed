"""Stored SQL and external databases as sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def database_scan(spark: SparkSession, url: str, query: str, partition_column: str, lower: int, upper: int,
                  num_partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a query result from an external SQL database over JDBC, split into
    ``num_partitions`` parallel ranges of ``partition_column`` between ``lower`` and
    ``upper`` (rows outside the bounds still land in the first or last range)."""
    return spark.read.jdbc(url, f"({query}) q", column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=properties or {})
