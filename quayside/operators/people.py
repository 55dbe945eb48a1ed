"""Records of several platforms that belong to one person.

Two records with an address in common are one person, and so are all records that a chain of
shared addresses connects.  Every address starts as a label.  In each round a label gives way
to the least label that shares a record with it, chains of such steps are cut short by
doubling, and the records take the new labels.  It ends when each record has one label left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quayside.session import stored


def addresses_of(df: DataFrame, platform: str, record: str, email: str, several: bool = False) -> DataFrame:
    """``platform, record_id, address`` for every record's address, or ``several`` joined by commas.

    Addresses are lower-cased without surrounding spaces; those without ``@`` and records
    without an id are left out.
    """
    address = F.explode(F.split(email, ",")) if several else F.col(email)
    rows = df.where(F.col(record).isNotNull()).select(
        F.lit(platform).alias("platform"), F.col(record).cast("string").alias("record_id"), address.alias("address"))
    return rows.withColumn("address", F.lower(F.trim("address"))).where(F.contains("address", F.lit("@")))


def _followed(steps: DataFrame) -> DataFrame:
    """``label, up`` with every ``up`` moved to the end of its chain of steps."""
    while True:
        further = steps.where("label != up").select(F.col("label").alias("up"), F.col("up").alias("next"))
        moved = stored(steps.join(further, "up", "left").select(
            "label", F.coalesce("next", "up").alias("up"), F.col("next").isNotNull().alias("moved")), "label-steps")
        steps = moved.select("label", "up")
        if moved.where("moved").isEmpty():
            return steps


def persons(addresses: DataFrame) -> DataFrame:
    """``platform, record_id, person``: the least address of all records of the same person."""
    record = ["platform", "record_id"]
    links = stored(addresses.select(*record, F.col("address").alias("label")).distinct(), "labels")
    while True:
        lowest = links.groupBy(*record).agg(F.min("label").alias("low"), F.count("*").alias("labels"))
        apart = stored(lowest.where("labels > 1").select(*record, "low"), "records-apart")
        if apart.isEmpty():
            return links.withColumnRenamed("label", "person")
        steps = links.join(apart, record).groupBy("label").agg(F.min("low").alias("up"))
        ends = _followed(stored(steps, "label-steps"))
        links = stored(links.join(ends, "label", "left").select(
            *record, F.coalesce("up", "label").alias("label")).distinct(), "labels")
