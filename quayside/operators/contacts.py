"""Contact-hub list pages and booking documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quayside.sources.pages import iso_instant, keep_through_first, latest_pages, select_pages

KEY = ["resource", "parent_key", "page_no"]


def list_memberships(pages: DataFrame, properties=("email", "firstname", "lifecyclestage")) -> DataFrame:
    """One row per contact entry of each list's counted pages.

    A list's pages count in page order up to and including the first page whose
    ``vid-offset`` is 0 or whose contacts array is empty.
    """
    latest = latest_pages(select_pages(pages, "contacts", "list_contacts"), key=KEY)
    schema = "contacts array<struct<vid: bigint, properties: map<string, struct<value: string>>>>, `vid-offset` bigint"
    parsed = latest.select(*KEY, F.from_json("body", schema).alias("j"))
    terminal = (F.col("j.`vid-offset`") == 0) | (F.coalesce(F.size("j.contacts"), F.lit(0)) <= 0)
    counted = keep_through_first(parsed, ["resource", "parent_key"], terminal)
    c = counted.select(F.col("parent_key").alias("list_id"), F.explode("j.contacts").alias("c"))
    props = F.col("c.properties")
    return c.select(
        "list_id", F.col("c.vid").alias("vid"),
        *[props.getItem(p)["value"].alias(p) for p in properties],
        F.timestamp_millis(props.getItem("lastmodifieddate")["value"].try_cast("long")).alias("lastmodified"),
    )


def booking_documents(pages: DataFrame) -> DataFrame:
    """One row per booking document with the requested fields, keyed by profile and booking."""
    latest = latest_pages(select_pages(pages, "bookings", "booking"), key=KEY)
    schema = "id string, startsAt string, endsAt string, timeZone string, cancelled boolean"
    d = latest.select("parent_key", F.from_json("body", schema).alias("b"))
    return d.select(
        F.split(F.col("parent_key"), "/").getItem(0).alias("profile_id"), F.col("b.id").alias("booking_id"),
        iso_instant(F.col("b.startsAt")).alias("starts_at"), iso_instant(F.col("b.endsAt")).alias("ends_at"),
        F.col("b.timeZone").alias("time_zone"), F.col("b.cancelled").alias("cancelled"),
    )
