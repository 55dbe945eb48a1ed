"""Meetings platform pages: numbered pages of users, webinars, registrants, participants,
and single webinar documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quayside.sources.pages import drop_from_first, iso_instant, latest_pages, select_pages

SOURCE = "meetings"
KEY = ["resource", "parent_key", "page_no"]
STOP_CODES = (403, 3001)
WEBINAR_FIELDS = ["uuid", "id", "host_id", "topic", "type", "start_time", "duration", "timezone", "created_at", "join_url"]
WEBINAR_SCHEMA = ("uuid string, id bigint, host_id string, topic string, type bigint, start_time string, "
                  "duration bigint, timezone string, created_at string, join_url string")


def numbered_pages(pages: DataFrame, resources: list[str], array_fields: list[str]) -> tuple[DataFrame, DataFrame]:
    """Counted numbered pages with their record arrays parsed, and the rejected pages.

    A page without ``page_count`` is rejected; pages above ``page_count`` give nothing;
    a participant page with code 403 or 3001 ends its parent (no later page counts).
    """
    fields = ", ".join(f"{f} array<string>" for f in array_fields)
    latest = latest_pages(select_pages(pages, SOURCE, resources), key=KEY)
    parsed = latest.select(*KEY, "page_id", F.from_json("body", f"page_count int, code int, {fields}").alias("j"))
    stop = (F.col("resource") == "participants") & F.col("j.code").isin(list(STOP_CODES))
    live = drop_from_first(parsed, ["resource", "parent_key"], stop)
    rejected = live.where(F.col("j.page_count").isNull() & ~F.col("j.code").isin(list(STOP_CODES)).eqNullSafe(True)).select(
        "page_id", *KEY, F.lit("missing_page_count").alias("reason"))
    counted = live.where(F.col("j.page_count").isNotNull() & (F.col("page_no") <= F.col("j.page_count")))
    return counted, rejected


def numbered_records(pages: DataFrame, resources=("registrants", "participants")) -> tuple[DataFrame, DataFrame]:
    """One row per array element of the counted pages, the element kept as JSON text."""
    counted, rejected = numbered_pages(pages, list(resources), list(resources))
    arr = F.coalesce(*[F.when(F.col("resource") == r, F.col(f"j.{r}")) for r in resources])
    out = counted.select("resource", "parent_key", "page_no", F.posexplode(arr).alias("pos", "record"))
    return out, rejected


def host_webinars(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Webinars of every listed host (host id stamped from the parent page), and rejects."""
    counted, rejected = numbered_pages(pages, ["users", "webinars"], ["users", "webinars"])
    hosts = counted.where(F.col("resource") == "users").select(
        F.explode("j.users").alias("u")).select(F.get_json_object("u", "$.id").alias("parent_key")).distinct()
    webinars = counted.where(F.col("resource") == "webinars").join(hosts, "parent_key", "left_semi")
    rows = webinars.select("parent_key", F.explode("j.webinars").alias("w")).select(
        "parent_key", F.from_json("w", WEBINAR_SCHEMA).alias("w"))
    out = rows.select(*[
        F.col("parent_key").alias("host_id") if f == "host_id"
        else iso_instant(F.col(f"w.{f}")).alias(f) if f in ("start_time", "created_at")
        else F.col(f"w.{f}").alias(f)
        for f in WEBINAR_FIELDS
    ])
    return out, rejected


def webinar_documents(pages: DataFrame) -> DataFrame:
    """One row per webinar document with only the ten fixed fields."""
    latest = latest_pages(select_pages(pages, SOURCE, "webinar"), key=KEY)
    d = latest.select(F.from_json("body", WEBINAR_SCHEMA).alias("w"))
    return d.select(*[
        iso_instant(F.col(f"w.{f}")).alias(f) if f in ("start_time", "created_at") else F.col(f"w.{f}").alias(f)
        for f in WEBINAR_FIELDS
    ])
