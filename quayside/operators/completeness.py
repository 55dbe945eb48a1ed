"""Whether landed pages hold as many records as their feed declares."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quayside.sources.pages import PAGE_KEY, is_json, is_xml

#: Feeds that declare a total, by source and resource: its path in a page, and that of the records.
DECLARED = {
    ("engagement", "prospects"): ("$.meta.count", "$.data"),
    ("engagement", "accounts"): ("$.meta.count", "$.data"),
    ("meetings", "users"): ("$.total_records", "$.users"),
    ("meetings", "webinars"): ("$.total_records", "$.webinars"),
    ("meetings", "registrants"): ("$.total_records", "$.registrants"),
    ("meetings", "participants"): ("$.total_records", "$.participants"),
    ("surveys", "survey_responses"): ("$.total_count", "$.data"),
    ("crm", "query"): ("$.totalSize", "$.records"),
}
SOAP_RESULT = "Body struct<queryResponse: struct<result: struct<size: bigint, records: array<struct<Id: string>>>>>"


def _bodies(pages: DataFrame) -> DataFrame:
    """Every page of a declaring feed with its total and its number of records, null without a parseable body."""
    body, json_pages, declared, held = F.col("body"), [], None, None
    for (source, resource), (total, records) in DECLARED.items():
        here = (F.col("source") == source) & (F.col("resource") == resource)
        json_pages.append(here)
        n = F.get_json_object(body, total).try_cast("bigint")
        m = F.json_array_length(F.get_json_object(body, records))
        declared = F.when(here, n) if declared is None else declared.when(here, n)
        held = F.when(here, m) if held is None else held.when(here, m)
    feed = json_pages[0]
    for here in json_pages[1:]:
        feed = feed | here
    keep = [*PAGE_KEY, "landed_at", "page_id"]
    from_json = pages.where(feed).select(*keep, F.coalesce(is_json(body), F.lit(False)).alias("parsed"),
                                         declared.alias("declared"), held.cast("bigint").alias("held"))
    result = F.from_xml(body, SOAP_RESULT, {"ignoreNamespace": "true"})["Body"]["queryResponse"]["result"]
    from_soap = pages.where("source = 'billing' AND resource = 'payments'").select(
        *keep, is_xml(body).alias("parsed"), result["size"].alias("declared"),
        F.when(F.size(result["records"]) >= 0, F.size(result["records"])).cast("bigint").alias("held"))
    return from_json.union(from_soap)


def landing_completeness(pages: DataFrame) -> DataFrame:
    """One row for each landed feed and parent: declared and held records, and missing pages.

    Of each page number the latest landed body that parses counts.  A body without a record array
    holds none.  Page numbers from 1 to the highest landed one without such a body are missing.
    """
    bodies = _bodies(pages)
    counted = F.struct("landed_at", "page_id", "declared", F.coalesce("held", F.lit(0)).alias("held"))
    latest = bodies.groupBy(*PAGE_KEY).agg(F.max(F.when(F.col("parsed"), counted)).alias("p"))
    feeds = latest.groupBy("source", "resource", "parent_key").agg(
        F.max("p.declared").alias("declared"), F.coalesce(F.sum("p.held"), F.lit(0)).alias("held"),
        (F.greatest(F.max("page_no"), F.lit(0)) - F.count_if(F.col("p").isNotNull() & (F.col("page_no") >= 1)))
        .cast("bigint").alias("missing_pages"))
    return feeds.withColumn("complete", F.coalesce(
        (F.col("held") == F.col("declared")) & (F.col("missing_pages") == 0), F.lit(False)))
