"""SOAP query pages of the billing system (XML), read with the built-in XML parser."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quayside.sources.pages import keep_through_first, latest_pages, select_pages

PAYMENT_FIELDS = ["Id", "AccountId", "Amount", "Status", "EffectiveDate", "UpdatedDate", "ReferenceId"]
XML_OPTIONS = {"ignoreNamespace": "true", "ignoreSurroundingSpaces": "false"}


def record_pages(pages: DataFrame, resource: str, fields: list[str]) -> DataFrame:
    """Counted pages (latest parseable per page_no, through the first ``done = true``)."""
    latest = latest_pages(select_pages(pages, "billing", resource), fmt="xml", key=["resource", "page_no"])
    rec = ", ".join(f"{f}: string" for f in fields)
    schema = f"Body struct<queryResponse: struct<result: struct<done: string, queryLocator: string, records: array<struct<{rec}>>>>>"
    parsed = latest.select("resource", "page_no", F.from_xml("body", schema, XML_OPTIONS)["Body"]["queryResponse"]["result"].alias("res"))
    return keep_through_first(parsed, ["resource"], F.trim(F.col("res.done")) == "true")


def soap_records(pages: DataFrame, resource: str = "payments", fields=tuple(PAYMENT_FIELDS)) -> DataFrame:
    """One row per ``records`` element: page_no, pos, and each field's text (lower-cased names)."""
    counted = record_pages(pages, resource, list(fields))
    r = counted.select("page_no", F.posexplode("res.records").alias("pos", "r"))
    return r.select(F.col("page_no").cast("int"), F.col("pos").cast("int"),
                    *[F.col(f"r.{f}").alias(f.lower()) for f in fields])
