"""CRM object pages: query pages typed by the object's describe document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from quayside.functions.times import parse_accepted_instant, parse_offset_instant, seconds_text
from quayside.sources.pages import latest_pages, select_pages

SOURCE = "crm"
KEY = ["resource", "parent_key", "page_no"]
TEXT_TYPES = {"id", "email", "string", "reference", "textarea", "picklist", "url", "phone"}


def describe_fields(pages: DataFrame, obj: str) -> list[tuple[str, str]]:
    """``(name, type)`` of the object's described fields, in describe order.

    This is metadata of one object (tens of fields), read once to build the schema
    before the record plan is made.
    """
    latest = latest_pages(select_pages(pages, SOURCE, "describe").where(F.col("parent_key") == obj), key=KEY)
    doc = latest.orderBy(F.col("landed_at").desc(), F.col("page_id").desc()).select(
        F.from_json("body", "fields array<struct<name: string, type: string>>")["fields"].alias("f")).first()
    if doc is None or doc["f"] is None:
        raise ValueError(f"no describe document for {obj}")
    return [(f["name"], f["type"]) for f in doc["f"]]


def query_records(pages: DataFrame, obj: str, names: list[str]) -> DataFrame:
    """Each record of the object's counted query pages with the named fields as landed
    text (the ``attributes`` object is not read)."""
    latest = latest_pages(select_pages(pages, SOURCE, "query").where(F.col("parent_key") == obj), key=KEY)
    schema = ", ".join(f"`{n}` string" for n in names)
    return latest.select(F.explode(F.from_json("body", f"records array<struct<{schema}>>")["records"]).alias("r")).select(
        *[F.col(f"r.`{n}`").alias(n) for n in names]
    )


def typed_value(text: Column, kind: str) -> Column:
    """Landed text as the described type; a value that does not parse is null."""
    if kind in ("int", "long"):
        return text.try_cast("long")
    if kind in ("double", "currency", "percent"):
        return text.try_cast("double")
    if kind == "boolean":
        return text.try_cast("boolean")
    if kind == "date":
        return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast("date"))
    if kind == "datetime":
        return parse_accepted_instant(text)
    return text


def object_scan(pages: DataFrame, obj: str) -> DataFrame:
    """All described fields of every record, named and typed by the describe document."""
    fields = describe_fields(pages, obj)
    recs = query_records(pages, obj, [n for n, _ in fields])
    return recs.select(*[typed_value(F.col(f"`{n}`"), t).alias(n) for n, t in fields])


def epoch_seconds_micros(text: Column, kind: str) -> Column:
    if kind == "date":
        return F.unix_date(typed_value(text, "date")).cast("long") * F.lit(86_400_000_000)
    return F.unix_micros(parse_offset_instant(text))


def epoch_seconds(df: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """Columns declared ``date`` or ``datetime`` become epoch seconds as text
    (``631152000.0``) when every non-null value converts; otherwise the whole column
    keeps its landed text.  A datetime must name its offset.  One aggregation decides, per column, before the plan is built.
    """
    targets = [c for c, k in kinds.items() if k in ("date", "datetime") and c in df.columns]
    if not targets:
        return df
    fails = df.agg(*[
        F.count_if(F.col(f"`{c}`").isNotNull() & epoch_seconds_micros(F.col(f"`{c}`"), kinds[c]).isNull()).alias(c)
        for c in targets
    ]).first()
    convert = {c for c in targets if fails[c] == 0}
    return df.select(*[
        seconds_text(epoch_seconds_micros(F.col(f"`{c}`"), kinds[c])).alias(c) if c in convert else F.col(f"`{c}`")
        for c in df.columns
    ])
