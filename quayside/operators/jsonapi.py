"""JSON:API resources (``{data:[{type,id,attributes,relationships}], links:{next}}``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from quayside.operators.chains import reachable
from quayside.sources.pages import keep_through_first, latest_pages

PAGE_SIZE = 100


def page_schema(attributes: str) -> str:
    return (f"data array<struct<type: string, id: bigint, attributes: struct<{attributes}>, "
            f"relationships: map<string, string>>>, links struct<next: string>")


def parse_pages(pages: DataFrame, attributes: str) -> DataFrame:
    """Latest parseable page per (resource, page_no), with its body parsed."""
    latest = latest_pages(pages, key=["resource", "page_no"])
    return latest.select("resource", "page_no", "landed_at", F.from_json("body", page_schema(attributes)).alias("j"))


def next_page_no(next_link: Column, page_size: int = PAGE_SIZE) -> Column:
    offset = F.regexp_extract(next_link, r"page(?:\[|%5B)offset(?:\]|%5D)=(\d+)", 1).try_cast("long")
    return (F.floor(offset / F.lit(page_size)) + 1).cast("int")


def walked_pages(parsed: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Pages reached by following ``links.next`` from page 1 of each resource.

    A page with empty ``data`` ends the walk (and gives no rows), as do a missing next
    link, an offset that does not move, and a link to a page that was never landed.
    """
    empty = F.coalesce(F.size("j.data"), F.lit(0)) <= 0
    links = parsed.select(
        "resource", "page_no", F.when(~empty, next_page_no(F.col("j.links.next"), page_size)).alias("next_no")
    )
    reached = reachable(links, ["resource"], "page_no", "next_no", 1)
    return parsed.join(reached, ["resource", "page_no"], "left_semi")


def through_first_empty(parsed: DataFrame) -> DataFrame:
    """Pages up to the first one with empty ``data``; later pages are ignored."""
    return keep_through_first(parsed, ["resource"], F.coalesce(F.size("j.data"), F.lit(0)) == 0)


def records(parsed: DataFrame) -> DataFrame:
    """One row per record: ``resource, page_no, landed_at, pos, rec``."""
    return parsed.select("resource", "page_no", "landed_at", F.posexplode("j.data").alias("pos", "rec"))


def relationship_ids(rels: Column, types: list[str]) -> list[Column]:
    """One column per related type: the id of the last relationship (in body order)
    whose data is an object or non-empty list of that type (first item for lists)."""
    entries = F.transform(F.map_entries(rels), lambda e: F.struct(
        F.coalesce(F.get_json_object(e["value"], "$.data.type"),
                   F.get_json_object(e["value"], "$.data[0].type")).alias("type"),
        F.coalesce(F.get_json_object(e["value"], "$.data.id"),
                   F.get_json_object(e["value"], "$.data[0].id")).alias("id"),
    ))
    out = []
    for t in types:
        hits = F.filter(entries, lambda x: x["type"] == F.lit(t))
        out.append(F.try_element_at(hits, F.lit(-1))["id"].try_cast("long").alias(t))
    return out


def flatten(recs: DataFrame, attribute_names: list[str], relationship_types: list[str]) -> DataFrame:
    """``id``, every declared attribute under its own name, one column per related type."""
    return recs.select(
        F.col("rec.id").alias("id"),
        *[F.col(f"rec.attributes.{a}").alias(a) for a in attribute_names],
        *relationship_ids(F.col("rec.relationships"), relationship_types),
    )


PROSPECT_ATTRIBUTES = ("firstName string, lastName string, emails array<string>, title string, company string, "
                       "tags array<string>, createdAt string, updatedAt string, engagedScore double, "
                       "optedOut boolean, addressCity string")
PROSPECT_ATTRIBUTE_NAMES = ["firstName", "lastName", "emails", "title", "company", "tags", "createdAt",
                            "updatedAt", "engagedScore", "optedOut", "addressCity"]
PROSPECT_RELATIONSHIPS = ["account", "user", "stage", "sequenceState"]
ACCOUNT_ATTRIBUTES = "name string, domain string, description string, numberOfEmployees bigint, tags array<string>"
ACCOUNT_ATTRIBUTE_NAMES = ["name", "domain", "description", "numberOfEmployees", "tags"]
