"""Landed API responses: one row per fetched page ``(page_id, source, resource, parent_key,
page_no, landed_at, http_status, body)``.

The pager of each vendor is replaced by rules over this table.  A page key may be landed
several times (retries, re-runs, truncated copies); the counted version of a page is the
latest-landed body that parses.  Choosing it is one aggregation with partial
(map-side) combine, so a page landed many times costs one row per map task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

PAGE_KEY = ["source", "resource", "parent_key", "page_no"]

# XML well-formedness is tested by parsing into a schema that holds only the
# corrupt-record column: a well-formed document leaves it null.
_XML_PROBE_SCHEMA = "_probe string, _corrupt_record string"


def is_json(body: Column) -> Column:
    """True when the body is one well-formed JSON document (object, array or scalar).

    It must fit whole into an array and into an object: text behind a document could close one
    of them early, but not both.  Repeated keys are allowed.
    """
    in_array = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"x":'), body, F.lit("}")))) == 1
    return F.coalesce(in_array & in_object, F.lit(False))


def is_xml(body: Column) -> Column:
    parsed = F.from_xml(body, _XML_PROBE_SCHEMA)
    return body.isNotNull() & parsed["_corrupt_record"].isNull()


def parseable(body: Column, fmt: str = "json") -> Column:
    return is_xml(body) if fmt == "xml" else is_json(body)


def select_pages(pages: DataFrame, source: str, resources: str | list[str] | None = None) -> DataFrame:
    """Rows of one source (and optionally some resources); pushed down to the Parquet scan."""
    out = pages.where(F.col("source") == source)
    if resources is not None:
        names = [resources] if isinstance(resources, str) else list(resources)
        out = out.where(F.col("resource").isin(names))
    return out


def latest_pages(pages: DataFrame, fmt: str = "json", key: list[str] | None = None) -> DataFrame:
    """Per page key, the latest-landed body that parses (ties broken by page_id).

    Returns ``key + [page_id, landed_at, http_status, body]``.
    """
    key = key or PAGE_KEY
    ranked = F.struct("landed_at", "page_id")
    picked = F.struct("page_id", "landed_at", "http_status", "body")
    return (
        pages.where(parseable(F.col("body"), fmt))
        .groupBy(*key)
        .agg(F.max_by(picked, ranked).alias("p"))
        .select(*key, "p.page_id", "p.landed_at", "p.http_status", "p.body")
    )


def _first_page_where(flagged: DataFrame, group: list[str], flag: str) -> DataFrame:
    """Per group, the smallest page_no whose ``flag`` is true, keyed by renamed columns."""
    return (
        flagged.where(F.col(flag)).groupBy(*group).agg(F.min("page_no").alias("_stop"))
        .select(*[F.col(c).alias(f"_k_{c}") for c in group], "_stop")
    )


def _join_stops(flagged: DataFrame, stops: DataFrame, group: list[str]) -> DataFrame:
    cond = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in group]
    return flagged.join(stops, on=cond, how="left").drop(*[f"_k_{c}" for c in group])


def keep_through_first(pages: DataFrame, group: list[str], is_terminal: Column) -> DataFrame:
    """Keep the pages of each group up to and including the first terminal page.

    The first terminal page number per group comes from a grouped ``min`` (partially
    aggregated), joined back on the group key, so a group with a very large number of
    pages is not pulled into one task the way a window over the group would be.
    """
    flagged = pages.withColumn("_terminal", is_terminal)
    joined = _join_stops(flagged, _first_page_where(flagged, group, "_terminal"), group)
    return joined.where(F.col("_stop").isNull() | (F.col("page_no") <= F.col("_stop"))).drop("_terminal", "_stop")


def drop_from_first(pages: DataFrame, group: list[str], is_stop: Column) -> DataFrame:
    """Drop the first stop page of each group and every later page."""
    flagged = pages.withColumn("_stop_here", is_stop)
    joined = _join_stops(flagged, _first_page_where(flagged, group, "_stop_here"), group)
    return joined.where(F.col("_stop").isNull() | (F.col("page_no") < F.col("_stop"))).drop("_stop_here", "_stop")


def iso_instant(text: Column) -> Column:
    """ISO-8601 text with an offset or ``Z`` (e.g. ``2025-05-09T21:56:06Z``) as an instant."""
    return text.try_cast("timestamp")


REJECT_REASONS = ["null_body", "unparseable", "error_status", "error_object", "missing_page_count"]

_NUMBERED = ["users", "webinars", "registrants", "participants"]


def page_rejects(pages: DataFrame) -> DataFrame:
    """Every landed page a sync must reject, with the first reason that applies.

    Reasons in order: ``null_body``; ``unparseable`` (XML for billing, JSON otherwise);
    ``error_status`` (HTTP 400 or more); ``error_object`` (an attendee page whose body is
    an object rather than an array); ``missing_page_count`` (numbered meeting pages).
    Each row is judged alone, so the check is a single narrow projection.
    """
    body = F.col("body")
    is_billing = F.col("source") == "billing"
    well_formed = F.when(is_billing, is_xml(body)).otherwise(is_json(body))
    is_array = F.json_array_length(body).isNotNull()
    numbered = (F.col("source") == "meetings") & F.col("resource").isin(_NUMBERED)
    has_page_count = F.get_json_object(body, "$.page_count").isNotNull()
    reason = (
        F.when(body.isNull(), "null_body")
        .when(~well_formed, "unparseable")
        .when(F.col("http_status") >= 400, "error_status")
        .when((F.col("source") == "webinars") & (F.col("resource") == "attendees") & ~is_array, "error_object")
        .when(numbered & ~has_page_count, "missing_page_count")
    )
    return (
        pages.select("page_id", "source", "resource", "parent_key", "page_no", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
