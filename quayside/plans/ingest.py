"""API → warehouse jobs over landed response pages."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from quayside.functions.cleaning import clean_values
from quayside.functions.times import normalize_timestamp, utc_text, utc_wall_clock, parse_accepted_instant
from quayside.functions.values import strip_newlines_all
from quayside.operators import contacts as C, crm as CRM, jsonapi as JA, meetings as M, soap as S
from quayside.operators import surveys as SV, webinars as W
from quayside.operators.conform import conform_columns
from quayside.operators.tables import warehouse_table
from quayside.session import scratch_dir, use_utc, workers_can_import
from quayside.sources.pages import page_rejects, select_pages
from quayside.sources.tables import read_table

log = logging.getLogger(__name__)


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "landed_pages")


def _quarantine(spark: SparkSession, rejects: DataFrame, name: str) -> None:
    if not rejects.isEmpty():
        where = scratch_dir(spark, name)
        rejects.write.parquet(where)
        log.warning("rejected landed pages written to %s", where)


# ------------------------------------------------------------- page readers

def landed_page_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed page a sync must reject, with the first reason that applies.

    The rejected pages are also written to a quarantine table.
    """
    rejects = page_rejects(_pages(spark, tables_dir))
    _quarantine(spark, rejects, "landed-page-rejects")
    return rejects


def numbered_page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrant and participant records of numbered meeting pages."""
    out, rejected = M.numbered_records(_pages(spark, tables_dir))
    _quarantine(spark, rejected, "numbered-page-rejects")
    return out


def cursor_page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the JSON:API pages reached by following next links from page 1."""
    pages = select_pages(_pages(spark, tables_dir), "engagement", ["prospects", "accounts"])
    parsed = JA.parse_pages(pages, "name string")
    return JA.records(JA.walked_pages(parsed)).select(
        "resource", F.col("page_no").cast("int"), F.col("rec.id").alias("id"), F.col("rec.type").alias("type"))


def xml_page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment records of the SOAP query pages through the page marked done, as text."""
    return S.soap_records(_pages(spark, tables_dir))


def object_scan(spark: SparkSession, tables_dir: str, obj: str = "Contact") -> DataFrame:
    """Every field of every record of a CRM object, typed by its describe document."""
    return CRM.object_scan(_pages(spark, tables_dir), obj)


def document_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten fixed fields of each landed webinar document."""
    return M.webinar_documents(_pages(spark, tables_dir))


# ------------------------------------------------------------- engagement platform

def _prospect_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = select_pages(_pages(spark, tables_dir), "engagement", "prospects")
    parsed = JA.through_first_empty(JA.parse_pages(pages, JA.PROSPECT_ATTRIBUTES))
    return JA.records(parsed)


def jsonapi_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prospect records as id, every attribute and one column per related type."""
    return JA.flatten(_prospect_records(spark, tables_dir), JA.PROSPECT_ATTRIBUTE_NAMES, JA.PROSPECT_RELATIONSHIPS)


def conform_accounts(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Account records conformed to the field list id, name, domain, numberOfEmployees, industry."""
    pages = select_pages(_pages(spark, tables_dir), "engagement", "accounts")
    parsed = JA.walked_pages(JA.parse_pages(pages, JA.ACCOUNT_ATTRIBUTES))
    flat = JA.flatten(JA.records(parsed), JA.ACCOUNT_ATTRIBUTE_NAMES, [])
    fields = [("id", "bigint"), ("name", "string"), ("domain", "string"), ("numberOfEmployees", "bigint"),
              ("industry", "string")]
    return conform_columns(flat, fields, strict=strict)


def clean_prospects_api(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened prospects cleaned by the API profile."""
    flat = jsonapi_flatten(spark, tables_dir).select(
        "id", "firstName", "lastName", "emails", "title", "company", "tags", "addressCity", "engagedScore", "optedOut")
    return clean_values(flat, "api")


PROSPECT_TARGET = [("id", "bigint"), ("firstname", "string"), ("lastname", "string"), ("emails", "string"),
                   ("title", "string"), ("company", "string"), ("tags", "string"), ("createdat", "timestamp_ntz"),
                   ("updatedat", "timestamp_ntz"), ("account", "bigint"), ("user", "bigint"), ("stage", "bigint")]


def prospect_batch(records: DataFrame) -> DataFrame:
    """Flattened, conformed and cleaned prospect rows in the warehouse column order.

    Times are parsed first (cleaning removes ``:``), then text is cleaned by the API
    profile: empty to null, lists joined, ``' % :`` removed, cut to 300 characters.
    """
    flat = JA.flatten(records, JA.PROSPECT_ATTRIBUTE_NAMES, JA.PROSPECT_RELATIONSHIPS)
    named = flat.select(
        "id", F.col("firstName").alias("firstname"), F.col("lastName").alias("lastname"), "emails", "title", "company",
        "tags", utc_wall_clock(parse_accepted_instant(F.col("createdAt"))).alias("createdat"),
        utc_wall_clock(parse_accepted_instant(F.col("updatedAt"))).alias("updatedat"), "account", "user", "stage",
    )
    cleaned = clean_values(named, "api", ["firstname", "lastname", "emails", "title", "company", "tags"])
    return conform_columns(cleaned, PROSPECT_TARGET)


def engagement_sync(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load landed prospect pages into the prospects table by delete-then-insert on id.

    ``target`` is the folder of a table that lasts from run to run; it starts as
    ``prospects_current``.  Unparseable or empty bodies are quarantined.  A rerun with the
    same pages gives the same rows, and no pages leave the table as it is.
    """
    pages = _pages(spark, tables_dir)
    prospects = select_pages(pages, "engagement", "prospects")
    _quarantine(spark, page_rejects(prospects), "engagement-rejects")
    table = warehouse_table(spark, target, "prospects", "id", read_table(spark, tables_dir, "prospects_current"))
    table.upsert(prospect_batch(_prospect_records(spark, tables_dir)))
    return table.read()


# ------------------------------------------------------------- webinars

def webinar_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per embedded webinar with its first time slot."""
    return W.webinar_rows(_pages(spark, tables_dir))


def session_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per webinar session."""
    return W.session_rows(_pages(spark, tables_dir)).drop("parent_key")


def registrant_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per registrant with the parent webinar key."""
    return W.registrant_rows(_pages(spark, tables_dir))


def attendee_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per attendee with keys; entries without keys go to a reject folder."""
    good, rejects = W.attendee_rows(W.attendee_entries(_pages(spark, tables_dir)))
    _quarantine(spark, rejects, "attendee-rejects")
    return good.drop("parent_key")


def clean_registrants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrant text cleaned by the webinar profile (no length cap)."""
    regs = W.registrant_rows(_pages(spark, tables_dir))
    return clean_values(regs, "webinar", ["firstname", "email", "lastname", "status", "joinurl", "timezone", "webinarkey"])


def parent_child_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrants of each listed webinar, stamped with the parent webinar key."""
    return W.registrants_of_parents(_pages(spark, tables_dir))


def _upserted(spark: SparkSession, target: str | None, name: str, batch: DataFrame, key: str) -> DataFrame:
    """The table after an upsert; it starts without rows."""
    table = warehouse_table(spark, target, name, key, batch.limit(0))
    table.upsert(batch)
    return table.read()


def webinar_sync(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load webinars, sessions, registrants and attendees into four tables.

    Sessions and registrants are read only for loaded webinars, attendees only for a
    loaded session of that same webinar.  Each table is upserted by its key (attendees
    by registrant key alone); empty batches change nothing.  ``target`` is the folder of the
    tables, if they last from run to run.  Returns the attendee table.
    """
    pages = _pages(spark, tables_dir)
    root = target or scratch_dir(spark, "webinar-sync")
    text = ["firstname", "email", "lastname", "status", "joinurl", "timezone", "webinarkey", "sessionkey", "subject",
            "webinarid"]

    def load(name: str, batch: DataFrame, key: str) -> DataFrame:
        batch = clean_values(batch, "webinar", [c for c in batch.columns if c in text])
        return _upserted(spark, f"{root}/{name}", name, batch, key)

    webinars = W.webinar_rows(pages)
    keys = webinars.select("webinarkey").distinct()
    sessions = W.session_rows(pages).join(keys.withColumnRenamed("webinarkey", "parent_key"), "parent_key", "left_semi")
    registrants = W.registrant_rows(pages).join(keys, "webinarkey", "left_semi")
    pairs = sessions.select(F.concat_ws("/", "webinarkey", "sessionkey").alias("parent_key")).distinct()
    good, rejects = W.attendee_rows(W.attendee_entries(pages))
    _quarantine(spark, rejects, "attendee-rejects")
    attendees = good.join(pairs, "parent_key", "left_semi").drop("parent_key")

    load("webinars", webinars, "webinarkey")
    load("sessions", sessions.drop("parent_key"), "sessionkey")
    load("registrants", registrants, "registrantkey")
    return load("attendees", attendees, "registrantkey")


# ------------------------------------------------------------- meetings platform

MEETING_TEXT = ["uuid", "host_id", "topic", "timezone", "join_url"]


def meeting_webinar_refresh(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Rebuild the meeting webinar table from landed user and webinar pages.

    All rows are replaced; without any webinar the table stays as it is.
    """
    webinars, rejected = M.host_webinars(_pages(spark, tables_dir))
    _quarantine(spark, rejected, "meeting-page-rejects")
    batch = clean_values(webinars, "api", MEETING_TEXT)
    table = warehouse_table(spark, target, "meeting-webinars", "id", batch.limit(0))
    table.replace(batch)
    return table.read()


# ------------------------------------------------------------- surveys

def survey_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per survey: id, title and response counts."""
    return SV.survey_summary(_pages(spark, tables_dir))


def survey_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions of each survey."""
    return SV.survey_questions(_pages(spark, tables_dir))


def survey_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer options of each kept question."""
    return SV.survey_options(_pages(spark, tables_dir))


def survey_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per response, question and chosen option."""
    return SV.survey_answers(_pages(spark, tables_dir))


def survey_sync(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load summary, question, option and answer tables; returns the answer table.

    The first three are replaced by what the pages hold.  Answers are upserted by id, and
    answers of one batch whose ids collide all stay.
    """
    pages = _pages(spark, tables_dir)
    root = target or scratch_dir(spark, "survey-sync")
    for name, rows in (("summary", SV.survey_summary(pages)), ("questions", SV.survey_questions(pages)),
                       ("options", SV.survey_options(pages))):
        warehouse_table(spark, f"{root}/{name}", name, rows.columns[0]).replace(rows)
    return _upserted(spark, f"{root}/answers", "answers", SV.survey_answers(pages), "id")


# ------------------------------------------------------------- contacts and bookings

def contact_list_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of every contact list with e-mail, first name, stage and last change."""
    return C.list_memberships(_pages(spark, tables_dir))


def booking_document_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested fields of each landed booking document."""
    return C.booking_documents(_pages(spark, tables_dir))


# ------------------------------------------------------------- CRM objects

def contact_epoch_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact birthdate and last-modified time as epoch seconds when a column converts whole."""
    pages = _pages(spark, tables_dir)
    kinds = dict(CRM.describe_fields(pages, "Contact"))
    recs = CRM.query_records(pages, "Contact", ["Id", "Birthdate", "LastModifiedDate"])
    out = CRM.epoch_seconds(recs, {"Birthdate": kinds.get("Birthdate"), "LastModifiedDate": kinds.get("LastModifiedDate")})
    return out.select(F.col("Id").alias("id"), F.col("Birthdate").alias("birthdate"),
                      F.col("LastModifiedDate").alias("lastmodifieddate"))


EXPORT_FORMATS = ("csv", "json", "ndjson")


def _json_array(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of one JSON array of all records, a line for each; nothing without records."""
    mark = "["
    for batch in batches:
        if batch.num_rows:
            marks = pa.array([mark] + [","] * (batch.num_rows - 1), batch.column(0).type)
            mark = ","
            yield pa.RecordBatch.from_arrays([pc.binary_join_element_wise(marks, batch.column(0), "")], ["value"])
    if mark == ",":
        yield pa.RecordBatch.from_arrays([pa.array(["]"])], ["value"])


def export_object(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write an exported object as CSV, one JSON array per part file, or NDJSON."""
    if fmt not in EXPORT_FORMATS:
        raise ValueError(f"format {fmt!r} is not one of {EXPORT_FORMATS}")
    if fmt == "csv":
        df.write.option("header", "true").option("ignoreLeadingWhiteSpace", "false").option(
            "ignoreTrailingWhiteSpace", "false").option("escape", '"').csv(path)
    elif fmt == "ndjson":
        df.write.option("ignoreNullFields", "false").json(path)
    else:
        workers_can_import(df.sparkSession)
        lines = df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("j"))
        lines.mapInArrow(_json_array, "value string").write.text(path)


def crm_object_export(spark: SparkSession, tables_dir: str, obj: str = "Contact", fmt: str = "csv",
                      fetched_at: dt.datetime | None = None) -> DataFrame:
    """Export every record of a CRM object: names lower-cased, declared dates as epoch
    seconds, newlines stripped from text, one fetch time for all rows; written as
    ``fmt`` and returned."""
    pages = _pages(spark, tables_dir)
    fields = CRM.describe_fields(pages, obj)
    kinds = dict(fields)
    recs = CRM.query_records(pages, obj, [n for n, _ in fields])
    converted = CRM.epoch_seconds(recs, kinds)
    typed = converted.select(*[
        F.col(f"`{n}`") if t in ("date", "datetime") or t in CRM.TEXT_TYPES else CRM.typed_value(F.col(f"`{n}`"), t).alias(n)
        for n, t in fields
    ])
    lowered = typed.toDF(*[n.lower() for n, _ in fields])
    stamp = fetched_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    out = strip_newlines_all(lowered).withColumn("fetched_at", F.lit(stamp).cast("timestamp"))
    where = scratch_dir(spark, f"{obj.lower()}-export")
    export_object(out, where, fmt)
    return out


# ------------------------------------------------------------- billing SOAP pages

def clean_payment_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SOAP payment records cleaned by the billing profile (quotes removed, no cap)."""
    recs = S.soap_records(_pages(spark, tables_dir))
    return clean_values(recs, "billing", [c for c in recs.columns if c not in ("page_no", "pos")])


def normalize_payment_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment times as UTC ``yyyy-MM-dd HH:mm:ss`` text from the accepted forms."""
    recs = S.soap_records(_pages(spark, tables_dir))
    return recs.select("id", normalize_timestamp(F.col("effectivedate")).alias("effectivedate"),
                       normalize_timestamp(F.col("updateddate")).alias("updateddate"))


PAYMENT_REQUIRED = ["id", "accountid", "amount", "status", "effectivedate", "updateddate"]


def billing_payment_sync(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load SOAP payment records into a payments table, update times in UTC, upserted by id."""
    recs = S.soap_records(_pages(spark, tables_dir))
    missing = recs.where(F.exists(F.array(*[F.col(c) for c in PAYMENT_REQUIRED]), lambda v: v.isNull()))
    if not missing.isEmpty():
        raise ValueError(f"{missing.count()} payment records lack a required field")
    cleaned = clean_values(recs, "billing", ["id", "accountid", "status"])
    batch = cleaned.select(
        "id", "accountid", F.col("amount").try_cast("decimal(18,2)").alias("amount"), "status",
        F.col("effectivedate").try_cast("date").alias("effectivedate"),
        utc_text(parse_accepted_instant(F.col("updateddate"))).alias("updateddate"),
    )
    return _upserted(spark, target, "payments", batch, "id")
