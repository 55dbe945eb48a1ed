"""Warehouse → CRM and contact hub: value shaping, payloads and delivery.

Delivery jobs take a sender factory.  Without one they run in dry-run mode: a sender
that applies the receiver's documented validation rules locally (e-mail checks) and
changes nothing remote, which shows what a real run would accept or reject.
"""

from __future__ import annotations

import ast
import json
from importlib import resources

from pyspark.sql import DataFrame, SparkSession, functions as F

from quayside.functions import times as T
from quayside.functions.values import strip_newlines, zero_infinity
from quayside.operators import delivery as D, meetings as M, webinars as W
from quayside.operators.billing import current_invoices
from quayside.operators.filters import field_filter as _field_filter, sorted_offset, time_range_filter
from quayside.operators.payloads import contact_properties as _contact_properties, crm_payload
from quayside.operators.tables import KeyedTable
from quayside.session import lasting_dir, scratch_dir, use_utc
from quayside.sources.tables import read_table


def _outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "crm_outbox")


def _persist(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a result once (it may carry side effects) and read it back."""
    where = scratch_dir(spark, name)
    df.write.parquet(where)
    return spark.read.parquet(where)


# ------------------------------------------------------------- value shaping

def epoch_millis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timestamps and dates of the outbox as epoch milliseconds (wall clock as UTC)."""
    ob = _outbox(spark, tables_dir).select("external_id__c", "seen_at__c", "since__c")
    return T.columns_to(ob, T.epoch_millis)


EPOCH_MILLIS_SQL = """
SELECT external_id__c, CAST(floor(epoch_us(seen_at__c) / 1000) AS BIGINT) AS seen_at__c,
       CAST(date_diff('day', DATE '1970-01-01', since__c) AS BIGINT) * 86400000 AS since__c
FROM crm_outbox
"""


def iso_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timestamps as ``yyyy-MM-ddTHH:mm:ss.000Z`` and dates as ``yyyy-MM-dd`` text."""
    ob = _outbox(spark, tables_dir).select("external_id__c", "seen_at__c", "since__c")
    return T.columns_to(ob, T.iso_text)


ISO_DATES_SQL = """
SELECT external_id__c, strftime(seen_at__c, '%Y-%m-%dT%H:%M:%S.000Z') AS seen_at__c,
       strftime(since__c, '%Y-%m-%d') AS since__c
FROM crm_outbox
"""


def strip_newlines_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notes with CRLF and LF removed (a lone CR stays)."""
    ob = _outbox(spark, tables_dir)
    return ob.select("external_id__c", strip_newlines(F.col("notes")).alias("notes"))


STRIP_NEWLINES_NOTES_SQL = r"""
SELECT external_id__c, regexp_replace(notes, '\r?\n', '', 'g') AS notes FROM crm_outbox
"""


def zero_infinite_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores with ±infinity replaced by 0; NaN and null untouched."""
    ob = _outbox(spark, tables_dir)
    return ob.select("external_id__c", zero_infinity(F.col("score")).alias("score"))


ZERO_INFINITE_SCORES_SQL = """
SELECT external_id__c, CASE WHEN isinf(score) THEN 0.0 ELSE score END AS score FROM crm_outbox
"""


# ------------------------------------------------------------- selection

def lifecycle_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbox rows whose lifecycle stage is one of the wanted stages."""
    ob = _outbox(spark, tables_dir)
    return _field_filter(ob, "lifecyclestage", "in", ["customer", "evangelist"]).select(
        "external_id__c", "lifecyclestage", "email"
    )


LIFECYCLE_FILTER_SQL = """
SELECT external_id__c, lifecyclestage, email FROM crm_outbox WHERE lifecyclestage IN ('customer', 'evangelist')
"""


def failed_notifications(spark: SparkSession, tables_dir: str, start: str = "2024-06-01 00:00:00",
                         end: str = "2024-07-01 00:00:00", failed_only: bool = True) -> DataFrame:
    """Billing callouts sent in ``[start, end)``, failures only by default."""
    use_utc(spark)
    n = read_table(spark, tables_dir, "notifications")
    return time_range_filter(n, "sent_at", start, end, failed_only).select(
        "id", "account_id", "event_category", "sent_at", "response_code", "attempts"
    )


FAILED_NOTIFICATIONS_SQL = """
SELECT id, account_id, event_category, sent_at, response_code, attempts FROM notifications
WHERE sent_at >= TIMESTAMP '2024-06-01 00:00:00' AND sent_at < TIMESTAMP '2024-07-01 00:00:00' AND failed
"""


def prospects_after_offset(spark: SparkSession, tables_dir: str, offset: int = 100) -> DataFrame:
    """Prospects in (updatedat, id) order from ``offset`` to the end, with positions."""
    use_utc(spark)
    p = read_table(spark, tables_dir, "prospects_current").select("id", "updatedat")
    return sorted_offset(p, ["updatedat", "id"], offset).select("pos", "id", "updatedat")


PROSPECTS_AFTER_OFFSET_SQL = """
SELECT pos, id, updatedat FROM (
  SELECT row_number() OVER (ORDER BY updatedat, id) - 1 AS pos, id, updatedat FROM prospects_current
) WHERE pos >= 100
"""


# ------------------------------------------------------------- stored SQL

def _packaged_sql(name: str) -> str:
    return resources.files("quayside.plans").joinpath("sql", name).read_text(encoding="utf-8")


def stored_query(spark: SparkSession, text: str, binds: dict | str | None = None) -> DataFrame:
    """Run stored SQL with named binds (``:name``); binds may be the text of a dict.

    Values are bound as parameters, never spliced into the text.
    """
    if isinstance(binds, str):
        binds = ast.literal_eval(binds)
    return spark.sql(text, args=binds or None)


def outbox_customers(spark: SparkSession, tables_dir: str,
                     binds: str = "{'stage': 'customer', 'min_balance': 100}") -> DataFrame:
    """The stored customer query over the outbox, with binds given as dict text."""
    _outbox(spark, tables_dir).createOrReplaceTempView("crm_outbox")
    return stored_query(spark, _packaged_sql("customers_over_balance.sql"), binds)


OUTBOX_CUSTOMERS_SQL = """
SELECT external_id__c, email, balance__c FROM crm_outbox WHERE lifecyclestage = 'customer' AND balance__c >= 100
"""


def run_script(spark: SparkSession, text: str) -> None:
    """Run a stored SQL script (a ``BEGIN … END`` compound) for its effect; returns nothing."""
    spark.sql(text)


def run_table_script(spark: SparkSession, text: str, tables: dict[str, KeyedTable]) -> None:
    """Run a stored script that rebuilds tables which last beyond the run.

    Each statement works on views that earlier ones left.  The view named like a table is its new
    content, and what the table held before is the view ``<name>_before``.  Tables are written after
    the last statement, each in one step, so a failing statement leaves them as they were.
    """
    for name, table in tables.items():
        if table.current() is not None:
            table.read().createOrReplaceTempView(f"{name}_before")
    run_script(spark, text)
    for name, table in tables.items():
        table.replace(spark.table(name), even_by_nothing=True)


def account_balance_script(spark: SparkSession, tables_dir: str, target: str | None = None,
                           text: str | None = None) -> DataFrame:
    """Rebuild the table of account balances by its stored script: credit and open invoices of each account.

    ``target`` is the folder of the table, by default a new one.
    """
    use_utc(spark)
    read_table(spark, tables_dir, "billing_accounts").createOrReplaceTempView("billing_accounts")
    current_invoices(read_table(spark, tables_dir, "invoices")).createOrReplaceTempView("current_invoices")
    table = KeyedTable(spark, target or scratch_dir(spark, "account-balances"), "account_id")
    run_table_script(spark, text or _packaged_sql("account_balances.sql"), {"account_balances": table})
    return table.read()


ACCOUNT_BALANCES_SQL = """
WITH cur AS (SELECT DISTINCT ON (id) * FROM invoices ORDER BY id, updated_at DESC),
     open AS (SELECT account_id, count(*) AS n, sum(balance) AS total FROM cur
              WHERE status = 'Posted' AND balance <> 0 GROUP BY account_id)
SELECT id AS account_id, currency, credit_balance AS credit, coalesce(n, 0) AS open_invoices, coalesce(total, 0) AS open_balance
FROM billing_accounts LEFT JOIN open ON account_id = id WHERE status IS DISTINCT FROM 'Canceled'
"""


def outbox_stage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the stored summary script over the outbox and returns the view it created."""
    _outbox(spark, tables_dir).createOrReplaceTempView("crm_outbox")
    run_script(spark, _packaged_sql("outbox_stage_summary.sql"))
    return spark.table("outbox_stage_summary")


OUTBOX_STAGE_SUMMARY_SQL = """
SELECT lifecyclestage, count(*) AS contacts, count(email) AS with_email, sum(balance__c) AS balance
FROM (SELECT DISTINCT * FROM crm_outbox) GROUP BY lifecyclestage
"""


# ------------------------------------------------------------- payloads

CRM_COLUMNS = ["external_id__c", "email", "balance__c", "seen_at__c", "since__c", "nation__r"]


def crm_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse CRM records: protected e-mail, ISO times, lookups nested under iso_code__c."""
    ob = _outbox(spark, tables_dir).select(*CRM_COLUMNS)
    return ob.select("external_id__c", crm_payload(ob, ["Email"], {"Nation__r": "ISO_Code__c"}).alias("payload"))


def contact_property_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each outbox row as its e-mail plus an ordered property list."""
    ob = _outbox(spark, tables_dir).select("email", "name", "lifecyclestage", "do_not_call", "contact_id")
    return _contact_properties(ob)


CONTACT_PROPERTY_LISTS_SQL = """
SELECT email, CAST(json_array(
  json_object('property', 'name', 'value', name),
  json_object('property', 'lifecyclestage', 'value', lifecyclestage),
  json_object('property', 'do_not_call', 'value', do_not_call),
  json_object('property', 'contact_id', 'value', contact_id)) AS VARCHAR) AS properties
FROM crm_outbox
"""


# ------------------------------------------------------------- dry-run senders

def _email_of(payload: str):
    return json.loads(payload).get("email")


def crm_record_checker():
    """Single-record sender of the dry run: the CRM refuses a missing or @-less e-mail."""
    def send(key, payload):
        email = _email_of(payload)
        if email is None or "@" not in email:
            raise ValueError(f"record {key}: invalid email")
    return send


def crm_batch_checker():
    """Batch sender of the dry run: a batch with a null e-mail is refused as a whole;
    a single record is refused only for a null e-mail."""
    def send_batch(payloads):
        if any(_email_of(p) is None for p in payloads):
            raise ValueError("batch holds a record without email")

    def send_one(payload):
        if _email_of(payload) is None:
            raise ValueError("record without email")
    return send_batch, send_one


def contact_hub_checker(is_valid):
    """Batch receiver of the dry run: 400 listing the invalid e-mails; after they are
    dropped, 400 without a list while a null e-mail remains; single sends accept any
    non-null e-mail."""
    def factory():
        def post_batch(records):
            invalid = [r["email"] for r in records if r["email"] is not None and not is_valid(r["email"])]
            if invalid:
                return 400, invalid
            if any(r["email"] is None for r in records):
                return 400, None
            return 202, None

        def post_one(record):
            return 200 if record["email"] is not None else 400
        return post_batch, post_one
    return factory


def accept_all():
    def apply(op, obj, ident, payload):
        return None
    return apply


# ------------------------------------------------------------- delivery jobs

def deliver_records(spark: SparkSession, tables_dir: str, sender_factory=crm_record_checker) -> DataFrame:
    """Send every outbox row alone, addressed by external id; one outcome per row."""
    ob = _outbox(spark, tables_dir)
    body = ob.select("external_id__c", crm_payload(ob, exclude=("external_id__c",)).alias("payload"))
    return _persist(spark, D.record_delivery(body, "external_id__c", "payload", sender_factory), "record-outcomes")


def deliver_batches(spark: SparkSession, tables_dir: str, sender_factory=crm_batch_checker,
                    batch_size: int = 5000) -> DataFrame:
    """Send outbox rows in batches of at most 5,000 (id in the body), retrying a failed
    batch record by record; one outcome per row."""
    ob = _outbox(spark, tables_dir)
    body = ob.select("external_id__c", crm_payload(ob).alias("payload"))
    return _persist(spark, D.batch_delivery(body, "external_id__c", "payload", sender_factory, batch_size),
                    "batch-outcomes")


def _email_has_at(email: str) -> bool:
    return "@" in email


def deliver_contacts(spark: SparkSession, tables_dir: str, sender_factory=None, batch_size: int = 100) -> DataFrame:
    """Send contacts (e-mail, name) in batches of 100 with reject-and-retry; rejected
    rows also go to a dead-letter folder."""
    ob = _outbox(spark, tables_dir).select("email", "name")
    factory = sender_factory or contact_hub_checker(_email_has_at)
    out = _persist(spark, D.reject_retry_delivery(ob, "email", factory, batch_size), "contact-outcomes")
    out.where(F.col("outcome") == "rejected").write.parquet(scratch_dir(spark, "contact-dead-letter"))
    return out


DELIVER_CONTACTS_SQL = """
SELECT email, name, CASE WHEN email IS NULL THEN 'failed' WHEN email NOT LIKE '%@%' THEN 'rejected'
                         ELSE 'accepted' END AS outcome
FROM crm_outbox
"""


def crm_record_upsert(spark: SparkSession, tables_dir: str, sender_factory=crm_record_checker) -> DataFrame:
    """Outbox rows as sparse CRM contact payloads, delivered one at a time by external id.

    Protected: ``balance__c``; lookup ``nation__r`` nests under ``code__c``.  The
    outcomes are written to their own folder; the payloads are returned.
    """
    ob = _outbox(spark, tables_dir).select("external_id__c", "name", "email", "balance__c", "seen_at__c",
                                           "since__c", "nation__r")
    payloads = ob.select(
        F.col("external_id__c").alias("external_id"),
        crm_payload(ob, ["balance__c"], {"nation__r": "Code__c"}, exclude=("external_id__c",)).alias("payload"),
    )
    payloads = _persist(spark, payloads, "crm-record-payloads")
    if sender_factory is not None:
        outcomes = D.record_delivery(payloads, "external_id", "payload", sender_factory)
        outcomes.write.parquet(scratch_dir(spark, "crm-record-outcomes"))
    return payloads


def crm_bulk_upsert(spark: SparkSession, tables_dir: str, sender_factory=crm_batch_checker) -> DataFrame:
    """The same payloads with the external id kept in the body, delivered in batches of
    5,000 with per-record fallback."""
    ob = _outbox(spark, tables_dir).select("external_id__c", "name", "email", "balance__c", "seen_at__c",
                                           "since__c", "nation__r")
    payloads = _persist(spark, ob.select(
        "external_id__c", crm_payload(ob, ["balance__c"], {"nation__r": "Code__c"}).alias("payload")
    ), "crm-bulk-payloads")
    if sender_factory is not None:
        outcomes = D.batch_delivery(payloads, "external_id__c", "payload", sender_factory, 5000)
        outcomes.write.parquet(scratch_dir(spark, "crm-bulk-outcomes"))
    return payloads.select("payload")


def _hub_valid(email: str) -> bool:
    import re
    return re.fullmatch(r"[^@\s]+@[^@\s]+", email) is not None


def contact_hub_publish(spark: SparkSession, tables_dir: str, sender_factory=None) -> DataFrame:
    """Outbox contacts with epoch-millisecond times and ordered property lists, sent in
    batches of 100 with invalid e-mail rejection, retry and single-send fallback."""
    ob = _outbox(spark, tables_dir).select("email", "name", "lifecyclestage", "seen_at__c", "since__c")
    contacts = _contact_properties(ob, millis_times=True)
    factory = sender_factory or _hub_checker_factory
    out = _persist(spark, D.reject_retry_delivery(contacts, "email", factory, 100), "hub-outcomes")
    out.where(F.col("outcome") != "accepted").write.parquet(scratch_dir(spark, "hub-dead-letter"))
    return out.select("email", "properties", F.when(F.col("outcome") == "accepted", "accepted")
                      .otherwise("rejected").alias("outcome"))


def webinar_contact_publish(spark: SparkSession, tables_dir: str, sender_factory=None) -> DataFrame:
    """Each webinar participant's attendance history as one contact, sent to the hub in batches of 100.

    Outcomes are written for every contact, and attendances without a usable address to a
    reject folder.  Returns the contacts.
    """
    use_utc(spark)
    pages = read_table(spark, tables_dir, "landed_pages")
    attendees, _ = W.attendee_rows(W.attendee_entries(pages))
    people, rejects = W.attendance_by_email(attendees, M.numbered_records(pages, ["participants"])[0])
    rejects.write.parquet(scratch_dir(spark, "webinar-attendance-rejects"))
    contacts = _persist(spark, _contact_properties(people), "webinar-contacts")
    outcomes = D.reject_retry_delivery(contacts, "email", sender_factory or _hub_checker_factory, 100)
    outcomes.select("email", "outcome").write.parquet(scratch_dir(spark, "webinar-contact-outcomes"))
    return contacts


def _hub_checker_factory():
    def post_batch(records):
        invalid = [r["email"] for r in records if r["email"] is None or not _hub_valid(r["email"])]
        return (400, invalid) if invalid else (202, None)

    def post_one(record):
        return 200 if record["email"] is not None and _hub_valid(record["email"]) else 400
    return post_batch, post_one


CONTACT_HUB_PUBLISH_SQL = r"""
SELECT email, CAST(json_array(
  json_object('property', 'name', 'value', name),
  json_object('property', 'lifecyclestage', 'value', lifecyclestage),
  json_object('property', 'seen_at__c', 'value', CAST(floor(epoch_us(seen_at__c) / 1000) AS BIGINT)),
  json_object('property', 'since__c', 'value', CAST(date_diff('day', DATE '1970-01-01', since__c) AS BIGINT) * 86400000)
  ) AS VARCHAR) AS properties,
  CASE WHEN email IS NOT NULL AND regexp_full_match(email, '[^@\s]+@[^@\s]+') THEN 'accepted' ELSE 'rejected' END AS outcome
FROM crm_outbox
"""


# ------------------------------------------------------------- keyed mutations

def contact_actions(ob: DataFrame) -> DataFrame:
    """Updates of the lifecycle stage for rows with a contact id, plus deletes for
    do-not-call contacts, as ``(op, object, id, payload)``; repeats collapse."""
    with_id = ob.where(F.col("contact_id").isNotNull())
    updates = with_id.select(
        F.lit("update").alias("op"), F.lit("contact").alias("object"), F.col("contact_id").alias("id"),
        F.to_json(F.struct("lifecyclestage"), {"ignoreNullFields": "false"}).alias("payload"),
    )
    deletes = with_id.where(F.col("do_not_call") == F.lit(True)).select(
        F.lit("delete").alias("op"), F.lit("contact").alias("object"), F.col("contact_id").alias("id"),
        F.lit("{}").alias("payload"),
    )
    return updates.unionByName(deletes).distinct()


def apply_contact_mutations(spark: SparkSession, tables_dir: str, applier_factory=accept_all,
                            outcomes_dir: str | None = None) -> DataFrame:
    """Apply each action on contacts once, also over several runs, and return the actions."""
    actions = _persist(spark, contact_actions(_outbox(spark, tables_dir)), "contact-actions")
    D.apply_once(actions, applier_factory, outcomes_dir or lasting_dir(spark, tables_dir, "contact-action-outcomes"))
    return actions


APPLY_CONTACT_MUTATIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'update' AS op, 'contact' AS object, contact_id AS id,
         CAST(json_object('lifecyclestage', lifecyclestage) AS VARCHAR) AS payload
  FROM crm_outbox WHERE contact_id IS NOT NULL
  UNION ALL
  SELECT 'delete', 'contact', contact_id, '{}' FROM crm_outbox WHERE contact_id IS NOT NULL AND do_not_call
)
"""


def delete_do_not_call(spark: SparkSession, tables_dir: str, applier_factory=accept_all,
                       outcomes_dir: str | None = None) -> DataFrame:
    """One delete action per do-not-call contact; failures are logged and the rest go on."""
    ob = _outbox(spark, tables_dir)
    actions = ob.where((F.col("do_not_call") == F.lit(True)) & F.col("contact_id").isNotNull()).select(
        F.lit("delete").alias("op"), F.lit("contact").alias("object"), F.col("contact_id").alias("id"),
        F.lit("{}").alias("payload"),
    ).distinct()
    actions = _persist(spark, actions, "contact-deletes")
    D.apply_once(actions, applier_factory, outcomes_dir or lasting_dir(spark, tables_dir, "contact-delete-outcomes"))
    return actions.select("op", "object", "id")


DELETE_DO_NOT_CALL_SQL = """
SELECT DISTINCT 'delete' AS op, 'contact' AS object, contact_id AS id FROM crm_outbox
WHERE do_not_call AND contact_id IS NOT NULL
"""


# ------------------------------------------------------------- table functions

def keep_positive_scores(event):
    """Example table function: one record per input row whose score is above zero."""
    return [{"external_id__c": k, "score": s} for k, s in event["input"] if s is not None and s > 0]


def echo_records(event):
    """Example table function: returns each input row unchanged as a record."""
    return [{"external_id__c": k, "score": s} for k, s in event["input"]]


def _function_files(spark: SparkSession, tables_dir: str, fn, name: str, batch_size: int) -> DataFrame:
    ob = _outbox(spark, tables_dir)
    rows = ob.select("external_id__c", zero_infinity(F.col("score")).alias("score"))
    out = _persist(spark, D.batch_function(rows, fn, "external_id__c string, score double", batch_size), name)
    if not out.isEmpty():
        out.write.option("sep", "|").option("header", "true").csv(scratch_dir(spark, name + "-files"))
    return out


def score_function(spark: SparkSession, tables_dir: str, fn=keep_positive_scores, batch_size: int = 100) -> DataFrame:
    """Outbox scores (infinities zeroed) through a table function in batches of 100; the
    returned records are written as pipe-separated text with a header."""
    return _function_files(spark, tables_dir, fn, "score-function", batch_size)


SCORE_FUNCTION_SQL = """
SELECT external_id__c, score FROM crm_outbox WHERE score > 0 AND NOT isnan(score) AND NOT isinf(score)
"""


def query_to_function_files(spark: SparkSession, tables_dir: str, fn=echo_records, batch_size: int = 100) -> DataFrame:
    """The stored outbox query, infinities zeroed, through a table function; its records
    become pipe-separated files with a header (no file when there are none)."""
    return _function_files(spark, tables_dir, fn, "query-function", batch_size)


QUERY_TO_FUNCTION_FILES_SQL = """
SELECT external_id__c, CASE WHEN isinf(score) THEN 0.0 ELSE score END AS score FROM crm_outbox
"""
