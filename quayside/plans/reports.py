"""Reports over landed responses, landed files and warehouse tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from quayside.operators import meetings as M, people as P
from quayside.operators import receivables as R, reconciliation as RC
from quayside.operators import completeness as LC, inventory as I, surveys as SV, webinars as W
from quayside.plans.files import copy_file_append
from quayside.plans.ingest import billing_payment_sync, contact_list_sync, object_scan
from quayside.session import stored, use_utc
from quayside.sources.tables import read_table

log = logging.getLogger(__name__)


def person_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which records of five platforms and the outbox belong to the same person.

    Records are linked by shared e-mail addresses, also through chains of records.  A person is
    named by the least address of all their records; records without an address are left out.
    """
    use_utc(spark)
    pages = read_table(spark, tables_dir, "landed_pages")
    registrants = M.numbered_records(pages, ["registrants"])[0].select(
        F.get_json_object("record", "$.id").alias("id"), F.get_json_object("record", "$.email").alias("email"))
    addresses = P.addresses_of(read_table(spark, tables_dir, "prospects_current"), "engagement", "id", "emails", several=True)
    for platform, rows, record, email in (
            ("outbox", read_table(spark, tables_dir, "crm_outbox"), "external_id__c", "email"),
            ("contacts", contact_list_sync(spark, tables_dir), "vid", "email"),
            ("webinars", W.registrant_rows(pages), "registrantkey", "email"),
            ("meetings", registrants, "id", "email"),
            ("crm", object_scan(spark, tables_dir), "Id", "Email")):
        addresses = addresses.union(P.addresses_of(rows, platform, record, email))
    return P.persons(addresses)


def receivables_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open receivables of each account at every month end, by days overdue, as they stood on that day."""
    use_utc(spark)
    return R.receivables_aging(read_table(spark, tables_dir, "invoices"))


# States the report by looking up every invoice at every month end.
RECEIVABLES_AGING_SQL = """
WITH ends AS (
  SELECT last_day(CAST(m AS DATE)) AS month_end
  FROM (SELECT unnest(generate_series(date_trunc('month', min(updated_at)), date_trunc('month', max(updated_at)),
                                      INTERVAL 1 MONTH)) AS m FROM invoices)
), standing AS (
  SELECT e.month_end, i.*, row_number() OVER (PARTITION BY e.month_end, i.id ORDER BY i.updated_at DESC) AS rn
  FROM ends e JOIN invoices i ON CAST(i.updated_at AS DATE) <= e.month_end
), open AS (
  SELECT *, month_end - due_date AS late FROM standing WHERE rn = 1 AND status = 'Posted' AND balance <> 0
)
SELECT month_end, account_id,
       coalesce(sum(balance) FILTER (balance > 0 AND late <= 0), 0) AS not_due,
       coalesce(sum(balance) FILTER (balance > 0 AND late BETWEEN 1 AND 30), 0) AS days_1_30,
       coalesce(sum(balance) FILTER (balance > 0 AND late BETWEEN 31 AND 60), 0) AS days_31_60,
       coalesce(sum(balance) FILTER (balance > 0 AND late BETWEEN 61 AND 90), 0) AS days_61_90,
       coalesce(sum(balance) FILTER (balance > 0 AND late > 90), 0) AS over_90,
       coalesce(sum(balance) FILTER (balance < 0), 0) AS credits, sum(balance) AS total
FROM open GROUP BY month_end, account_id
"""


def payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded and landed payments by account, currency and month, and how far they differ.

    Payments without an amount, a date or exactly one fitting account go to a reject table.
    """
    compared, rejects = RC.payment_reconciliation(
        billing_payment_sync(spark, tables_dir), copy_file_append(spark, tables_dir),
        read_table(spark, tables_dir, "billing_accounts"))
    rejects = stored(rejects, "payment-rejects")
    if not rejects.isEmpty():
        log.warning("payments that fit no account written to %s", rejects.inputFiles()[0].rpartition("/")[0])
    return compared


def landing_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every landed feed that declares a total, whether its pages hold that many records."""
    use_utc(spark)
    return LC.landing_completeness(read_table(spark, tables_dir, "landed_pages"))


def webinar_attendance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many people registered for each webinar, attended it and stayed away, and for how long they attended."""
    use_utc(spark)
    pages = read_table(spark, tables_dir, "landed_pages")
    attendees, _ = W.attendee_rows(W.attendee_entries(pages))
    return W.attendance(W.webinar_rows(pages), W.session_rows(pages), W.registrant_rows(pages), attendees)


def survey_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many people answered each survey question and chose each of its options."""
    use_utc(spark)
    pages = read_table(spark, tables_dir, "landed_pages")
    return SV.survey_results(SV.survey_questions(pages), SV.survey_options(pages), SV.survey_answers(pages))


def landed_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of the platforms' responses with its types and first and last landing."""
    use_utc(spark)
    return I.field_inventory(read_table(spark, tables_dir, "landed_pages"))
