"""Billing jobs: current invoices, delinquency, settlement, write-offs, bill runs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from quayside.operators import billing as B
from quayside.operators.delivery import apply_once
from quayside.operators.tables import KeyedTable, warehouse_table
from quayside.session import lasting_dir, scratch_dir, stored, use_utc
from quayside.sources.tables import read_table

log = logging.getLogger(__name__)


def _tables(spark: SparkSession, tables_dir: str):
    use_utc(spark)
    return {n: read_table(spark, tables_dir, n) for n in
            ("invoices", "subscriptions", "billing_accounts", "payment_methods", "bill_run_definitions")}


def invoice_current_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The invoice export reduced to the latest version of each invoice."""
    return B.current_invoices(_tables(spark, tables_dir)["invoices"])


INVOICE_CURRENT_VERSIONS_SQL = """
SELECT id, invoice_number, account_id, bill_run_id, status, amount, balance, invoice_date, due_date, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM invoices)
WHERE rn = 1
"""


def _delinquent(t) -> DataFrame:
    return B.delinquent_subscriptions(t["subscriptions"], t["billing_accounts"], t["payment_methods"])


def delinquent_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active SMB subscriptions whose default payment method failed 4+ times in a row."""
    return _delinquent(_tables(spark, tables_dir))


DELINQUENT_SUBSCRIPTIONS_SQL = """
SELECT s.account_id AS account, s.id, a.default_payment_method_id AS payment_method,
       p.last_transaction_at AS last_failed, s.contract_effective_date
FROM subscriptions s
JOIN billing_accounts a ON a.id = s.account_id
JOIN payment_methods p ON p.id = a.default_payment_method_id
WHERE s.status = 'Active' AND a.customer_type = 'SMB' AND p.num_consecutive_failures >= 4
"""


def cancellation_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellation date of each delinquent subscription."""
    return B.cancellation_dates(_delinquent(_tables(spark, tables_dir)))


CANCELLATION_DATES_SQL = f"""
WITH d AS ({DELINQUENT_SUBSCRIPTIONS_SQL})
SELECT id, account,
       CASE WHEN last_failed IS NULL OR CAST(last_failed AS DATE) < contract_effective_date
            THEN contract_effective_date ELSE CAST(last_failed AS DATE) END AS cancel_date
FROM d
"""


def _open(t) -> DataFrame:
    return B.open_invoices(B.current_invoices(t["invoices"]), _delinquent(t), t["billing_accounts"])


def open_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posted non-zero invoices of delinquent accounts with the account's credit."""
    return _open(_tables(spark, tables_dir))


OPEN_INVOICES_SQL = f"""
WITH cur AS ({INVOICE_CURRENT_VERSIONS_SQL}), d AS ({DELINQUENT_SUBSCRIPTIONS_SQL})
SELECT c.account_id, c.id AS invoice_id, c.invoice_number, c.balance, a.credit_balance
FROM cur c JOIN billing_accounts a ON a.id = c.account_id
WHERE c.status = 'Posted' AND c.balance <> 0 AND c.account_id IN (SELECT account FROM d)
"""


def _settle(t):
    return B.credit_settlement(_open(t))


def credit_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit walked over each delinquent account's open invoices; accounts with
    negative opening credit are written to a report folder and left out."""
    t = _tables(spark, tables_dir)
    settled, _ = _settle(t)
    _report_negative_credit(spark, t)
    return settled.select(*B.SETTLEMENT_COLUMNS)


def _report_negative_credit(spark: SparkSession, t) -> None:
    """Writes all delinquent accounts with negative opening credit, with or without open invoices."""
    rejected = (t["billing_accounts"].where("credit_balance < 0")
                .join(_delinquent(t).select(F.col("account").alias("id")), "id", "left_semi")
                .select(F.col("id").alias("account_id"), "credit_balance"))
    if rejected.isEmpty():
        return
    where = scratch_dir(spark, "negative-credit-accounts")
    rejected.write.parquet(where)
    log.warning("accounts with negative opening credit left out of settlement: %s", where)


# The settlement stated as the sequential walk itself: a recursive query that carries
# the credit from one invoice to the next.
CREDIT_SETTLEMENT_SQL = f"""
WITH RECURSIVE o AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY invoice_number, invoice_id) AS seq
  FROM ({OPEN_INVOICES_SQL}) WHERE credit_balance >= 0
), walk AS (
  SELECT account_id, invoice_id, seq, balance, CAST(credit_balance AS DECIMAL(18,2)) AS credit_before,
         CAST(greatest(0, credit_balance - balance) AS DECIMAL(18,2)) AS credit_after
  FROM o WHERE seq = 1
  UNION ALL
  SELECT o.account_id, o.invoice_id, o.seq, o.balance, w.credit_after,
         CAST(greatest(0, w.credit_after - o.balance) AS DECIMAL(18,2))
  FROM o JOIN walk w ON o.account_id = w.account_id AND o.seq = w.seq + 1
)
SELECT account_id, invoice_id, seq, balance, credit_before,
       CASE WHEN balance < 0 THEN 'Increase' WHEN balance > 0 AND credit_before > 0 THEN 'Decrease' END AS type,
       CAST(CASE WHEN balance < 0 THEN -balance WHEN balance > 0 AND credit_before > 0 THEN least(credit_before, balance) END
            AS DECIMAL(18,2)) AS amount,
       credit_after
FROM walk
"""


def invoice_writeoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad-debt write-off of what stays positive on each settled invoice."""
    settled, _ = _settle(_tables(spark, tables_dir))
    return B.invoice_writeoffs(settled)


INVOICE_WRITEOFFS_SQL = f"""
SELECT invoice_id, account_id,
       CAST(balance - coalesce(CASE WHEN type = 'Decrease' THEN amount END, 0) AS DECIMAL(18,2)) AS amount,
       'Credit' AS type, 'Write-off' AS reason_code, 'Financing Expenses:Bad Debt Expense' AS accounting_code
FROM ({CREDIT_SETTLEMENT_SQL})
WHERE balance > 0 AND balance - coalesce(CASE WHEN type = 'Decrease' THEN amount END, 0) > 0
"""


def settlement_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per settled account, whether opening − balances + write-offs equals closing credit."""
    settled, _ = _settle(_tables(spark, tables_dir))
    return B.settlement_reconciliation(settled)


SETTLEMENT_RECONCILIATION_SQL = f"""
WITH s AS ({CREDIT_SETTLEMENT_SQL}), w AS ({INVOICE_WRITEOFFS_SQL}),
agg AS (
  SELECT account_id, arg_min(credit_before, seq) AS opening_credit, CAST(sum(balance) AS DECIMAL(18,2)) AS total_balance,
         arg_max(credit_after, seq) AS closing_credit
  FROM s GROUP BY account_id
)
SELECT a.account_id, a.opening_credit, a.total_balance,
       CAST(coalesce(ws.t, 0) AS DECIMAL(18,2)) AS total_writeoff, a.closing_credit,
       a.opening_credit - a.total_balance + coalesce(ws.t, 0) = a.closing_credit AS balanced
FROM agg a LEFT JOIN (SELECT account_id, sum(amount) AS t FROM w GROUP BY account_id) ws USING (account_id)
"""


def cancellation_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered cancellation, settlement, write-off and closure actions per account."""
    t = _tables(spark, tables_dir)
    settled, _ = _settle(t)
    _report_negative_credit(spark, t)
    return B.cancellation_actions(_delinquent(t), t["billing_accounts"], settled)


CANCELLATION_ACTIONS_SQL = f"""
WITH d AS ({DELINQUENT_SUBSCRIPTIONS_SQL}),
acct AS (
  SELECT a.id AS account_id, any_value(d.payment_method) AS payment_method
  FROM billing_accounts a JOIN d ON d.account = a.id WHERE a.credit_balance >= 0 GROUP BY a.id
),
c AS (
  SELECT d.account AS account_id, d.id AS target_id,
         CASE WHEN d.last_failed IS NULL OR CAST(d.last_failed AS DATE) < d.contract_effective_date
              THEN d.contract_effective_date ELSE CAST(d.last_failed AS DATE) END AS effective_date,
         row_number() OVER (PARTITION BY d.account ORDER BY d.id) AS k
  FROM d WHERE d.account IN (SELECT account_id FROM acct)
),
nc AS (SELECT account_id, count(*) AS n FROM c GROUP BY account_id),
s AS ({CREDIT_SETTLEMENT_SQL}),
items AS (
  SELECT account_id, seq, 0 AS sub, 'credit_balance_adjustment' AS action, invoice_id AS target_id, amount,
         type, 'Cancel - Nonpayment' AS reason_code, 'Customer Cash On Account' AS accounting_code
  FROM s WHERE type IS NOT NULL
  UNION ALL
  SELECT account_id, seq, 1, 'invoice_adjustment', invoice_id,
         CAST(balance - coalesce(CASE WHEN type = 'Decrease' THEN amount END, 0) AS DECIMAL(18,2)),
         'Credit', 'Write-off', 'Financing Expenses:Bad Debt Expense'
  FROM s WHERE balance > 0 AND balance - coalesce(CASE WHEN type = 'Decrease' THEN amount END, 0) > 0
),
numbered AS (
  SELECT i.*, coalesce(nc.n, 0) + row_number() OVER (PARTITION BY i.account_id ORDER BY i.seq, i.sub) AS k
  FROM items i LEFT JOIN nc USING (account_id)
),
n_all AS (SELECT account_id, max(k) AS k FROM numbered GROUP BY account_id)
SELECT account_id, k AS seq, 'cancel_subscription' AS action, target_id, CAST(NULL AS DECIMAL(18,2)) AS amount,
       'SpecificDate' AS type, CAST(NULL AS VARCHAR) AS reason_code, CAST(NULL AS VARCHAR) AS accounting_code,
       effective_date
FROM c
UNION ALL
SELECT account_id, k, action, target_id, amount, type, reason_code, accounting_code, CAST(NULL AS DATE) FROM numbered
UNION ALL
SELECT a.account_id, coalesce(n_all.k, nc.n, 0) + 1, 'close_payment_method', a.payment_method, NULL, NULL, NULL, NULL, NULL
FROM acct a LEFT JOIN n_all USING (account_id) LEFT JOIN nc USING (account_id)
"""


def negative_invoice_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit increases for the negative invoices of bill runs."""
    return B.negative_invoice_credits(B.current_invoices(_tables(spark, tables_dir)["invoices"]))


NEGATIVE_INVOICE_CREDITS_SQL = f"""
SELECT id AS invoice_id, bill_run_id, CAST(-balance AS DECIMAL(18,2)) AS amount, 'Increase' AS type,
       'Standard Adjustment' AS reason_code, 'Customer Cash On Account' AS accounting_code
FROM ({INVOICE_CURRENT_VERSIONS_SQL}) WHERE bill_run_id IS NOT NULL AND balance < 0
"""


def due_bill_runs(spark: SparkSession, tables_dir: str, first_day: str = "2025-01-01",
                  last_day: str = "2025-12-31") -> DataFrame:
    """Which bill-run definitions are due on each day of a range at 23:30 UTC."""
    defs = _tables(spark, tables_dir)["bill_run_definitions"]
    _report_invalid_run_days(spark, defs)
    return B.due_bill_runs(defs, first_day, last_day)


def _report_invalid_run_days(spark: SparkSession, definitions: DataFrame) -> None:
    bad = B.invalid_run_days(definitions)
    if not bad.isEmpty():
        where = scratch_dir(spark, "invalid-run-days")
        bad.write.parquet(where)
        log.warning("bill-run definitions with an invalid execute_on_day written to %s", where)


DUE_BILL_RUNS_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS run_day FROM generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(d)
), x AS (
  SELECT b.definition_id, b.execute_on_day AS e, days.run_day,
         CAST(timezone(b.execute_on_timezone,
                       (CAST(days.run_day AS TIMESTAMP) + INTERVAL 23 HOUR + INTERVAL 30 MINUTE) AT TIME ZONE 'UTC')
              AS DATE) AS local_date
  FROM bill_run_definitions b CROSS JOIN days
)
SELECT definition_id, run_day, local_date FROM x
WHERE e = '*'
   OR (regexp_full_match(e, '[0-9]+') AND TRY_CAST(e AS BIGINT) <> 0 AND TRY_CAST(e AS BIGINT) = day(local_date))
   OR (e = 'Last Day of Month' AND local_date = last_day(local_date))
"""


def bill_run_requests(spark: SparkSession, tables_dir: str, run_at_utc: str = "2025-03-31 23:30:00",
                      applier_factory=None, outcomes_dir: str | None = None) -> DataFrame:
    """Create the bill runs that are due at the run instant, then credit their negative invoices.

    The applier gets a ``create`` of a ``BillRun`` for each due definition and returns the new
    run's id.  In a second wave it gets a ``create`` of a ``CreditBalanceAdjustment`` for each
    negative invoice of a run created so far.  A definition runs once a day and an invoice is
    credited once, also over reruns, which find earlier outcomes in ``outcomes_dir``.
    Without an applier nothing is created.  Returns the requests.
    """
    t = _tables(spark, tables_dir)
    _report_invalid_run_days(spark, t["bill_run_definitions"])
    requests = stored(B.bill_run_requests(t["bill_run_definitions"], run_at_utc), "bill-run-requests")
    outcomes = outcomes_dir or lasting_dir(spark, tables_dir, "bill-run-outcomes")
    runs = requests.select(
        F.lit("create").alias("op"), F.lit("BillRun").alias("object"), F.col("definition_id").alias("id"),
        F.col("request").alias("payload"),
        F.concat_ws(" ", F.lit("run"), "definition_id", F.lit(run_at_utc[:10])).alias("action_key"))
    if applier_factory is not None:
        apply_once(runs, applier_factory, f"{outcomes}/runs")
        created = KeyedTable(spark, f"{outcomes}/runs", "action_key").read().where("status = 'ok'").select(
            F.col("result").alias("bill_run_id")).distinct()
        credits = B.negative_invoice_credits(B.current_invoices(t["invoices"])).join(created, "bill_run_id", "left_semi")
        apply_once(credits.select(
            F.lit("create").alias("op"), F.lit("CreditBalanceAdjustment").alias("object"), F.lit(None).cast("bigint").alias("id"),
            F.to_json(F.struct(
                F.col("amount").alias("Amount"), F.col("invoice_id").alias("SourceTransactionId"), F.col("type").alias("Type"),
                F.col("reason_code").alias("ReasonCode"), F.col("accounting_code").alias("AccountingCode"))).alias("payload"),
            F.concat_ws(" ", F.lit("credit"), "invoice_id").alias("action_key")), applier_factory, f"{outcomes}/credits")
    return requests


def upsert_invoices(spark: SparkSession, tables_dir: str, split_at: str = "2025-01-01 00:00:00") -> DataFrame:
    """Delete-then-insert by invoice id: the export before ``split_at`` is the target,
    rows from ``split_at`` on are the batch."""
    inv = _tables(spark, tables_dir)["invoices"]
    at = F.lit(split_at).cast("timestamp_ntz")
    table = warehouse_table(spark, None, "invoices-upsert", "id", inv.where(F.col("updated_at") < at))
    table.upsert(inv.where(F.col("updated_at") >= at))
    return table.read()


UPSERT_INVOICES_SQL = """
SELECT * FROM invoices t
WHERE t.updated_at < TIMESTAMP '2025-01-01 00:00:00'
  AND t.id NOT IN (SELECT id FROM invoices WHERE updated_at >= TIMESTAMP '2025-01-01 00:00:00' AND id IS NOT NULL)
UNION ALL
SELECT * FROM invoices WHERE updated_at >= TIMESTAMP '2025-01-01 00:00:00'
"""


def refresh_active_accounts(spark: SparkSession, tables_dir: str, status: str = "Active",
                            target: str | None = None) -> DataFrame:
    """Full refresh of an accounts table with the accounts of one status; an empty batch
    keeps the previous content, which for a new table is all accounts."""
    accounts = _tables(spark, tables_dir)["billing_accounts"]
    table = warehouse_table(spark, target, "accounts-refresh", "id")
    if not table.replace(accounts.where(F.col("status") == status)):
        table.create(accounts)
    return table.read()


REFRESH_ACTIVE_ACCOUNTS_SQL = "SELECT * FROM billing_accounts WHERE status = 'Active'"


def accept_actions():
    """Dry-run applier: records every action as applied and changes nothing remote."""
    def apply(op, obj, ident, payload):
        return None
    return apply


def delinquent_cancellation(spark: SparkSession, tables_dir: str, applier_factory=accept_actions,
                            outcomes_dir: str | None = None) -> DataFrame:
    """Cancel delinquent small-business customers as one ordered action list.

    The actions of :func:`cancellation_actions` are written once, then applied as keyed
    mutations, in order within an account: each carries a key of account, action and target, and actions already applied in
    ``outcomes_dir`` are not repeated.  By default that table lies in the shared folder, one for
    each folder of tables, so that every run knows what earlier ones applied.  Accounts with
    negative opening credit are reported and left out.  Returns the action list.
    """
    t = _tables(spark, tables_dir)
    settled, _ = _settle(t)
    _report_negative_credit(spark, t)
    actions = B.cancellation_actions(_delinquent(t), t["billing_accounts"], settled)
    where = scratch_dir(spark, "cancellation-actions")
    actions.write.parquet(where)
    actions = spark.read.parquet(where)
    as_mutations = actions.select(
        F.col("action").alias("op"), F.lit("account").alias("object"), F.lit(None).cast("long").alias("id"),
        F.to_json(F.struct(*[c for c in B.ACTION_COLUMNS if c != "seq"])).alias("payload"), "account_id", "seq",
        # A new invoice renumbers later actions, but doesn't make them new.
        F.sha2(F.to_json(F.struct("account_id", "action", "target_id", "type")), 256).alias("action_key"),
    )
    apply_once(as_mutations, applier_factory, outcomes_dir or lasting_dir(spark, tables_dir, "cancellation-outcomes"),
               "account_id", "seq")
    return actions
