"""Billing decisions for all accounts at once.

The delinquency job of the billing system walks subscriptions and invoices one remote
call at a time.  Here the same decisions are tables: delinquent subscriptions are two
joins, open invoices a join, the credit walk a running total, and the action list a
union of action kinds numbered per account.  Thresholds and labels are parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quayside.operators.scan import chunk_by_range, running_totals

INVOICE_COLUMNS = ["id", "invoice_number", "account_id", "bill_run_id", "status", "amount",
                   "balance", "invoice_date", "due_date", "updated_at"]
MONEY = "decimal(18,2)"

# Labels the billing system expects on adjustments and cancellations.
CANCEL_REASON = "Cancel - Nonpayment"
CASH_ON_ACCOUNT = "Customer Cash On Account"
WRITE_OFF_REASON = "Write-off"
BAD_DEBT = "Financing Expenses:Bad Debt Expense"
STANDARD_ADJUSTMENT = "Standard Adjustment"


def current_invoices(invoices: DataFrame) -> DataFrame:
    """Latest version of each invoice id (greatest ``updated_at``).

    Rows equal in id and updated_at are copies, so the pick is unique.  ``max_by`` is
    partially aggregated, so re-exported copies collapse before the shuffle.
    """
    cols = [c for c in invoices.columns]
    return (
        invoices.groupBy("id")
        .agg(F.max_by(F.struct(*cols), F.col("updated_at")).alias("r"))
        .select(*[F.col(f"r.{c}").alias(c) for c in cols])
    )


def delinquent_subscriptions(
    subscriptions: DataFrame,
    accounts: DataFrame,
    payment_methods: DataFrame,
    min_failures: int = 4,
    customer_type: str = "SMB",
) -> DataFrame:
    """Active subscriptions of ``customer_type`` accounts whose default payment method has
    ``min_failures`` or more consecutive failures.  Comparisons are exact."""
    acct = accounts.where(F.col("customer_type") == customer_type).select(
        F.col("id").alias("account"), F.col("default_payment_method_id").alias("payment_method")
    )
    failing = payment_methods.where(F.col("num_consecutive_failures") >= min_failures).select(
        F.col("id").alias("payment_method"), F.col("last_transaction_at").alias("last_failed")
    )
    subs = subscriptions.where(F.col("status") == "Active").select(
        F.col("account_id").alias("account"), "id", "contract_effective_date"
    )
    return subs.join(acct, "account").join(failing, "payment_method").select(
        "account", "id", "payment_method", "last_failed", "contract_effective_date"
    )


def cancellation_dates(delinquent: DataFrame) -> DataFrame:
    """The later of the last transaction's calendar date and the contract date
    (``greatest`` skips a null last transaction)."""
    return delinquent.select(
        "id", "account",
        F.greatest(F.to_date("last_failed"), F.col("contract_effective_date")).alias("cancel_date"),
    )


def delinquent_accounts(delinquent: DataFrame, accounts: DataFrame) -> DataFrame:
    """``account_id, credit_balance, payment_method`` of every account with a delinquent subscription."""
    per_account = delinquent.groupBy("account").agg(F.first("payment_method").alias("payment_method"))
    return accounts.join(per_account, accounts["id"] == per_account["account"]).select(
        F.col("id").alias("account_id"), "credit_balance", "payment_method"
    )


def open_invoices(current: DataFrame, delinquent: DataFrame, accounts: DataFrame) -> DataFrame:
    """Posted invoices with a non-zero balance of delinquent accounts, with the account's credit.

    One join does both the semi-join to delinquent accounts and the credit lookup.  The
    account side is one row per account; a very large account on the invoice side is
    split by adaptive skew-join handling.
    """
    acct = delinquent_accounts(delinquent, accounts).select("account_id", "credit_balance")
    inv = current.where((F.col("status") == "Posted") & (F.col("balance") != 0)).select(
        "account_id", F.col("id").alias("invoice_id"), "invoice_number", "balance"
    )
    return inv.join(acct, "account_id").select(
        "account_id", "invoice_id", "invoice_number", "balance", "credit_balance"
    )


def credit_settlement(open_inv: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Walk each account's open invoices in (invoice_number, invoice_id) order applying credit.

    A negative invoice raises credit by its size (``Increase``); a positive one uses
    ``min(credit, balance)`` while credit is positive (``Decrease``).  With opening credit
    ``c0 >= 0`` and running balance sum ``P``, the credit after an invoice is
    ``max(c0, max(P so far)) - P``, so the walk is a running sum and a running maximum,
    computed with :func:`running_totals` without a per-account window.

    Returns ``(settlement, rejected)``; accounts with negative opening credit, for which
    the rule does not hold, are left out of the settlement and returned in ``rejected``.
    """
    rejected = open_inv.where(F.col("credit_balance") < 0).groupBy("account_id").agg(
        F.first("credit_balance").alias("credit_balance"), F.count(F.lit(1)).alias("open_invoices")
    )
    valid = open_inv.where(F.col("credit_balance") >= 0)
    order = ["invoice_number", "invoice_id"]
    chunked = chunk_by_range(valid, ["account_id"], order)
    walked = running_totals(chunked, ["account_id"], order, sums=["balance"], max_of_sum="balance")

    c0 = F.col("credit_balance")
    p = F.col("sum_balance")
    b = F.col("balance")
    m_before = F.col("max_before")
    before = (F.greatest(c0, m_before) - (p - b)).cast(MONEY)
    after = (F.greatest(c0, F.greatest(m_before, p)) - p).cast(MONEY)
    settled = walked.select(
        "account_id", "invoice_id", F.col("rank").alias("seq"), "balance",
        before.alias("credit_before"), after.alias("credit_after"), "_chunk",
    )
    settled = settled.select(
        "*",
        F.when(b < 0, "Increase").when((b > 0) & (F.col("credit_before") > 0), "Decrease").alias("type"),
        F.when(b < 0, -b)
        .when((b > 0) & (F.col("credit_before") > 0), F.least(F.col("credit_before"), b))
        .cast(MONEY).alias("amount"),
    )
    return settled, rejected


SETTLEMENT_COLUMNS = ["account_id", "invoice_id", "seq", "balance", "credit_before", "type", "amount", "credit_after"]


def writeoff_amount(settled: DataFrame):
    decrease = F.when(F.col("type") == "Decrease", F.col("amount")).otherwise(F.lit(0))
    return F.when(F.col("balance") > 0, F.col("balance") - decrease).cast(MONEY)


def invoice_writeoffs(settled: DataFrame) -> DataFrame:
    """What stays positive on each settled invoice, written off as bad debt."""
    return settled.select("invoice_id", "account_id", writeoff_amount(settled).alias("amount")).where(
        F.col("amount") > 0
    ).select(
        "invoice_id", "account_id", "amount", F.lit("Credit").alias("type"),
        F.lit(WRITE_OFF_REASON).alias("reason_code"), F.lit(BAD_DEBT).alias("accounting_code"),
    )


def settlement_reconciliation(settled: DataFrame) -> DataFrame:
    """Per account: opening credit − balances + write-offs must equal the closing credit."""
    wo = F.coalesce(F.when(writeoff_amount(settled) > 0, writeoff_amount(settled)), F.lit(0))
    per = settled.groupBy("account_id").agg(
        F.min_by("credit_before", "seq").alias("opening_credit"),
        F.sum("balance").cast(MONEY).alias("total_balance"),
        F.sum(wo).cast(MONEY).alias("total_writeoff"),
        F.max_by("credit_after", "seq").alias("closing_credit"),
    )
    return per.withColumn(
        "balanced",
        (F.col("opening_credit") - F.col("total_balance") + F.col("total_writeoff")) == F.col("closing_credit"),
    )


ACTION_COLUMNS = ["account_id", "seq", "action", "target_id", "amount", "type", "reason_code",
                  "accounting_code", "effective_date"]


def _action(df: DataFrame, **values) -> DataFrame:
    types = {"account_id": "string", "seq": "long", "action": "string", "target_id": "string",
             "amount": MONEY, "type": "string", "reason_code": "string", "accounting_code": "string",
             "effective_date": "date"}
    cols = []
    for name in ACTION_COLUMNS:
        v = values.get(name)
        if v is None:
            v = F.lit(None)
        elif isinstance(v, str):
            v = F.lit(v)
        cols.append(v.cast(types[name]).alias(name))
    return df.select(*cols)


def cancellation_actions(
    delinquent: DataFrame, accounts: DataFrame, settled: DataFrame
) -> DataFrame:
    """The ordered action list per delinquent account with non-negative credit.

    seq 1.. are the cancellations of its delinquent subscriptions (by id), then per
    settled invoice its credit adjustment and its write-off, then one closure of the
    payment method.  Each account is handled once however many subscriptions it has.
    Numbering uses running totals over range chunks, not a window per account.
    """
    acct = delinquent_accounts(delinquent, accounts).where(F.col("credit_balance") >= 0)
    dates = cancellation_dates(delinquent).join(
        acct.select(F.col("account_id").alias("account")), "account", "left_semi"
    )
    cancels = running_totals(
        chunk_by_range(dates, ["account"], ["id"]), ["account"], ["id"], sums=[]
    )
    n_cancel = cancels.groupBy(F.col("account").alias("account_id")).agg(F.max("rank").alias("n_cancel"))

    has_adj = F.col("type").isNotNull().cast("long")
    wo_amount = writeoff_amount(settled)
    has_wo = F.coalesce((wo_amount > 0).cast("long"), F.lit(0))
    acts = settled.withColumn("writeoff", wo_amount).withColumn("n_act", has_adj + has_wo)
    numbered = running_totals(acts, ["account_id"], ["seq"], sums=["n_act"], prefix="act_")
    numbered = numbered.join(n_cancel, "account_id", "left").withColumn(
        "base", F.coalesce(F.col("n_cancel"), F.lit(0)) + F.col("act_sum_n_act") - F.col("n_act")
    )
    # An invoice's actions are one short list, so the numbered invoices are read once for both.
    both = [F.struct(F.lit(name).alias("action"), F.col(amount).cast(MONEY).alias("amount"), kind.alias("type"),
                     F.lit(reason).alias("reason_code"), F.lit(code).alias("accounting_code"))
            for name, amount, kind, reason, code in (
                ("credit_balance_adjustment", "amount", F.col("type"), CANCEL_REASON, CASH_ON_ACCOUNT),
                ("invoice_adjustment", "writeoff", F.lit("Credit"), WRITE_OFF_REASON, BAD_DEBT))]
    listed = numbered.select("account_id", "base", "invoice_id", F.posexplode(F.array_compact(F.array(
        F.when(F.col("type").isNotNull(), both[0]), F.when(F.col("writeoff") > 0, both[1])))).alias("k", "a"))
    adjustments = _action(
        listed, account_id=F.col("account_id"), seq=F.col("base") + F.col("k") + 1, action=F.col("a.action"),
        target_id=F.col("invoice_id"), amount=F.col("a.amount"), type=F.col("a.type"),
        reason_code=F.col("a.reason_code"), accounting_code=F.col("a.accounting_code"),
    )
    cancel_rows = _action(
        cancels, account_id=F.col("account"), seq=F.col("rank"), action="cancel_subscription",
        target_id=F.col("id"), type="SpecificDate", effective_date=F.col("cancel_date"),
    )
    totals = settled.withColumn("n_act", has_adj + has_wo).groupBy("account_id").agg(F.sum("n_act").alias("n_act"))
    closing = acct.join(n_cancel, "account_id", "left").join(totals, "account_id", "left")
    close_rows = _action(
        closing, account_id=F.col("account_id"),
        seq=F.coalesce(F.col("n_cancel"), F.lit(0)) + F.coalesce(F.col("n_act"), F.lit(0)) + 1,
        action="close_payment_method", target_id=F.col("payment_method"),
    )
    return cancel_rows.unionByName(adjustments).unionByName(close_rows)


def negative_invoice_credits(current: DataFrame) -> DataFrame:
    """A credit-balance increase of ``-balance`` for each negative invoice of a bill run."""
    return current.where(F.col("bill_run_id").isNotNull() & (F.col("balance") < 0)).select(
        F.col("id").alias("invoice_id"), "bill_run_id", (-F.col("balance")).cast(MONEY).alias("amount"),
        F.lit("Increase").alias("type"), F.lit(STANDARD_ADJUSTMENT).alias("reason_code"),
        F.lit(CASH_ON_ACCOUNT).alias("accounting_code"),
    )


# ---------------------------------------------------------------- bill runs

LAST_DAY = "Last Day of Month"


def run_rule_valid(day_rule) -> "F.Column":
    return (day_rule == "*") | (day_rule == LAST_DAY) | (day_rule.rlike(r"\A[0-9]+\z") & (day_rule.try_cast("long") != 0))


def is_due(day_rule, local_date) -> "F.Column":
    """``'*'``; digits only, not 0, equal to the local day of month; or exactly
    ``'Last Day of Month'`` on the month's last day.  Anything else never fires."""
    digits = day_rule.rlike(r"\A[0-9]+\z")
    n = day_rule.try_cast("long")
    return (
        (day_rule == "*")
        | (digits & (n != 0) & (n == F.dayofmonth(local_date)))
        | ((day_rule == LAST_DAY) & (local_date == F.last_day(local_date)))
    )


def local_date_at(utc_wall, tz_col) -> "F.Column":
    """Local calendar date in ``tz_col`` of an instant given as a UTC wall clock."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), tz_col, utc_wall))


def invalid_run_days(definitions: DataFrame) -> DataFrame:
    return definitions.where(~run_rule_valid(F.col("execute_on_day"))).select("definition_id", "execute_on_day")


def due_bill_runs(definitions: DataFrame, first_day: str, last_day: str, run_time: str = "23:30:00") -> DataFrame:
    """For every day D in ``[first_day, last_day]``, the definitions due at ``D run_time``
    UTC in their own time zone.  The day range is a parameter, so the generated rows
    are bounded by definitions × days of the range."""
    days = definitions.select(
        "definition_id", "execute_on_day", "execute_on_timezone",
        F.explode(F.sequence(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))).alias("run_day"),
    )
    at = F.to_timestamp_ntz(F.concat(F.col("run_day").cast("string"), F.lit(" " + run_time)))
    local = days.withColumn("local_date", local_date_at(at, F.col("execute_on_timezone")))
    return local.where(is_due(F.col("execute_on_day"), F.col("local_date"))).select(
        "definition_id", "run_day", "local_date"
    )


def bill_run_requests(definitions: DataFrame, run_at_utc: str) -> DataFrame:
    """Bill-run requests of the definitions due at ``run_at_utc`` (``yyyy-MM-dd HH:mm:ss``).

    The request names the account when one is set, otherwise the batch and bill-cycle
    day; the excluded charge type only when set.  Null members are omitted.
    """
    at = F.lit(run_at_utc).cast("timestamp_ntz")
    local = local_date_at(at, F.col("execute_on_timezone"))
    due = definitions.where(is_due(F.col("execute_on_day"), local))
    account = F.when(F.length(F.col("account_id")) > 0, F.col("account_id"))
    by_batch = account.isNull()
    request = F.struct(
        F.date_format("invoice_date", "yyyy-MM-dd").alias("InvoiceDate"),
        F.date_format("target_date", "yyyy-MM-dd").alias("TargetDate"),
        F.col("auto_email").alias("AutoEmail"),
        F.col("auto_post").alias("AutoPost"),
        F.col("auto_renewal").alias("AutoRenewal"),
        F.col("no_email_for_zero_amount_invoice").alias("NoEmailForZeroAmountInvoice"),
        account.alias("AccountId"),
        F.when(by_batch, F.coalesce(F.col("batch"), F.lit("AllBatches"))).alias("Batch"),
        F.when(by_batch, F.coalesce(F.col("bill_cycle_day"), F.lit("AllBillCycleDays"))).alias("BillCycleDay"),
        F.when(F.length(F.col("charge_type_to_exclude")) > 0, F.col("charge_type_to_exclude")).alias("ChargeTypeToExclude"),
    )
    return due.select("definition_id", F.to_json(request, {"ignoreNullFields": "true"}).alias("request"))
