"""Billing jobs against their checking SQL, and the credit walk against a sequential loop."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import compare
from quayside.operators import billing as B
from quayside.plans import billing as J

JOBS = ["invoice_current_versions", "delinquent_subscriptions", "cancellation_dates", "open_invoices",
        "credit_settlement", "invoice_writeoffs", "settlement_reconciliation", "cancellation_actions",
        "negative_invoice_credits", "upsert_invoices", "refresh_active_accounts", "due_bill_runs"]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, sf01, name):
    compare(getattr(J, name)(spark, sf01), sf01, getattr(J, name.upper() + "_SQL"))


def _open(spark, rows):
    return spark.createDataFrame(
        [(a, i, n, Decimal(b), Decimal(c)) for a, i, n, b, c in rows],
        "account_id string, invoice_id string, invoice_number string, balance decimal(18,2), credit_balance decimal(18,2)")


def test_worked_example(spark):
    rows = [("A", f"i{k}", f"N{k}", b, "50") for k, b in enumerate(["30", "45", "10", "-15", "15"])]
    settled, rejected = B.credit_settlement(_open(spark, rows))
    got = [(r.type, r.amount, r.credit_after) for r in settled.orderBy("seq").collect()]
    assert got == [("Decrease", Decimal("30.00"), Decimal("20.00")), ("Decrease", Decimal("20.00"), Decimal("0.00")),
                   (None, None, Decimal("0.00")), ("Increase", Decimal("15.00"), Decimal("15.00")),
                   ("Decrease", Decimal("15.00"), Decimal("0.00"))]
    assert [r.amount for r in B.invoice_writeoffs(settled).orderBy("invoice_id").collect()] == [
        Decimal("25.00"), Decimal("10.00")]
    assert rejected.count() == 0


def _walk(credit, balances):
    out = []
    for b in balances:
        before = credit
        credit = max(Decimal(0), credit - b)
        out.append((before, credit))
    return out


def test_walk_equals_loop_with_one_huge_account(spark):
    """One account holds most invoices, so the range chunks split it across tasks."""
    rnd = random.Random(7)
    rows = []
    for acct, n in [("HOT", 900), ("B", 5), ("C", 1), ("D", 40)]:
        c0 = Decimal(rnd.randint(0, 50000)) / 100
        for k in range(n):
            b = Decimal(rnd.randint(-40000, 90000)) / 100
            rows.append((acct, f"{acct}-{k:05d}", f"INV{k:06d}", str(b), str(c0)))
    rows.append(("NEG", "neg-1", "INV1", "10.00", "-5.00"))  # negative opening credit is rejected
    settled, rejected = B.credit_settlement(_open(spark, rows))
    assert [r.account_id for r in rejected.collect()] == ["NEG"]
    got = {(r.account_id, r.seq): (r.credit_before, r.credit_after) for r in settled.collect()}
    for acct in ["HOT", "B", "C", "D"]:
        mine = sorted((r for r in rows if r[0] == acct), key=lambda r: (r[2], r[1]))
        want = _walk(Decimal(mine[0][4]), [Decimal(r[3]) for r in mine])
        assert [got[(acct, k + 1)] for k in range(len(mine))] == want
    recon = B.settlement_reconciliation(settled)
    assert recon.where(~F.col("balanced")).count() == 0


def test_due_rule_edge_values(spark):
    defs = spark.createDataFrame(
        [(1, "*", "UTC"), (2, "31", "UTC"), (3, "Last Day of Month", "Asia/Tokyo"), (4, "last day of month", "UTC"),
         (5, " 7", "UTC"), (6, "0", "UTC"), (7, "15th", "UTC"), (8, "1", "Asia/Tokyo")],
        "definition_id long, execute_on_day string, execute_on_timezone string")
    due = B.due_bill_runs(defs, "2025-02-01", "2025-03-01")
    per = {k: v for k, v in due.groupBy("definition_id").count().collect()}
    assert per[1] == 29
    assert 2 not in per  # February has no 31st and March 1st is not the 31st
    # 23:30 UTC is already the next day in Tokyo: Feb 27 23:30 UTC is Feb 28 there
    tokyo_last = [r.run_day.isoformat() for r in due.where("definition_id = 3").collect()]
    assert tokyo_last == ["2025-02-27"]
    assert not {4, 5, 6, 7} & set(per)
    assert [r.run_day.isoformat() for r in due.where("definition_id = 8").collect()] == ["2025-02-28"]
    assert sorted(r.definition_id for r in B.invalid_run_days(defs).collect()) == [4, 5, 6, 7]
