"""Receivables as they stood: each invoice version counts from its own time to the next one.

Instead of looking up every invoice at every month end, a version adds its balance in the month
from which it counts and takes it away again where it ends or grows older by an age class.
Summed by account and month, these changes are few; running sums over them give the totals.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Age classes of a balance: how many days overdue each one starts.
AGES = {"not_due": None, "days_1_30": 1, "days_31_60": 31, "days_61_90": 61, "over_90": 91}
AMOUNT = "decimal(28,2)"


def _month(day: Column) -> Column:
    """Months counted from year 0: the first month whose last day isn't before ``day``."""
    return F.year(day) * 12 + F.month(day) - 1


def _month_end(month: Column) -> Column:
    return F.last_day(F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1)))


def open_versions(invoices: DataFrame) -> DataFrame:
    """``account_id, due_date, balance, since, till``: open invoice versions and the months in which they count.

    ``till`` is the month in which another version takes over, or null.
    """
    versions = invoices.dropDuplicates(["id", "updated_at"])
    later = F.lead("updated_at").over(Window.partitionBy("id").orderBy("updated_at"))
    return versions.withColumn("till", _month(later)).where("status = 'Posted' AND balance != 0").select(
        "account_id", "due_date", "balance", _month(F.col("updated_at")).alias("since"), "till").where(
        "till IS NULL OR till > since")


def receivables_aging(invoices: DataFrame) -> DataFrame:
    """One row for each month end and account with an open invoice.

    Positive balances are summed by days overdue, negative ones are ``credits``.  Months run
    from the earliest to the latest ``updated_at``.
    """
    last = invoices.agg(_month(F.max("updated_at"))).first()[0]
    versions = open_versions(invoices).withColumn("end", F.coalesce("till", F.lit((last or 0) + 1)))
    # The month in which each age class starts; a class that a month end never meets is empty.
    starts = [F.col("since") if days is None else F.greatest("since", _month(F.date_add("due_date", days)))
              for days in AGES.values()]
    bounds = [F.least(s, F.col("end")) for s in starts] + [F.col("end")]
    aged = [F.struct(F.lit(name).alias("kind"), bounds[k].alias("since"), bounds[k + 1].alias("end"))
            for k, name in enumerate(AGES)]
    credit = F.struct(F.lit("credits").alias("kind"), F.col("since"), F.col("end"))
    spans = versions.select("account_id", "balance", F.explode(
        F.when(F.col("balance") < 0, F.array(credit)).otherwise(F.array(*aged))).alias("s")).where("s.since < s.end")
    changes = spans.select("account_id", "s.kind", F.explode(F.array(
        F.struct(F.col("s.since").alias("month"), F.col("balance").alias("amount"), F.lit(1).alias("n")),
        F.struct(F.col("s.end").alias("month"), (-F.col("balance")).alias("amount"), F.lit(-1).alias("n")))).alias("c"))
    kinds = [*AGES, "credits"]
    monthly = changes.groupBy("account_id", F.col("c.month").alias("month")).agg(
        F.sum("c.n").alias("n"), *[F.sum(F.when(F.col("kind") == k, F.col("c.amount"))).alias(k) for k in kinds])

    order = Window.partitionBy("account_id").orderBy("month")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = monthly.select(
        "account_id", "month", F.lead("month").over(order).alias("next"), F.sum("n").over(so_far).alias("n"),
        *[F.coalesce(F.sum(k).over(so_far), F.lit(0)).cast(AMOUNT).alias(k) for k in kinds])
    # A total holds until the account's next change; the last change leaves nothing open.
    months = totals.where("n > 0").withColumn("month", F.explode(F.sequence("month", F.col("next") - 1)))
    return months.select(_month_end(F.col("month")).alias("month_end"), "account_id", *kinds,
                         reduce(add, map(F.col, kinds)).cast(AMOUNT).alias("total"))
