"""Payments recorded by the billing system against those in payment files."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

AMOUNT = "decimal(28,2)"


def _matched(payments: DataFrame, accounts: DataFrame, side: str, account: str, key: str, day: str) -> DataFrame:
    """Each payment with the account whose ``key`` it names, and why it can't be compared."""
    fitting = accounts.groupBy(F.col(key).alias("named")).agg(
        F.count("*").alias("fits"), F.first("id").alias("account_id"), F.first("currency").alias("account_currency"))
    reason = (F.when(F.col("amount").isNull(), "no_amount").when(F.col("day").isNull(), "no_date")
              .when(F.col("fits").isNull(), "unknown_account").when(F.col("fits") > 1, "ambiguous_account"))
    named = payments.select(F.lit(side).alias("side"), F.col(account).alias("named"), "payment_id", "amount", "currency",
                            F.to_date(day).alias("day"))
    return named.join(fitting, "named", "left").withColumn("reason", reason)


def payment_reconciliation(recorded: DataFrame, landed: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(comparison, rejects)``: sums of both sides by account, currency and month, and what fits no account.

    ``recorded`` names accounts by id and has their currency; ``landed`` names them by number
    and has a currency of its own, or else the account's.  Repeated payments count each time.
    """
    ours = recorded.where("status = 'Processed'").select(
        "accountid", F.col("id").alias("payment_id"), "amount", F.lit(None).cast("string").alias("currency"), "effectivedate")
    theirs = landed.select("account_number", F.col("payment_id").cast("string").alias("payment_id"), "amount", "currency",
                           "paid_at")
    both = _matched(ours, accounts, "recorded", "accountid", "id", "effectivedate").union(
        _matched(theirs, accounts, "landed", "account_number", "account_number", "paid_at"))
    sums = [F.coalesce(F.sum(F.when(F.col("side") == side, F.col("amount"))), F.lit(0)).cast(AMOUNT).alias(side)
            for side in ("recorded", "landed")]
    compared = both.where("reason IS NULL").groupBy(
        "account_id", F.coalesce("currency", "account_currency").alias("currency"),
        F.trunc("day", "month").alias("month")).agg(*sums)
    rejects = both.where("reason IS NOT NULL").select(
        "side", "payment_id", F.col("named").alias("account"), "amount", "currency", F.col("day").alias("paid_on"), "reason")
    return compared.withColumn("difference", (F.col("recorded") - F.col("landed")).cast(AMOUNT)), rejects
