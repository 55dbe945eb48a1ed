"""Delivery operators with senders made up for the test; outcomes must not depend on
partitioning."""

import json

from pyspark.sql import functions as F

from quayside.operators import delivery as D


def _records(spark, n=250):
    rows = [(f"k{i}", json.dumps({"email": None if i % 7 == 0 else (f"u{i}" if i % 11 == 0 else f"u{i}@x")}))
            for i in range(n)]
    return spark.createDataFrame(rows, "key string, payload string")


def _single_sender():
    def send(key, payload):
        email = json.loads(payload)["email"]
        if email is None or "@" not in email:
            raise ValueError("bad email")
    return send


def test_record_delivery_one_outcome_each(spark):
    for parts in (1, 5):
        out = D.record_delivery(_records(spark).repartition(parts), "key", "payload", _single_sender).collect()
        assert len(out) == 250
        failed = {r.key for r in out if r.status == "failed"}
        assert failed == {f"k{i}" for i in range(250) if i % 7 == 0 or i % 11 == 0}
        assert all(r.error for r in out if r.status == "failed") and all(r.error is None for r in out if r.status == "ok")


def _batch_sender():
    calls = []

    def send_batch(payloads):
        assert len(payloads) <= 40
        calls.append(len(payloads))
        if any(json.loads(p)["email"] is None for p in payloads):
            raise ValueError("null email in batch")

    def send_one(payload):
        if json.loads(payload)["email"] is None:
            raise ValueError("null email")
    return send_batch, send_one


def test_batch_delivery_falls_back_to_single(spark):
    for parts in (1, 3):
        out = D.batch_delivery(_records(spark).repartition(parts), "key", "payload", _batch_sender, 40).collect()
        assert len(out) == 250
        assert {r.key for r in out if r.status == "failed"} == {f"k{i}" for i in range(250) if i % 7 == 0}
        assert all(r.via == "single" for r in out if r.status == "failed")


def _receiver():
    def post_batch(records):
        bad = [r["email"] for r in records if r["email"] is not None and "@" not in r["email"]]
        if bad:
            return 400, bad
        return (400, None) if any(r["email"] is None for r in records) else (202, None)

    def post_one(record):
        return 200 if record["email"] is not None else 400
    return post_batch, post_one


def test_reject_retry_classifies_every_row(spark):
    rows = [(None if i % 7 == 0 else (f"u{i}" if i % 11 == 0 else f"u{i}@x"), f"n{i}") for i in range(230)]
    df = spark.createDataFrame(rows, "email string, name string")
    for parts in (1, 4):
        out = D.reject_retry_delivery(df.repartition(parts), "email", _receiver, 100).collect()
        assert len(out) == 230
        for r in out:
            want = "failed" if r.email is None else "rejected" if "@" not in r.email else "accepted"
            assert r.outcome == want


def test_keyed_mutations_apply_once(spark):
    actions = spark.createDataFrame([("delete", "contact", 1, "{}"), ("delete", "contact", 1, "{}"),
                                     ("update", "contact", 2, '{"a":1}'), ("update", "contact", 3, '{"a":2}')],
                                    "op string, object string, id long, payload string")

    def applier():
        def apply(op, obj, ident, payload):
            if ident == 3:
                raise RuntimeError("remote refused")
        return apply

    first = D.keyed_mutations(actions, applier)
    rows = first.collect()
    assert len(rows) == 3 and sorted(r.status for r in rows) == ["failed", "ok", "ok"]
    applied = first.sparkSession.createDataFrame(rows, first.schema)
    second = D.keyed_mutations(actions, applier, applied).collect()
    assert [r.id for r in second] == [3]


def test_mutations_of_a_group_keep_their_order_and_keys(spark):
    rows = [(f"op{n}", "account", None, f"{a}/{n}", f"a{a}", n, f"{a}-{n}") for a in range(5) for n in (3, 1, 2, 0)]
    actions = spark.createDataFrame(rows, "op string, object string, id long, payload string, account_id string, "
                                          "seq long, action_key string")

    def applier():
        seen = {}

        def apply(op, obj, ident, payload):
            account, number = payload.split("/")
            if seen.get(account, -1) >= int(number):
                raise RuntimeError("out of order")
            seen[account] = int(number)
        return apply

    done = D.keyed_mutations(actions, applier, None, "account_id", "seq")
    outcomes = spark.createDataFrame(done.collect(), done.schema)
    assert {r.status for r in outcomes.collect()} == {"ok"} and outcomes.count() == 20
    # The same action with another amount has been applied already.
    changed = actions.withColumn("payload", F.concat("payload", F.lit("9")))
    assert D.keyed_mutations(changed, applier, outcomes, "account_id", "seq").count() == 0


def test_batch_function_keeps_nan_and_null_apart(spark):
    df = spark.createDataFrame([("a", float("nan")), ("b", None), ("c", 2.0)], "k string, s double")

    def echo(event):
        return [{"k": k, "s": s} for k, s in event["input"]]
    out = {r.k: r.s for r in D.batch_function(df, echo, "k string, s double", 2).collect()}
    assert out["b"] is None and out["a"] != out["a"] and out["c"] == 2.0
