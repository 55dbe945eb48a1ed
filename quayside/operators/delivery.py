"""Delivery of records to a remote system through a user-supplied sender.

Spark decides parallelism (one sender session per partition, so the partition count
limits load on the receiver); the sender is plain Python called on executors through
``mapInArrow`` (Arrow keeps null and NaN apart, which pandas does not).  Batches are cut
within each partition.  Tasks can rerun, so delivery is at least once: jobs write the outcome
table once and read it back rather than re-running the plan, and keyed actions carry an
idempotency key.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.operators.tables import KeyedTable
from quayside.session import workers_can_import

log = logging.getLogger(__name__)

OUTCOME_SCHEMA = "key string, status string, error string"


def _arrow(schema: str | StructType) -> pa.Schema:
    st = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    return to_arrow_schema(st)


def _emit(rows: list, schema: pa.Schema) -> pa.RecordBatch:
    names = schema.names
    if rows and not isinstance(rows[0], dict):
        rows = [dict(zip(names, r)) for r in rows]
    return pa.RecordBatch.from_pylist(rows, schema=schema)


def record_delivery(df: DataFrame, key: str, payload: str, sender_factory: Callable) -> DataFrame:
    """Send each record alone: ``send(key, payload)`` raises on failure.

    One outcome row ``(key, status, error)`` per record; a failure touches only its record.
    """
    workers_can_import(df.sparkSession)

    schema = _arrow(OUTCOME_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        send = sender_factory()
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                try:
                    send(r[key], r[payload])
                    out.append((r[key], "ok", None))
                except Exception as e:  # the outcome records the failure
                    out.append((r[key], "failed", f"{type(e).__name__}: {e}"))
            yield _emit(out, schema)

    return df.select(key, payload).mapInArrow(run, OUTCOME_SCHEMA)


def batch_delivery(df: DataFrame, key: str, payload: str, sender_factory: Callable, batch_size: int = 5000) -> DataFrame:
    """Send batches of at most ``batch_size`` records: ``send_batch(list_of_payloads)``
    raises when the batch fails, then each record of it is resent with ``send_one``.

    Outcome per record: ``(key, status, via)`` where via is ``batch`` or ``single``.
    """
    workers_can_import(df.sparkSession)

    out_schema = f"{key} string, status string, via string"
    schema = _arrow(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        send_batch, send_one = sender_factory()
        pending: list[dict] = []

        def flush(chunk: list[dict]) -> pa.RecordBatch:
            try:
                send_batch([r[payload] for r in chunk])
                out = [(r[key], "ok", "batch") for r in chunk]
            except Exception:
                out = []
                for r in chunk:
                    try:
                        send_one(r[payload])
                        out.append((r[key], "ok", "single"))
                    except Exception:
                        out.append((r[key], "failed", "single"))
            return _emit(out, schema)

        for batch in batches:
            pending.extend(batch.to_pylist())
            while len(pending) >= batch_size:
                chunk, pending = pending[:batch_size], pending[batch_size:]
                yield flush(chunk)
        if pending:
            yield flush(pending)

    return df.select(key, payload).mapInArrow(run, out_schema)


def reject_retry_delivery(df: DataFrame, email: str, sender_factory: Callable, batch_size: int = 100) -> DataFrame:
    """Send contacts in batches; drop the e-mails the receiver lists as invalid and resend
    once; if the batch still fails, send one by one.

    ``post_batch(records) -> (status, invalid_emails_or_None)`` accepts with 202;
    ``post_one(record) -> status`` accepts with 200.  Every input row gets an outcome:
    ``accepted``, ``rejected`` (listed invalid) or ``failed``.
    """
    workers_can_import(df.sparkSession)
    cols = df.columns
    out_schema = StructType(df.schema.fields + StructType.fromDDL("outcome string").fields)
    schema = _arrow(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        post_batch, post_one = sender_factory()
        pending: list[dict] = []

        def flush(chunk: list[dict]) -> pa.RecordBatch:
            outcome = [None] * len(chunk)
            status, invalid = post_batch(chunk)
            live = list(range(len(chunk)))
            if status == 400 and invalid:
                bad = set(invalid)
                for i in live:
                    if chunk[i][email] in bad:
                        outcome[i] = "rejected"
                live = [i for i in live if outcome[i] is None]
                status, _ = post_batch([chunk[i] for i in live]) if live else (202, None)
            if status == 202:
                for i in live:
                    outcome[i] = "accepted"
            else:
                for i in live:
                    outcome[i] = "accepted" if post_one(chunk[i]) == 200 else "failed"
            return _emit([{**r, "outcome": o} for r, o in zip(chunk, outcome)], schema)

        for batch in batches:
            pending.extend(batch.to_pylist())
            while len(pending) >= batch_size:
                chunk, pending = pending[:batch_size], pending[batch_size:]
                yield flush(chunk)
        if pending:
            yield flush(pending)

    return df.mapInArrow(run, out_schema)


def action_key(op: str = "op", obj: str = "object", ident: str = "id", payload: str = "payload"):
    """Deterministic idempotency key of an action: a hash of its four fields."""
    return F.sha2(F.concat_ws("\u0001", F.col(op), F.col(obj), F.col(ident).cast("string"),
                              F.coalesce(F.col(payload), F.lit(""))), 256)


def keyed_mutations(actions: DataFrame, applier_factory: Callable, applied: DataFrame | None = None,
                    group: str | None = None, order: str | None = None) -> DataFrame:
    """Apply each distinct action once: ``apply(op, object, id, payload)`` raises on failure.

    Actions whose idempotency key already succeeded in ``applied`` (a previous outcome
    table) are skipped, so a rerun repeats nothing.  Actions may bring their own
    ``action_key``.  Those of one ``group`` are applied one after the other by ``order``.
    A failure is recorded and the others continue.  Returns ``(action_key, op, object, id, payload, status,
    error, result)``; the result is what ``apply`` returned, such as the id of a new object.
    """
    workers_can_import(actions.sparkSession)
    if "action_key" not in actions.columns:
        actions = actions.withColumn("action_key", action_key())
    todo = actions.dropDuplicates(["action_key"])
    if applied is not None:
        done = applied.where(F.col("status") == "ok").select("action_key")
        todo = todo.join(done, "action_key", "left_anti")

    if group and order:
        todo = todo.repartition(group).sortWithinPartitions(group, order)

    schema = _arrow(MUTATION_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = applier_factory()
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                try:
                    made = apply(r["op"], r["object"], r["id"], r["payload"])
                    out.append({**r, "status": "ok", "result": None if made is None else str(made)})
                except Exception as e:
                    out.append({**r, "status": "failed", "error": f"{type(e).__name__}: {e}"})
            yield _emit(out, schema)

    return todo.select("action_key", "op", "object", "id", "payload").mapInArrow(run, MUTATION_SCHEMA)


MUTATION_SCHEMA = ("action_key string, op string, object string, id bigint, payload string, status string, error string, "
                   "result string")


def apply_once(actions: DataFrame, applier_factory: Callable, outcomes_dir: str, group: str | None = None,
               order: str | None = None) -> DataFrame:
    """Apply the actions that no earlier run applied, and log the failures.

    The table in ``outcomes_dir`` gathers the outcomes of all runs; those of this run are
    returned.  Failed actions are tried again by the next run.
    """
    spark = actions.sparkSession
    table = KeyedTable(spark, outcomes_dir, "action_key")
    table.create(spark.createDataFrame([], MUTATION_SCHEMA))
    new = table.append(keyed_mutations(actions, applier_factory, table.read(), group, order))
    failed = new.where("status != 'ok'")
    for row in failed.limit(20).collect():
        log.warning("%s of %s %s failed: %s", row["op"], row["object"], row["id"], row["error"])
    if (n := failed.count()):
        log.warning("%d actions failed; all outcomes are in %s", n, outcomes_dir)
    return new


def batch_function(df: DataFrame, fn: Callable, output_schema: str, batch_size: int = 100) -> DataFrame:
    """Call a table function on batches of at most ``batch_size`` rows.

    Each call gets ``{"input": [[v1, v2, ...], ...]}`` (positional value lists, column
    order) and returns any number of records (dicts) that follow ``output_schema``.
    """
    workers_can_import(df.sparkSession)
    schema = _arrow(output_schema)
    cols = df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[list] = []

        def call(chunk: list[list]) -> pa.RecordBatch:
            records = fn({"input": chunk}) or []
            return _emit([{n: rec.get(n) for n in schema.names} for rec in records], schema)

        for batch in batches:
            pending.extend([[r[c] for c in cols] for r in batch.to_pylist()])
            while len(pending) >= batch_size:
                chunk, pending = pending[:batch_size], pending[batch_size:]
                yield call(chunk)
        if pending:
            yield call(pending)

    return df.mapInArrow(run, output_schema)
