"""Values that the page operators and dependent deliveries give for small tables made up here."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import compare
from quayside.operators import crm, meetings, surveys, webinars
from quayside.operators.conform import conform_columns
from quayside.operators.tables import KeyedTable
from quayside.plans import billing, ingest, publish
from quayside.sources.pages import is_json

SCHEMA = ("page_id long, source string, resource string, parent_key string, page_no int, landed_at timestamp_ntz, "
          "http_status int, body string")


def pages(spark, found):
    """Pages ``(source, resource, parent, body)``, each the first of its parent, landed one after the other."""
    start = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(k, s, r, p, 1, start + dt.timedelta(hours=k), 200, json.dumps(b))
                                  for k, (s, r, p, b) in enumerate(found)], SCHEMA)


def values(df):
    """All rows as lists; instants as UTC wall clocks."""
    cells = [F.date_format(f.name, "yyyy-MM-dd HH:mm:ss").alias(f.name) if f.dataType.typeName() == "timestamp" else f"`{f.name}`"
             for f in df.schema.fields]
    return sorted((list(r) for r in df.select(*cells).collect()), key=repr)


def test_webinars_sessions_and_registrants(spark):
    found = pages(spark, [
        ("webinars", "webinars", "o", {"_embedded": {"webinars": [
            {"webinarKey": "w1", "webinarId": "1-1", "subject": "A", "times": [
                {"startTime": "2024-05-01T10:00:00Z", "endTime": "2024-05-01T11:30:00Z"}, {"startTime": "x"}]},
            {"webinarKey": "w2", "subject": None, "times": []}]}}),
        ("webinars", "sessions", "w1", {"_embedded": {"sessionInfoResources": [
            {"sessionKey": "s1", "webinarKey": "w1", "webinarID": "1-1", "startTime": "2024-05-01T12:00:00+02:00",
             "endTime": None, "registrantsAttended": 7}]}}),
        ("webinars", "sessions", "w2", {"page": {}}),
        ("webinars", "registrants", "w1", [{"registrantKey": 9007199254740993, "firstName": "Ann", "lastName": "O", "email": "a@x",
                                            "registrationDate": "2024-04-01T00:00:00Z", "status": "APPROVED", "joinUrl": "u",
                                            "timeZone": "UTC", "webinarKey": "other"}]),
        ("webinars", "registrants", "unlisted", [{"registrantKey": 2}]), ("webinars", "registrants", "w2", [])])
    assert values(webinars.webinar_rows(found)) == [
        ["w1", "2024-05-01 10:00:00", "2024-05-01 11:30:00", "1-1", "A"], ["w2", None, None, None, None]]
    assert values(webinars.session_rows(found).drop("parent_key")) == [["s1", "w1", "1-1", "2024-05-01 10:00:00", None, 7]]
    ann = ["Ann", "a@x", "O", 9007199254740993, "2024-04-01 00:00:00", "APPROVED", "u", "UTC", "w1"]
    assert values(webinars.registrant_rows(found)) == [ann, [None, None, None, 2, None, None, None, None, "unlisted"]]
    assert values(webinars.registrants_of_parents(found)) == [["w1", 9007199254740993, "a@x"]]


def test_surveys(spark):
    found = pages(spark, [
        ("surveys", "survey", "5", {"data": {"id": 5, "title": "S", "statistics": {"Partial": 2, "Complete": 3}}}),
        ("surveys", "survey", "6", {"data": {"id": 6, "title": "T", "statistics": None}}),
        ("surveys", "survey_questions", "5", {"data": [
            {"id": 1, "base_type": "Question", "type": "RADIO", "title": {"English": "Q?"},
             "options": [{"id": 10, "value": "yes"}, {"id": 11, "value": "no"}]},
            {"id": 2, "base_type": "question", "type": "TEXT"}, {"id": 3, "base_type": "Question", "type": "Essay", "title": {}}]})])
    assert values(surveys.survey_summary(found)) == [[5, "S", 2, 0, 3], [6, "T", 0, 0, 0]]
    assert values(surveys.survey_questions(found)) == [[1, 5, "Q?", "radio"], [3, 5, None, "essay"]]
    assert values(surveys.survey_options(found)) == [[10, 1, 5, "yes"], [11, 1, 5, "no"]]


def test_meeting_documents(spark):
    document = {"uuid": "u", "id": 77, "host_id": "h", "topic": "T", "type": 5, "start_time": "2024-05-01T10:00:00Z", "duration": 60,
                "timezone": "UTC", "created_at": "bad", "join_url": "j", "agenda": "dropped"}
    found = pages(spark, [("meetings", "webinar", "77", {"uuid": "old"}), ("meetings", "webinar", "77", document)])
    assert values(meetings.webinar_documents(found)) == [["u", 77, "h", "T", 5, "2024-05-01 10:00:00", 60, "UTC", None, "j"]]


def contacts(spark, modified):
    fields = [("Id", "id"), ("Email", "email"), ("Birthdate", "date"), ("LastModifiedDate", "datetime"), ("Score", "double"),
              ("Visits", "int"), ("Active", "boolean")]
    records = [{"attributes": {"type": "Contact"}, "Id": f"c{k}", "Email": "a@x\r\n", "Birthdate": "1990-01-01", "LastModifiedDate": m,
                "Score": 1.5, "Visits": 3, "Active": True} for k, m in enumerate(modified)]
    return pages(spark, [("crm", "describe", "Contact", {"fields": [{"name": n, "type": t} for n, t in fields]}),
                         ("crm", "query", "Contact", {"records": records, "done": True})])


def test_object_scan_is_typed_by_its_description(spark):
    found = crm.object_scan(contacts(spark, ["2024-01-01T00:00:00.000+0000", None]), "Contact")
    assert values(found) == [
        ["c0", "a@x\r\n", dt.date(1990, 1, 1), "2024-01-01 00:00:00", 1.5, 3, True],
        ["c1", "a@x\r\n", dt.date(1990, 1, 1), None, 1.5, 3, True]]


@pytest.mark.parametrize("modified, want", [
    (["2024-01-01T00:00:00.250+0000", None], ["1704067200.2", None]),
    (["2024-01-01T02:00:00+02:00"], ["1704067200.0"]),
    (["2024-01-01T00:00:00Z", "2024-01-01 00:00:00"], ["2024-01-01T00:00:00Z", "2024-01-01 00:00:00"])])
def test_epoch_seconds_need_an_offset_in_the_whole_column(spark, tmp_path, modified, want):
    contacts(spark, modified).write.parquet(f"{tmp_path}/landed_pages.parquet")
    got = ingest.contact_epoch_seconds(spark, str(tmp_path)).orderBy("id").collect()
    assert [r["lastmodifieddate"] for r in got] == want and {r["birthdate"] for r in got} == {"631152000.0"}


def test_object_export_formats(spark, tmp_path):
    contacts(spark, ["2024-01-01T00:00:00Z"]).write.parquet(f"{tmp_path}/landed_pages.parquet")
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    row = ingest.crm_object_export(spark, str(tmp_path), fetched_at=at).first()
    assert [row["email"], row["lastmodifieddate"], row["visits"]] == ["a@x", "1704067200.0", 3]
    rows = spark.createDataFrame([(1, 'a "q", b'), (2, None)], "id int, note string").coalesce(1)
    read = lambda fmt: "".join(p.read_text() for p in sorted((tmp_path / fmt).glob("part-*")))
    for fmt in ("csv", "ndjson"):
        ingest.export_object(rows, f"{tmp_path}/{fmt}", fmt)
    assert read("csv") == 'id,note\n1,"a ""q"", b"\n2,\n'
    assert list(map(json.loads, read("ndjson").splitlines())) == [{"id": 1, "note": 'a "q", b'}, {"id": 2, "note": None}]
    with pytest.raises(ValueError):
        ingest.export_object(rows, f"{tmp_path}/xml", "xml")


def test_conformed_columns(spark):
    rows = spark.createDataFrame([("1", "x", True)], "id string, name string, extra boolean")
    got = conform_columns(rows, [("name", "string"), ("id", "bigint"), ("absent", "date")])
    assert got.dtypes == [("name", "string"), ("id", "bigint"), ("absent", "date")] and values(got) == [["x", 1, None]]
    with pytest.raises(ValueError):
        conform_columns(rows, ["absent"], strict=True)


def test_text_behind_a_document_is_no_json(spark):
    bodies = {'{"a":1}] x': False, '{"a":1}} x': False, '1, "y": 2': False, "null": True, " [1, {}] ": True, '{"a":1},': False}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r[0]: r[1] for r in rows.select("body", is_json(F.col("body"))).collect()} == bodies


def test_bill_runs_are_created_and_then_credited_once(spark, sf01, tmp_path):
    """The sender names runs of the invoice table, so that negative invoices of theirs exist."""
    seen = tmp_path / "seen"
    seen.mkdir()
    runs = [r[0] for r in billing.negative_invoice_credits(spark, sf01).select("bill_run_id").distinct().orderBy("bill_run_id").collect()]

    def sender():
        def apply(op, obj, ident, payload):
            name = json.loads(payload).get("SourceTransactionId", ident)
            with open(seen / f"{obj}-{name}", "x"):  # a second call for the same object fails
                pass
            return runs[ident % len(runs)] if obj == "BillRun" else None
        return apply

    for _ in range(2):
        requests = billing.bill_run_requests(spark, sf01, applier_factory=sender, outcomes_dir=str(tmp_path / "outcomes"))
    due = {r["definition_id"] for r in requests.collect()}
    made = {runs[k % len(runs)] for k in due}
    credited = [r for r in billing.negative_invoice_credits(spark, sf01).collect() if r["bill_run_id"] in made]
    names = {p.name for p in seen.iterdir()}
    assert names == {f"BillRun-{k}" for k in due} | {f"CreditBalanceAdjustment-{r['invoice_id']}" for r in credited} and credited
    outcomes = KeyedTable(spark, str(tmp_path / "outcomes" / "credits"), "action_key").read()
    assert {r["status"] for r in outcomes.collect()} == {"ok"}


def test_failed_mutations_are_logged_and_tried_again(spark, sf01, tmp_path, caplog):
    def refuse():
        def apply(op, obj, ident, payload):
            if op == "delete":
                raise RuntimeError("refused")
        return apply

    run = lambda sender: publish.apply_contact_mutations(spark, sf01, sender, str(tmp_path)).where("op = 'delete'").count()
    deletes = run(refuse)
    assert f"{deletes} actions failed" in caplog.text
    run(publish.accept_all)
    outcomes = KeyedTable(spark, str(tmp_path), "action_key").read()
    assert outcomes.where("op = 'delete'").groupBy("status").count().collect() and outcomes.where("op = 'delete'").count() == 2 * deletes
    assert outcomes.where("op = 'update'").count() == outcomes.where("op = 'update'").select("id", "payload").distinct().count()


def test_balance_script(spark, sf01, tmp_path):
    where = str(tmp_path / "balances")
    for _ in range(2):
        compare(publish.account_balance_script(spark, sf01, where), sf01, publish.ACCOUNT_BALANCES_SQL)
    broken = "BEGIN CREATE OR REPLACE TEMPORARY VIEW account_balances AS SELECT 'x' AS account_id; SELECT * FROM absent_table; END"
    with pytest.raises(Exception, match="absent_table"):
        publish.account_balance_script(spark, sf01, where, broken)
    compare(KeyedTable(spark, where, "account_id").read(), sf01, publish.ACCOUNT_BALANCES_SQL)
