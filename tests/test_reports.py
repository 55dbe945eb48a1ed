"""Reports over landed pages, files and tables against plain Python versions of their rules."""

import datetime as dt
import json
import xml.etree.ElementTree as ET
from collections import defaultdict
from decimal import Decimal

import duckdb
import pytest

from compare import compare
from quayside.operators import people, receivables
from quayside.operators.inventory import value_counts
from quayside.operators.loads import LoadOptions, load_counts, parsed_files
from quayside.plans import ingest, publish, reports


def landed(sf01):
    names = "page_id source resource parent_key page_no landed_at http_status body".split()
    return [dict(zip(names, r)) for r in duckdb.sql(f"SELECT {', '.join(names)} FROM '{sf01}/landed_pages.parquet'").fetchall()]


def parsed(page):
    """The page's document, or None."""
    try:
        return ET.fromstring(page["body"]) if page["source"] == "billing" else json.loads(page["body"])
    except (TypeError, ValueError, ET.ParseError):
        return None


# ------------------------------------------------------------- receivables

def test_receivables_as_they_stood(spark, sf01):
    assert compare(reports.receivables_aging(spark, sf01), sf01, reports.RECEIVABLES_AGING_SQL)


def test_receivables_age_and_later_versions_change_no_earlier_month(spark):
    schema = "id string, account_id string, status string, balance decimal(18,2), due_date date, updated_at timestamp_ntz"
    row = lambda i, balance, due, at, status="Posted": (i, "a", status, Decimal(balance), dt.date(*due), dt.datetime(*at))
    first = [row("i", "10.00", (2024, 1, 31), (2024, 1, 31, 23, 59)), row("j", "-4.00", (2024, 1, 1), (2024, 2, 10))]
    later = [row("i", "10.00", (2024, 1, 31), (2024, 6, 1), "Canceled"), row("j", "-4.00", (2024, 1, 1), (2024, 2, 10))]
    report = lambda rows: {r["month_end"]: list(r)[2:] for r in receivables.receivables_aging(
        spark.createDataFrame(rows, schema)).collect()}
    ages = {dt.date(2024, 1, 31): 0, dt.date(2024, 2, 29): 1, dt.date(2024, 3, 31): 2, dt.date(2024, 4, 30): 3,
            dt.date(2024, 5, 31): 4}
    want = {}
    for k, (end, age) in enumerate(ages.items()):
        amounts = [Decimal(10 if a == age else 0) for a in range(5)] + [Decimal(-4 if k else 0)]
        want[end] = amounts + [sum(amounts)]
    both = report(first + later)
    assert {end: both[end] for end in want} == want
    assert both[dt.date(2024, 6, 30)] == [0, 0, 0, 0, 0, -4, -4]
    assert report(first) == {end: want[end] for end in list(want)[:2]}
    assert report([]) == {}


# ------------------------------------------------------------- callouts


# ------------------------------------------------------------- people

def plain_persons(addresses):
    up = {}

    def find(x):
        up.setdefault(x, x)
        while up[x] != x:
            up[x] = up[up[x]]
            x = up[x]
        return x

    records = defaultdict(set)
    for platform, record, address in addresses:
        records[platform, record].add(address)
        find(address)
    for some in records.values():
        first, *others = some
        for other in others:
            a, b = sorted((find(first), find(other)))
            up[b] = a
    return sorted((*record, find(min(some))) for record, some in records.items())


def test_people_over_long_chains(spark):
    """1,000 records in one chain, a star around one address, and records on their own."""
    links = [("p", str(k), f"{(j * 7919) % 1009:04}@x") for k in range(1000) for j in (k, k + 1)]
    links += [("q", str(k), a) for k in range(50) for a in ("hub@x", f"leaf{k}@x")] + [("r", "1", "alone@x")] * 2
    found = people.persons(spark.createDataFrame(links, "platform string, record_id string, address string"))
    assert sorted(map(tuple, found.collect())) == plain_persons(links)
    assert people.persons(spark.createDataFrame([], "platform string, record_id string, address string")).count() == 0


def test_addresses_are_compared_without_case_and_spaces(spark):
    rows = spark.createDataFrame([(1, " A@x ,b@X"), (2, "none"), (None, "c@x"), (3, None)], "id int, mail string")
    assert [tuple(r) for r in people.addresses_of(rows, "p", "id", "mail", several=True).collect()] == [
        ("p", "1", "a@x"), ("p", "1", "b@x")]
    assert [r["address"] for r in people.addresses_of(rows, "p", "id", "mail").collect()] == ["a@x ,b@x"]


def test_person_directory(spark, sf01):
    addresses = set()
    for table, platform, key, mail in (("prospects_current", "engagement", "id", "emails"),
                                       ("crm_outbox", "outbox", "external_id__c", "email")):
        for key, mails in duckdb.sql(f"SELECT {key}, {mail} FROM '{sf01}/{table}.parquet'").fetchall():
            addresses |= {(platform, str(key), m) for m in ((mails or "").split(",") if table == "prospects_current" else [mails])}
    addresses |= {("contacts", str(r.vid), r.email) for r in ingest.contact_list_sync(spark, sf01).collect() if r.vid is not None}
    addresses |= {("webinars", str(r.registrantkey), r.email) for r in ingest.registrant_flatten(spark, sf01).collect()
                  if r.registrantkey is not None}
    addresses |= {("crm", r.Id, r.Email) for r in ingest.object_scan(spark, sf01).collect() if r.Id is not None}
    for r in ingest.numbered_page_records(spark, sf01).where("resource = 'registrants'").collect():
        record = json.loads(r.record)
        addresses |= {("meetings", str(record["id"]), record.get("email"))} if record.get("id") is not None else set()
    clean = [(p, k, m.strip(" ").lower()) for p, k, m in addresses if m is not None and "@" in m]
    assert sorted(map(tuple, reports.person_directory(spark, sf01).collect())) == plain_persons(clean)


# ------------------------------------------------------------- payments


# ------------------------------------------------------------- landed pages

TOTALS = {"engagement": ("meta", "count"), "meetings": ("total_records",), "surveys": ("total_count",), "crm": ("totalSize",)}
ARRAYS = {"prospects": "data", "accounts": "data", "survey_responses": "data", "query": "records"}
FEEDS = [("engagement", "prospects"), ("engagement", "accounts"), ("surveys", "survey_responses"), ("crm", "query"),
         ("billing", "payments"), *[("meetings", r) for r in ("users", "webinars", "registrants", "participants")]]


def test_landing_completeness(spark, sf01):
    best, highest = {}, defaultdict(int)
    for p in landed(sf01):
        feed = (p["source"], p["resource"], p["parent_key"])
        if feed[:2] in FEEDS:
            highest[feed] = max(highest[feed], p["page_no"])
            document, order = parsed(p), (p["landed_at"], p["page_id"])
            if document is not None and order >= best.get((*feed, p["page_no"]), (order,))[0]:
                best[*feed, p["page_no"]] = (order, document)
    want = []
    for feed, pages in highest.items():
        declared, held, there = [], 0, 0
        for n in range(1, pages + 1):
            if (*feed, n) not in best:
                continue
            there, document = there + 1, best[*feed, n][1]
            if feed[0] == "billing":
                by_name = [e.tag.rpartition("}")[2] for e in document.iter()]
                held += by_name.count("records")
                declared += [int(e.text) for e in document.iter() if e.tag.endswith("}size")]
            elif isinstance(document, dict):
                total = document
                for name in TOTALS[feed[0]]:
                    total = (total or {}).get(name)
                declared += [total] if total is not None else []
                held += len(document.get(ARRAYS.get(feed[1], feed[1])) or [])
        most = max(declared, default=None)
        want.append((*feed, most, held, pages - there, held == most and there == pages))
    assert sorted(map(repr, map(tuple, reports.landing_completeness(spark, sf01).collect()))) == sorted(map(repr, want))


def test_webinar_attendance(spark, sf01):
    sessions, registered, attended, seconds = (defaultdict(x) for x in (set, set, set, int))
    of_session = defaultdict(set)
    for r in ingest.session_flatten(spark, sf01).collect():
        if r.sessionkey is not None:
            sessions[r.webinarkey].add(r.sessionkey)
            of_session[r.sessionkey].add(r.webinarkey)
    for r in ingest.registrant_flatten(spark, sf01).collect():
        registered[r.webinarkey] |= {r.registrantkey} - {None}
    for r in ingest.attendee_flatten(spark, sf01).collect():
        for webinar in of_session[r.sessionkey]:
            attended[webinar].add(r.registrantkey)
            seconds[webinar] += r.attendancetime or 0
    want = []
    for w in {r.webinarkey for r in ingest.webinar_flatten(spark, sf01).collect()} - {None}:
        away = len(registered[w] - attended[w])
        rate = (len(registered[w]) - away) / len(registered[w]) if registered[w] else None
        want.append((w, len(sessions[w]), len(registered[w]), len(attended[w]), away, seconds[w], rate))
    assert sorted(map(tuple, reports.webinar_attendance_report(spark, sf01).collect())) == sorted(want)


# ------------------------------------------------------------- file loads


def test_records_that_do_not_fit_are_rejected_with_a_reason(spark):
    """The file's text is made up, with a wrong number, a missing field and a quoted line break."""
    body = 'n;t;at\n1;"a;\nb";2024-01-01 00:00:00\nx;b;\n3;c\n;"d ""q""";\n'
    landed = spark.createDataFrame([(1, "in/a", body), (2, "in/b", "n;t;at\n"), (3, "out/c", body)],
                                   "file_id bigint, path string, body string")
    options = LoadOptions("t", "in/", ";", (("n", "bigint"), ("t", "string"), ("at", "timestamp_ntz")))
    found = parsed_files(landed, options)
    assert [(r["record_no"], r["n"], r["t"], r["reason"]) for r in found.orderBy("record_no").collect()] == [
        (1, 1, "a;\nb", None), (2, None, "b", "not a bigint: n"), (3, 3, "c", "number of fields"), (4, None, 'd "q"', None)]
    assert sorted(map(tuple, load_counts(landed, found, options).collect())) == [(1, "t", 2, 2, 2), (2, "t", 0, 0, 0)]


# ------------------------------------------------------------- surveys, fields and contacts

def test_survey_results(spark, sf01):
    answered, chosen = defaultdict(set), defaultdict(set)
    for r in ingest.survey_answers(spark, sf01).collect():
        if r.option_id is not None or r.answer_text is not None:
            answered[r.survey_id, r.question_id].add(r.response_id)
            chosen[r.survey_id, r.question_id, r.option_id].add(r.response_id)
    options = defaultdict(list)
    for r in ingest.survey_options(spark, sf01).collect():
        options[r.survey_id, r.question_id].append((r.id, r.value))
    want = []
    for q in ingest.survey_questions(spark, sf01).collect():
        n = len(answered[q.survey_id, q.id])
        for option, value in options[q.survey_id, q.id] or [(None, None)]:
            m = None if option is None else len(chosen[q.survey_id, q.id, option])
            want.append((q.survey_id, q.id, option, q.question_title, value, n, m, m / n if n and m is not None else None))
    assert sorted(map(repr, map(tuple, reports.survey_results(spark, sf01).collect()))) == sorted(map(repr, want)) and want


def test_paths_of_a_document():
    body = '{"data":[{"id":1,"x":null,"x":"t"},{"12":{"é.b":[[],{}]}}],"ok":true}'
    assert dict(value_counts(body)) == {
        ("data", "array"): 1, ("ok", "boolean"): 1, ("data[]", "object"): 2, ("data[].id", "number"): 1,
        ("data[].x", "null"): 1, ("data[].x", "string"): 1, ("data[].*", "object"): 1, ("data[].*.é.b", "array"): 1,
        ("data[].*.é.b[]", "array"): 1, ("data[].*.é.b[]", "object"): 1}
    assert dict(value_counts("[1.5]")) == {("[]", "number"): 1}
    assert not any(map(value_counts, (None, "", "7", "{", "[NaN]", "<a/>", "[1] x")))


def test_field_inventory(spark, sf01):
    want = defaultdict(lambda: [0, 0, [], []])
    for p in landed(sf01):
        for (path, kind), n in value_counts(p["body"]).items():
            row = want[p["source"], p["resource"], path, kind]
            row[0], row[1] = row[0] + 1, row[1] + n
            row[2].append(p["landed_at"])
    got = {tuple(r)[:4]: tuple(r)[4:] for r in reports.landed_field_inventory(spark, sf01).collect()}
    assert got == {k: (pages, n, min(at), max(at)) for k, (pages, n, at, _) in want.items()}


def test_webinar_contacts(spark, sf01):
    people = defaultdict(lambda: [set(), 0, []])
    epoch = dt.datetime(1970, 1, 1)
    attendances = [("w", r.sessionkey, r.email, r.attendancetime, r.joined) for r in ingest.attendee_flatten(spark, sf01).selectExpr(
        "*", "unix_millis(jointime) AS joined").collect()]
    for r in ingest.numbered_page_records(spark, sf01).where("resource = 'participants'").collect():
        p = json.loads(r.record)
        at = p.get("join_time") and dt.datetime.strptime(p["join_time"], "%Y-%m-%dT%H:%M:%SZ")
        attendances.append(("m", r.parent_key, p.get("user_email"), p.get("duration"),
                            at and (at - epoch) // dt.timedelta(milliseconds=1)))
    for platform, session, email, seconds, joined in attendances:
        if email and "@" in email:
            person = people[email.strip(" ").lower()]
            person[0].add((platform, session))
            person[1] += seconds or 0
            person[2] += [joined] if joined else []
    got = {r["email"]: [list(p.values()) for p in json.loads(r["properties"])]
           for r in publish.webinar_contact_publish(spark, sf01).collect()}
    assert got == {k: [["webinar_sessions", len(s)], ["webinar_seconds", n], ["last_webinar", max(at, default=None)]]
                   for k, (s, n, at) in people.items()} and got
