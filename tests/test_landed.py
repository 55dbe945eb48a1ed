"""Landed-page jobs compared with straightforward Python versions of the same rules,
run over the raw pages of the sf0.01 tables."""

import collections
import datetime as dt
import json
import re
import xml.etree.ElementTree as ET

import duckdb
import pytest

from quayside.plans import ingest

COLS = ["page_id", "source", "resource", "parent_key", "page_no", "landed_at", "http_status", "body"]


@pytest.fixture(scope="module")
def pages(sf01):
    rows = duckdb.sql(f"SELECT * FROM '{sf01}/landed_pages.parquet'").fetchall()
    return [dict(zip(COLS, r)) for r in rows]


def _json_ok(b):
    try:
        json.loads(b)
        return True
    except (TypeError, ValueError):
        return False


def _xml_ok(b):
    try:
        ET.fromstring(b)
        return True
    except (TypeError, ET.ParseError):
        return False


def _latest(pages, source, resource, ok=_json_ok):
    best = {}
    for p in pages:
        if p["source"] == source and p["resource"] == resource and p["body"] is not None and ok(p["body"]):
            k = (p["parent_key"], p["page_no"])
            if k not in best or (p["landed_at"], p["page_id"]) > (best[k]["landed_at"], best[k]["page_id"]):
                best[k] = p
    return best


def _same(got, want):
    g = collections.Counter(map(repr, got))
    w = collections.Counter(map(repr, want))
    assert g == w, (list((w - g).items())[:3], list((g - w).items())[:3])


def test_survey_answers(spark, sf01, pages):
    want = []
    for (pk, pn), p in _latest(pages, "surveys", "survey_responses").items():
        j = json.loads(p["body"])
        if pn > j.get("total_pages", 0):
            continue
        for r in j["data"]:
            for item in r["survey_data"].values():
                if item.get("type") == "GDATASPREADSHEET":
                    continue
                sub = r.get("date_submitted")
                for o in list((item.get("options") or {}).values()) or [None]:
                    oid = o["id"] if o else None
                    want.append((f"{r['id']}{pk}{item['id']}{0 if oid is None else oid}", r["id"], int(pk), item["id"],
                                 oid, item.get("answer"), sub[:19] if sub else None))
    _same([tuple(r) for r in ingest.survey_answers(spark, sf01).collect()], want)


def test_numbered_page_records(spark, sf01, pages):
    want = []
    for res in ["registrants", "participants"]:
        by_parent = collections.defaultdict(list)
        for (pk, pn), p in _latest(pages, "meetings", res).items():
            by_parent[pk].append((pn, p))
        for pk, lst in by_parent.items():
            for pn, p in sorted(lst, key=lambda x: x[0]):
                j = json.loads(p["body"])
                if res == "participants" and j.get("code") in (403, 3001):
                    break
                if "page_count" not in j or pn > j["page_count"]:
                    continue
                want += [(res, pk, pn, i, json.dumps(e, sort_keys=True)) for i, e in enumerate(j.get(res) or [])]
    got = [(r.resource, r.parent_key, r.page_no, r.pos, json.dumps(json.loads(r.record), sort_keys=True))
           for r in ingest.numbered_page_records(spark, sf01).collect()]
    _same(got, want)


def test_contact_list_sync(spark, sf01, pages):
    want = []
    by_list = collections.defaultdict(list)
    for (pk, pn), p in _latest(pages, "contacts", "list_contacts").items():
        by_list[pk].append((pn, p))
    for pk, lst in by_list.items():
        for pn, p in sorted(lst, key=lambda x: x[0]):
            j = json.loads(p["body"])
            cs = j.get("contacts") or []
            for c in cs:
                pr = c.get("properties", {})
                lm = pr.get("lastmodifieddate", {}).get("value")
                when = dt.datetime.fromtimestamp(int(lm) / 1000, dt.timezone.utc).replace(tzinfo=None) if lm else None
                want.append((pk, c["vid"], pr.get("email", {}).get("value"), pr.get("firstname", {}).get("value"),
                             pr.get("lifecyclestage", {}).get("value"), when))
            if j.get("vid-offset") == 0 or not cs:
                break
    got = [(r.list_id, r.vid, r.email, r.firstname, r.lifecyclestage,
            r.lastmodified.replace(tzinfo=None) if r.lastmodified else None)
           for r in ingest.contact_list_sync(spark, sf01).collect()]
    _same(got, want)


def test_jsonapi_relationship_columns(spark, sf01, pages):
    latest = {k[1]: v for k, v in _latest(pages, "engagement", "prospects").items()}
    want = []
    for pn in sorted(latest):
        j = json.loads(latest[pn]["body"])
        if not j["data"]:
            break
        for r in j["data"]:
            rel = {}
            for v in (r.get("relationships") or {}).values():
                data = v.get("data") if isinstance(v, dict) else None
                if isinstance(data, list):
                    data = data[0] if data else None
                if isinstance(data, dict) and data.get("type"):
                    rel[data["type"]] = data.get("id")
            want.append((r["id"], rel.get("account"), rel.get("user"), rel.get("stage"), rel.get("sequenceState")))
    got = [(r.id, r.account, r.user, r.stage, r.sequenceState) for r in ingest.jsonapi_flatten(spark, sf01).collect()]
    _same(got, want)


def test_soap_records(spark, sf01, pages):
    best = {k[1]: v for k, v in _latest(pages, "billing", "payments", _xml_ok).items()}
    want = []
    fields = ["Id", "AccountId", "Amount", "Status", "EffectiveDate", "UpdatedDate", "ReferenceId"]
    for pn in sorted(best):
        root = ET.fromstring(best[pn]["body"])
        res = [e for e in root.iter() if e.tag.split("}")[-1] == "result"][0]
        done = [e for e in res if e.tag.split("}")[-1] == "done"][0].text
        for i, r in enumerate(e for e in res if e.tag.split("}")[-1] == "records"):
            f = {c.tag.split("}")[-1]: (c.text or "") for c in r}
            want.append((pn, i, *[f.get(k) for k in fields]))
        if (done or "").strip() == "true":
            break
    _same([tuple(r) for r in ingest.xml_page_records(spark, sf01).collect()], want)


def test_attendees(spark, sf01, pages):
    def ts(s):
        return dt.datetime.strptime(s, "%Y-%m-%dT%H:%M:%SZ") if s else None

    want = []
    for p in _latest(pages, "webinars", "attendees").values():
        j = json.loads(p["body"])
        if not isinstance(j, list):
            continue
        for e in j:
            if e.get("registrantKey") is None or e.get("sessionKey") is None:
                continue
            a = (e.get("attendance") or [None])[0]
            want.append((e["registrantKey"], e["sessionKey"], e.get("firstName"), e.get("lastName"), e.get("email"),
                         e.get("attendanceTimeInSeconds"), ts(a["joinTime"]) if a else None,
                         ts(a["leaveTime"]) if a else None))
    got = [(r.registrantkey, r.sessionkey, r.firstname, r.lastname, r.email, r.attendancetime,
            r.jointime.replace(tzinfo=None) if r.jointime else None,
            r.leavetime.replace(tzinfo=None) if r.leavetime else None)
           for r in ingest.attendee_flatten(spark, sf01).collect()]
    _same(got, want)


def test_rejects(spark, sf01, pages):
    want = []
    for p in pages:
        b = p["body"]
        if b is None:
            reason = "null_body"
        elif not (_xml_ok(b) if p["source"] == "billing" else _json_ok(b)):
            reason = "unparseable"
        elif p["http_status"] >= 400:
            reason = "error_status"
        elif p["source"] == "webinars" and p["resource"] == "attendees" and not isinstance(json.loads(b), list):
            reason = "error_object"
        elif (p["source"] == "meetings" and p["resource"] in ("users", "webinars", "registrants", "participants")
              and "page_count" not in json.loads(b)):
            reason = "missing_page_count"
        else:
            continue
        want.append((p["page_id"], reason))
    _same([(r.page_id, r.reason) for r in ingest.landed_page_rejects(spark, sf01).collect()], want)


def test_cursor_page_records(spark, sf01, pages):
    want = []
    for resource in ("prospects", "accounts"):
        latest, at, seen = {k[1]: json.loads(v["body"]) for k, v in _latest(pages, "engagement", resource).items()}, 1, set()
        while at in latest and at not in seen and latest[at]["data"]:
            seen.add(at)
            want += [(resource, at, r["id"], r["type"]) for r in latest[at]["data"]]
            link = re.search(r"page(?:\[|%5B)offset(?:\]|%5D)=(\d+)", latest[at]["links"].get("next") or "")
            at = int(link[1]) // 100 + 1 if link else None
    _same([tuple(r) for r in ingest.cursor_page_records(spark, sf01).collect()], want)
    assert want
