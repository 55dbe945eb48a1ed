"""Landed-page rules on small hand-built page tables."""

import datetime as dt

from pyspark.sql import functions as F

from quayside.operators.chains import reachable
from quayside.sources.pages import keep_through_first, latest_pages, page_rejects

SCHEMA = ("page_id long, source string, resource string, parent_key string, page_no int, landed_at timestamp_ntz, "
          "http_status int, body string")


def _pages(spark, rows):
    t0 = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(i, s, r, p, n, t0 + dt.timedelta(hours=h), st, b) for i, (s, r, p, n, h, st, b) in enumerate(rows)], SCHEMA)


def test_latest_parseable_body_wins(spark):
    pages = _pages(spark, [
        ("x", "r", None, 1, 0, 200, '{"v":1}'),
        ("x", "r", None, 1, 2, 200, '{"v":2}'),
        ("x", "r", None, 1, 3, 200, '{"v":'),      # truncated re-landing
        ("x", "r", None, 1, 4, 200, None),         # null re-landing
        ("x", "r", "k", 1, 1, 200, '{"v":3}'),
    ])
    got = {(r.parent_key, r.body) for r in latest_pages(pages).collect()}
    assert got == {(None, '{"v":2}'), ("k", '{"v":3}')}


def test_keep_through_first_terminal(spark):
    pages = _pages(spark, [("x", "r", "a", n, n, 200, b) for n, b in
                           [(1, "full"), (2, "empty"), (3, "full"), (4, "empty")]] +
                   [("x", "r", "b", 1, 1, 200, "full")])
    kept = keep_through_first(pages, ["resource", "parent_key"], F.col("body") == "empty")
    assert sorted((r.parent_key, r.page_no) for r in kept.collect()) == [("a", 1), ("a", 2), ("b", 1)]


def test_reachable_follows_links_and_stops(spark):
    links = spark.createDataFrame(
        [("a", 1, 2), ("a", 2, 3), ("a", 3, 3), ("a", 4, None),   # 3 does not move: stop; 4 unreached
         ("b", 1, 2), ("b", 2, 9),                                # 9 was never landed
         ("c", 1, 2), ("c", 2, 1),                                # a cycle ends when nothing new is reached
         ("d", 2, 3)],                                            # no first page
        "g string, n int, nxt int")
    got = sorted(tuple(r) for r in reachable(links, ["g"], "n", "nxt", 1).collect())
    assert got == [("a", 1), ("a", 2), ("a", 3), ("b", 1), ("b", 2), ("c", 1), ("c", 2)]


def test_long_chain_needs_few_rounds(spark):
    n = 300
    links = spark.createDataFrame([("z", i, i + 1 if i < n else None) for i in range(1, n + 1)], "g string, n int, nxt int")
    assert reachable(links, ["g"], "n", "nxt", 1).count() == n


def test_reject_reasons_in_order(spark):
    pages = _pages(spark, [
        ("meetings", "users", None, 1, 0, 200, None),
        ("meetings", "users", None, 1, 0, 500, '{"page_count":1'),
        ("webinars", "attendees", "k/s", 1, 0, 400, '{"error":"x"}'),
        ("webinars", "attendees", "k/s", 2, 0, 200, '{"error":"x"}'),
        ("meetings", "participants", "w", 1, 0, 200, '{"participants":[]}'),
        ("billing", "payments", None, 1, 0, 200, "<a><b>1</b></a>"),
        ("billing", "payments", None, 2, 0, 200, "<a><b>1</b>"),
        ("meetings", "users", None, 1, 0, 200, '{"page_count":1,"users":[]}'),
    ])
    got = [r.reason for r in page_rejects(pages).orderBy("page_id").collect()]
    assert got == ["null_body", "unparseable", "error_status", "error_object", "missing_page_count", "unparseable"]


def test_reachable_equals_a_plain_walk(spark, monkeypatch):
    """Random links with runs, gaps, loops and entries in the middle of runs, over small blocks."""
    from random import Random

    from quayside.operators import chains
    monkeypatch.setattr(chains, "BLOCK", 8)
    draw, links, want = Random(3), [], set()
    for group in map(str, range(25)):
        there = {n: n + 1 if draw.random() < 0.85 else draw.choice([None, n, draw.randint(1, 60)])
                 for n in range(1, 60) if n == 1 or draw.random() < 0.97}
        links += [(group, n, to) for n, to in there.items()]
        at = 1
        while at in there and (group, at) not in want:
            want.add((group, at))
            at = there[at]
    rows = spark.createDataFrame(links, "g string, page int, next int")
    assert sorted(map(tuple, reachable(rows, ["g"], "page", "next", 1).collect())) == sorted(want)
