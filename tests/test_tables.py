"""Keyed tables: what a change rewrites, what stays, and runs that follow each other."""

import pytest

from quayside.operators.tables import KeyedTable, latest_per_key


def rows(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def frame(spark, found):
    return spark.createDataFrame(found, "id bigint, v string")


def test_upsert_rewrites_only_touched_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "id", buckets=8)
    table.create(frame(spark, [(k, "old") for k in range(100)] + [(None, "no key"), (7, "twice")]))
    before = table.current()
    assert table.upsert(frame(spark, [(7, "new"), (7, "new"), (None, "more"), (500, "added")]))
    after = table.current()
    untouched = [b for b in before.folders if before.folders[b] == after.folders[b]]
    assert len(untouched) >= len(before.folders) - 3  # two keys, and rows without a key
    assert before.folders["none"][0] in after.folders["none"]
    want = [(k, "old") for k in range(100) if k != 7] + [(7, "new")] * 2 + [(None, "no key"), (None, "more"), (500, "added")]
    assert rows(table.read()) == sorted(map(repr, want))
    assert not table.upsert(frame(spark, [])) and table.current() == after
    near = table.read(near=frame(spark, [(500, "")]))
    assert 0 < near.count() < 50 and near.where("id = 500").count() == 1


def test_replace_append_and_merge(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["id"], buckets=4)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(frame(spark, [(1, "a")]))
    table.create(frame(spark, [(9, "ignored")]))
    assert rows(table.append(frame(spark, [(1, "b"), (2, "c")]))) == rows(frame(spark, [(1, "b"), (2, "c")]))
    assert rows(table.read()) == rows(frame(spark, [(1, "a"), (1, "b"), (2, "c")]))
    assert not table.replace(frame(spark, [])) and table.read().count() == 3
    greatest = lambda found: latest_per_key(found, ["id"], ["v"])
    assert table.merge(frame(spark, [(1, "d"), (2, "b")]), greatest, batch=0)
    assert not table.merge(frame(spark, [(1, "z")]), greatest, batch=0)
    assert rows(table.read()) == rows(frame(spark, [(1, "d"), (2, "c")]))
    assert table.replace(frame(spark, [(5, "e")])) and rows(table.read()) == rows(frame(spark, [(5, "e")]))
    with pytest.raises(ValueError):
        KeyedTable(spark, str(tmp_path / "t"), "v").read()


def test_two_writers_cannot_make_the_same_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "id")
    table.create(frame(spark, [(1, "a")]))
    stale = table.current()
    table.append(frame(spark, [(2, "b")]))
    with pytest.raises(Exception, match="(?i)exist"):
        table._commit(stale, stale.folders)
    assert table.read().count() == 2
