"""Operators over many texts or vectors, against brute force.

All texts and vectors here are made up for the tests.
"""

import os
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quayside.llm import near_duplicates, nearest, packing, repeated_passages, token_files
from quayside.llm.textblocks import blocks
from quayside.session import scratch_dir

SCHEMA = "doc_id bigint, text string, first string, key int"


def frame(spark, rows):
    return spark.createDataFrame([(d, x, "clash", 1) for d, x in rows], SCHEMA)


def families(seed=1):
    """Texts of random words, and copies of some with more and more words changed."""
    draw = np.random.default_rng(seed)
    word = lambda: f"w{draw.integers(3000)}"
    texts = []
    for family in range(12):
        base = [word() for _ in range(draw.integers(60, 300))]
        texts.append(" ".join(base))
        for share in draw.choice([0, 0.01, 0.02, 0.04, 0.1], 6):
            copy = [word() if draw.random() < share else w for w in base]
            texts.append(" ".join(copy))
    return texts


def shingles(text):
    words = (text or "").split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(spark):
    texts = families() + ["one two", "one  two", "", "", None, "alone"]
    sets = [shingles(x) for x in texts]
    own = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((own[a], own[b]))
                own = [low if x == high else x for x in own]
    got = dict(near_duplicates.duplicate_classes(frame(spark, enumerate(texts))).collect())
    assert [got[k] for k in range(len(texts))] == own


def test_a_large_group_is_joined_without_all_its_pairs(spark, monkeypatch):
    """Copies with one to four of 200 words changed: many are alike to some others only."""
    draw, size = np.random.default_rng(12), 400
    base = [f"w{k}" for k in range(200)]
    texts = []
    for k in range(size):
        copy = list(base)
        for at in draw.integers(200, size=draw.integers(1, 5)):
            copy[at] = f"new{k}x{at}"
        texts.append(" ".join(copy))
    links, compared = near_duplicates._links, []

    def watched(docs, pairs, similarity):
        compared.append(pairs.count())
        return links(docs, pairs, similarity)

    monkeypatch.setattr(near_duplicates, "_links", watched)
    got = dict(near_duplicates.duplicate_classes(frame(spark, enumerate(texts))).collect())
    sets, own = [shingles(x) for x in texts], list(range(size))
    for a in range(size):
        for b in range(a):
            if own[a] != own[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((own[a], own[b]))
                own = [low if x == high else x for x in own]
    assert [got[k] for k in range(size)] == own
    assert sum(compared) < size * size / 8


def test_texts_of_one_template_that_are_not_alike_enough_are_not_all_compared(spark, monkeypatch):
    """Each has 5 of 200 words changed, so that two are alike by about 0.6; one pair is alike."""
    draw, size = np.random.default_rng(5), 300
    texts = []
    for k in range(size):
        copy = [f"w{k}" for k in range(200)]
        for at in draw.choice(np.arange(5, 195, 6), 5, replace=False):
            copy[at] = f"new{k}x{at}"
        texts.append(" ".join(copy))
    texts.append(texts[7] + " end")
    links, compared = near_duplicates._links, []

    def watched(docs, pairs, similarity):
        compared.append(pairs.count())
        return links(docs, pairs, similarity)

    monkeypatch.setattr(near_duplicates, "_links", watched)
    got = dict(near_duplicates.duplicate_classes(frame(spark, enumerate(texts))).collect())
    assert got == {k: k for k in range(size)} | {size: 7}
    assert sum(compared[1:]) < size  # what follows the comparisons with one text of each bucket


@pytest.mark.parametrize("times", [1, 50])
def test_sketches_agree_as_often_as_sets_are_alike(times):
    draw = np.random.default_rng(4)
    once, often = [], []
    for _ in range(40):
        lines = [" ".join(f"w{k}" for k in draw.integers(100_000, size=40)) + "\n" for _ in range(24)]
        once.append("".join(lines[:22]))
        often.append("".join(line * (times if k < 7 else 1) for k, line in enumerate(lines[2:])))
    once, often = pa.array(once), pa.array(often)
    alike = near_duplicates.jaccard(once, often)
    left, right = (np.concatenate([near_duplicates.sketches(b) for *_, b in blocks(x)]) for x in (once, often))
    assert 0.7 < alike.mean() < 0.85
    assert abs((left == right).mean() - alike.mean()) < 0.03


def test_one_row_of_each_class_stays(spark):
    text = " ".join(f"w{k}" for k in range(80))
    rows = [(5, text), (3, text), (3, text), (None, text), (8, "other words here"), (9, ""), (10, None)]
    kept = near_duplicates.without_duplicates(frame(spark, rows))
    assert kept.columns == ["doc_id", "text", "first", "key"]
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 8, 9, 10]
    assert near_duplicates.without_duplicates(frame(spark, [])).count() == 0


@pytest.mark.parametrize("together", [50_000, 3])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, together):
    split, largest = repeated_passages._few_and_many, []

    def watched(*tables):
        few, many = split(*tables)
        largest.append(few.groupBy("anchor").count().agg({"count": "max"}).first()[0] or 0)
        return few, many

    monkeypatch.setattr(repeated_passages, "_TOGETHER", together)
    monkeypatch.setattr(repeated_passages, "_few_and_many", watched)
    draw = np.random.default_rng(2)
    words = ["ab", "the", "of", "ñé", "word", "x\n", "q"]
    passages = [" ".join(draw.choice(words, 40)) for _ in range(5)]
    rows = []
    for k in range(90):
        parts = [passages[draw.integers(5)][draw.integers(20):draw.integers(30, 95)] if draw.random() < 0.5 else
                 " ".join(f"{w}{draw.integers(999)}" for w in draw.choice(words, 8)) for _ in range(draw.integers(6))]
        rows.append((None if k == 7 else 11 if k == 20 else k, " ".join([*parts, "a" * draw.integers(70)])))
    rows += [rows[3], rows[5], (300, rows[9][1]), (-5, passages[0]), (301, None), (302, "")]
    size, first = repeated_passages.LENGTH, {}
    for doc, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        raw = (text or "").encode()
        for k in range(len(raw) - size + 1):
            first.setdefault(raw[k:k + size], doc)
    want = []
    for doc, text in rows:
        raw = (text or "").encode()
        gone = {k + j for k in range(len(raw) - size + 1) if doc is not None and first[raw[k:k + size]] < doc
                for j in range(size)}
        kept = sha256(bytes(b for k, b in enumerate(raw) if k not in gone)).hexdigest()
        want.append((doc, len(raw), len(gone), sum(k - 1 not in gone for k in gone), kept))
    got = repeated_passages.repeated_passage_digests(frame(spark, rows)).collect()
    assert Counter(map(tuple, got)) == Counter(want)
    assert max(largest) <= together
    assert repeated_passages.without_repeats(frame(spark, rows)).columns == ["doc_id", "text", "first", "key"]


def test_repeats_keep_each_byte_once_and_leave_no_large_tables(spark, monkeypatch):
    keep, sizes = repeated_passages._stretches, []

    def watched(*tables):
        found = keep(*tables)
        sizes.append(found.selectExpr("sum(length(stretch))").first()[0])
        return found

    monkeypatch.setattr(repeated_passages, "_stretches", watched)
    shared = " ".join(f"word{k}" for k in range(300))
    texts = [f"{k} {shared} {k}" for k in range(4)]
    folder = scratch_dir(spark, "any").removeprefix("file:").rpartition("/")[0]
    before = set(os.listdir(folder)) if os.path.exists(folder) else set()
    got = repeated_passages.repeated_passage_digests(frame(spark, enumerate(texts)))
    left = {name.rpartition("-")[0] for name in set(os.listdir(folder)) - before}
    assert left <= {"texts", "spans", "frequent"}
    assert len(shared) < sizes[0] <= sum(map(len, texts))
    assert sorted(r["n_removed"] > 0 for r in got.collect()) == [False, True, True, True]


@pytest.mark.parametrize("count", [0, 1, 30, 5000])
def test_packing_places_every_length_once(count):
    lengths = np.random.default_rng(count).integers(1, 65, count)
    counts = dict(Counter(lengths.tolist()))
    plan = packing.pack_lengths(counts, 64)
    assert all(sum(k * n for k, n in found.items()) <= 64 for found, _ in plan)
    packed = Counter()
    for found, times in plan:
        packed.update({k: n * times for k, n in found.items()})
    assert packed == counts
    assert sum(times for _, times in plan) <= 1.02 * lengths.sum() / 64 + 2


def test_packed_documents_are_gapless_and_whole(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["", None, "hi", "word " * 700, *(f"text {k} " * (k % 40) for k in range(150))]
    docs = frame(spark, enumerate(texts))
    whole = Tokenizer.from_file(path)
    sequences, pieces = defaultdict(list), defaultdict(dict)
    for r in packing.pack_documents(docs, path, capacity=256).collect():
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]][r["piece"]] = r
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    for doc, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        for k, r in pieces[doc].items():
            part = ids[r["start"]:r["start"] + r["length"]]
            assert crc32(part.tobytes()) == r["ids_crc32"] and (k == 0 or len(part) == 256)
        assert sum(r["length"] for r in pieces[doc].values()) == len(ids)
    assert packing.pack_documents(frame(spark, []), path).count() == 0


def test_token_files_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [f"Some Text number {k}, again " * (k % 9) for k in range(120)] + [None]
    rows = [(k * 7 % 121, x) for k, x in enumerate(texts)]
    whole, start = Tokenizer.from_file(path), 0
    folder = scratch_dir(spark, "files")
    index = token_files.write_token_files(frame(spark, rows), path, folder, length=16)
    got = {r["doc_id"]: r for r in token_files.read_tokens(index).collect()}
    for doc, text in sorted(rows):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        row = got[doc]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), crc32(ids.tobytes()))
        start += len(ids)
    batch = token_files.SequenceFile(got[0]["file"]).batches[-1]
    assert pa.types.is_fixed_size_list(batch.column(0).type) and batch.schema.names == ["ids", "mask"]


def test_nearest_equals_all_scores(spark):
    draw = np.random.default_rng(6)
    vectors = [(k, draw.normal(size=40).tolist()) for k in range(300)]
    vectors += [(300, vectors[1][1]), (301, vectors[1][1]), (302, None), (303, [float("nan")] * 40), (304, [None] * 40),
                (305, []), (306, [0.5])]
    table = spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>")
    whole = nearest.whole_numbers(table, "embedding", 1024)
    got = defaultdict(list)
    for r in sorted(nearest.nearest(whole, whole.where("id % 50 = 0"), k=7).collect()):
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    x = {r["id"]: np.pad(np.array(r["x"], np.int64), (0, 40 - len(r["x"]))) for r in whole.collect()}
    assert set(got) == {k for k in x if k % 50 == 0}
    for query, found in got.items():
        scores = sorted((-int(x[query] @ v), k) for k, v in x.items() if k != query)[:7]
        assert found == [(k, -s) for s, k in scores]


def test_repeated_query_rows_neither_repeat_nor_crowd_out_results():
    """More equal rows of a query than results wanted, over all blocks of dimensions."""
    draw = np.random.default_rng(8)
    x = np.floor(draw.normal(size=(48, 400)) * 100)
    ids = np.arange(400)
    ids[:30], x[:, :30] = 0, x[:, :1] * 3
    query, vec, score = nearest.best_of_block(np.array([0]), x[:, :1], ids, x, 5)
    scores = x[:, 0] @ x
    assert vec.tolist() == sorted(ids[30:].tolist(), key=lambda k: (-scores[k], k))[:5] and len(query) == len(score) == 5


def test_candidates_far_from_all_queries_are_dropped_early(monkeypatch):
    """Only a twentieth of the candidates has any mass in the first dimensions, where the queries lie."""
    draw, seen = np.random.default_rng(9), []
    x = np.floor(draw.normal(size=(64, 2000)) * 10)
    x[:16, 100:] = 0
    x[:16, :100] *= 100
    queries = np.where(np.arange(64)[:, None] < 16, x[:, :8], 0)
    top = nearest._top
    monkeypatch.setattr(nearest, "_top", lambda q, ids, scores, k: seen.append(scores.shape[1]) or top(q, ids, scores, k))
    query, vec, score = nearest.best_of_block(np.arange(8), queries, np.arange(2000), x, 3)
    assert seen[0] <= 100
    whole = queries.T @ x
    for q in range(8):
        want = sorted((k for k in range(2000) if k != q), key=lambda k: (-whole[q, k], k))[:3]
        assert vec[query == q].tolist() == want
