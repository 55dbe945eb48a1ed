"""Prefix trie, resampling and language model against plain Python versions.

All texts and conversations here are made up for the tests.
"""

import math
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from quayside.llm import language_model, log_bilinear, prefix_trie, queries, resampling

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
ODD = ["", None, " \n", "End", "é É ü日本", "a" * 400 + " b", "Word WORD word " * 900, "x-y_z 12", "\x00a\x7fb", "it's a test. " * 3]


def texts(count, seed=3):
    draw = np.random.default_rng(seed)
    words = ["one", "Two", "three", "né", "four-five", "99", "x" * 130, "six."]
    return ODD + [" ".join(draw.choice(words, draw.integers(0, 40))) for _ in range(count)]


def frame(spark, found):
    """Documents with extra columns whose names the operators use too."""
    return spark.createDataFrame([(k, x, "clash", 1) for k, x in enumerate(found)],
                                 "doc_id bigint, text string, weight string, word int").repartition(3)


# ------------------------------------------------------------- conversations

def plain_trie(conversations):
    """One row for each distinct opening of ``{id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    below, leaves, saved = defaultdict(list), {}, {}
    for node in members:
        if node:
            below[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in below[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[x] for x in below[node])
    return sorted(repr((min(m), len(k), min(members[k[:-1]]) if k else None, len(m), len(below[k]), leaves[k], saved[k],
                        sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(k)).encode()).hexdigest()))
                  for k, m in members.items())


def rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


@pytest.mark.parametrize("coalesced", ["true", "false"])
def test_prefix_trie_equals_plain_one(spark, coalesced):
    """Openings of few kinds, so that branches reach over the borders of partitions."""
    draw = np.random.default_rng(11)
    said = [("user", "hi"), ("user", ""), ("assistant", "né"), ("", "hi"), ("user", "hi there")]
    talks = {c: [said[k] for k in draw.integers(0, 2 + c % 4, draw.integers(0, 7))] for c in range(300)}
    talks |= {c: [said[0], said[2]] for c in range(5000, 15000, 7)} | {400: [said[0]] * 600, 401: [said[0]] * 599}
    turns = [(c, k, r or None, x or None, 1) for c, talk in talks.items() for k, (r, x) in enumerate(talk)]
    schema = "conv_id bigint, turn bigint, role string, text string, depth int"
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesced)
    try:
        lists = prefix_trie.turn_lists(spark.createDataFrame(turns, schema))
        assert rows(prefix_trie.prefix_trie(lists)) == plain_trie({c: t for c, t in talks.items() if t})
        # Without turns of its own a conversation may still be a member of the root.
        emptied = lists.selectExpr("conv_id", "slice(digests, 3, 900) AS digests", "slice(sizes, 3, 900) AS sizes")
        assert rows(prefix_trie.prefix_trie(emptied)) == plain_trie({c: t[2:] for c, t in talks.items() if t})
        assert prefix_trie.prefix_trie(lists.limit(0)).count() == 0
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_turns_are_ordered_and_branched(spark):
    turns = [(5, 1, "b", "second"), (5, None, "a", "first"), (5, 1, "a", "tie"), (6, 0, "c", "own"), (6, 1, "c", "more")]
    lists = prefix_trie.turn_lists(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"))
    found = {r["conv_id"]: r["sizes"] for r in lists.collect()}
    assert found == {5: [5, 3, 6], 6: [3, 4]}
    taken = zlib.crc32(b"6") % 9
    assert {r["conv_id"]: r["sizes"] for r in queries.branched(lists).collect()} == {
        5: [5, 3, 6], 6: [5, 3, 6][:taken] + [3, 4][taken:]}


# ------------------------------------------------------------- resampling

def test_checksums_of_slices():
    data = np.frombuffer(b"The quick brown fox " * 30, np.uint8)
    start = np.array([0, 4, 4, 0, 7, 599])
    end = np.array([3, 9, 9, 0, 407, 600])
    assert resampling.crc32_of_slices(data, start, end).tolist() == [
        zlib.crc32(data[a:b].tobytes()) for a, b in zip(start, end)]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_plain_version(spark, longest):
    def found(text):
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        return len(words), [zlib.crc32(" ".join(words[k:k + n]).encode()) % 500
                            for n in range(1, longest + 1) for k in range(len(words) - n + 1)]

    docs, target = texts(150), ["three né one", None, "99 99"]
    features = [found(x) for x in docs]
    have, want = (Counter(b for _, f in some for b in f) for some in (features, [found(x) for x in target]))
    s, t = have.total(), want.total()
    gains = [math.floor(1000 * math.log((want[b] + 1) * (s + 500) / ((have[b] + 1) * (t + 500)))) for b in range(500)]
    plain = {}
    for k, (n, f) in enumerate(features):
        weight = sum(gains[b] for b in f) // len(f) if f else 0
        share = (int(sha256(f"7:{k}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        plain[k] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None, n]
    fit = sorted((k for k in plain if plain[k][4] >= 20), key=lambda k: (-plain[k][2], k))
    for rank, k in enumerate(fit[:len(fit) * 30 // 100], 1):
        plain[k][3] = rank
    goal = spark.createDataFrame([(x,) for x in target], "text string")
    got = resampling.resampled(frame(spark, docs), goal, longest, 500, 30, 20, 7)
    assert {r[0]: list(r)[1:] for r in got.collect()} == plain
    assert resampling.resampled(frame(spark, docs).limit(0), goal).count() == 0


# ------------------------------------------------------------- language model

def test_text_scores_count_as_plain_version(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 40)  # rarer words go through the join
    docs = texts(200)
    tokens = [re.findall("[^\x20\x09-\x0D]+", (x or "").translate(LOWER)) + [" "] for x in docs]
    counts = Counter(w for k, some in enumerate(tokens) if k % 3 for w in some)
    n, distinct = counts.total(), len(counts)
    df = frame(spark, docs)
    for r in language_model.text_scores(df, df.where("doc_id % 3 != 0")).collect():
        some = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(some), sum(counts[w] > 0 for w in some), n)
        plain = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (distinct + 1))) for w in some)
        assert r["base_score"] == pytest.approx(plain) and r["score"] < 0
    nothing = language_model.text_scores(df, df.limit(0)).collect()
    assert len(nothing) == len(docs) and all(r["n_known"] == r["train_tokens"] == 0 for r in nothing)


def test_probabilities_of_all_words_add_up_to_one(spark):
    """Every known word and one unseen word, after the same beginning of a text."""
    docs = frame(spark, texts(100))
    counts = language_model.word_counts(docs)
    known = language_model.vocabulary(counts)
    shares = np.exp(log_bilinear.log_shares(
        log_bilinear.new_parameters(known.shares), np.arange(len(known.shares)), np.zeros((3, len(known.shares)), int)))
    assert shares.sum() == pytest.approx(1)
    tail = {r["ending"]: r["mass"] for r in counts.where("word != 0").selectExpr("ending", "n + 0.5D AS mass").groupBy(
        "ending").sum("mass").withColumnRenamed("sum(mass)", "mass").collect()}
    for k in range(known.own - 1):  # words with a class of their own left the classes of endings
        word = known.words[known.classes == k + 1][0]
        row = counts.where(f"word = {word}").first()
        tail[row["ending"]] -= row["n"] + 0.5
    assert known.mass == pytest.approx(np.array([tail.get(k, 0) for k in range(256)]) + 0.5)


def test_model_learns_what_follows(spark):
    """Held-out texts of alternating words are far more probable than by word counts."""
    sides = [["red", "blue"], ["left", "right"], ["up", "down"]]
    docs = frame(spark, [" ".join(sides[k % 3] * 40) for k in range(400)])
    scores = language_model.text_scores(docs.where("doc_id % 5 = 0"), docs.where("doc_id % 5 != 0")).toPandas()
    assert scores["score"].mean() > 0.3 * scores["base_score"].mean()
