"""Operators that judge or rewrite single texts, against plain Python versions.

All texts, names and numbers here are made up for the tests.
"""

import os
import re
import tracemalloc
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from quayside.llm import byte_pairs, main_text, personal_data, quality, tokens, toxicity
from quayside.llm.html_blocks import leaf_blocks
from quayside.llm.labelled_pages import labelled_pages
from quayside.llm.textblocks import blocks

SCHEMA = "doc_id bigint, text string, kept string, anchor int"
ODD = ["", None, " ", "\n\n", "a", "a b c d e a b c d e", "x\nx\n\nx", " x \n x \n x \n", "é ü z\n" * 9, "日本 語 text",
       "one two\x1cthree four five six" * 30, "a" * 30_000, "word " * 5_000, "it's 'll !'s ''s x's's", "a  b\n c \t\n d  "]
LETTERS = " \n\tab1.,'strevl'é　\xa0É#@+-()"


def random_texts(count, seed=1):
    draw = np.random.default_rng(seed)
    return ["".join(draw.choice(list(LETTERS), draw.integers(0, 40))) for _ in range(count)]


def frame(spark, texts):
    return spark.createDataFrame([(k if k != 3 else None, x, "clash", 1) for k, x in enumerate(texts)], SCHEMA)


def counts(text):
    text = text or ""
    words, seen, repeated = re.findall(r"[^\x20\x09-\x0D]+", text), set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    often = Counter(windows)
    covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)]


def test_quality_counts():
    texts = ODD + random_texts(500)
    got = np.concatenate([quality.statistics(b)[0] for _, _, b in blocks(pa.array(texts, pa.string()))])
    assert got.tolist() == [counts(x) for x in texts]


def test_quality_learns_and_keeps_directions(spark):
    clean = [f"plain words number {k} tell a story about place {k * 7} and what happened there" for k in range(150)]
    junk = [x.replace(" ", "### ") for x in clean]
    docs = spark.createDataFrame([(k, x) for k, x in enumerate(clean + junk)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, int(k < 150)) for k in range(0, 300, 2)], "doc_id bigint, quality int")
    model = quality.fit_quality(docs, labels)
    rows = quality.quality_verdicts(docs, model).collect()
    assert all(r["kept"] == (r["doc_id"] < 150) for r in rows if r["doc_id"] % 2)
    x = np.zeros((50, len(quality.FEATURES)))
    x[:, list(quality.FEATURES).index("symbols")] = np.linspace(0, 2, 50)
    assert (np.diff(model.predict(x)) <= 1e-12).all()
    kept = quality.accepted(frame(spark, ODD), model)
    assert kept.columns == ["doc_id", "text", "kept", "anchor"]
    assert quality.quality_verdicts(frame(spark, []), model).count() == 0


def plain_spans(text):
    digits = lambda s: re.sub(r"[^0-9]", "", s)
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in re.finditer("[0-9]([\x20-]?[0-9])+", text)
              if 13 <= len(digits(m[0])) <= 19 and personal_data.luhn(digits(m[0]))]
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                    if 9 <= len(digits(m[0])) <= 15]


@pytest.mark.parametrize("letters", ["a1.@- ", "0123.", "12 -4", "+12 ().-3", "ab@.x@-é"])
def test_personal_data_matches_plain_patterns(letters):
    draw = np.random.default_rng(3)
    for _ in range(5_000):
        text = "".join(draw.choice(list(letters), draw.integers(0, 40)))
        got = [s[:3] for s in personal_data.find_personal_data(text) if s.kind in personal_data.KINDS[:4]]
        assert got == plain_spans(text), text


def test_personal_data_checks_context_and_masks(spark):
    assert personal_data.luhn("4539578763621486") and not personal_data.luhn("4539578763621487")
    text = "IBAN DE89 3704 0044 0532 0130 00, not DE88370400440532013000. ssn 123-45-6789"
    assert [s.kind for s in personal_data.find_personal_data(text)] == ["iban", "ssn"]
    assert not personal_data.find_personal_data("part 123-45-6789 of the series")
    account = "DE89 3704 0044 0532 0130 00"
    assert [(s.start, s.end) for s in personal_data.find_personal_data(f"{account} PLEASE PAY")] == [(0, len(account))]
    key = "9f86d081884c7d659a2feaa0c55ad015"  # made up for the test
    assert [s.kind for s in personal_data.find_personal_data(f'token = "{key}", commit {"x" * 50} {key}')] == ["secret"]
    assert not personal_data.find_personal_data(f"token {'ab' * 20} a-token-of-many-joined-words {'7' * 25}")
    rows = personal_data.masked(frame(spark, ["ask me@mail.example now", None, ""])).collect()
    assert [r["text"] for r in rows] == ["ask <EMAIL> now", None, ""]


def test_byte_pairs_equal_tiktoken():
    merge = byte_pairs.merger(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    own = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=merge.ranks, special_tokens={})
    texts = ODD + random_texts(3_000)
    got = []
    for ids, at in merge.encode(pa.array(texts, pa.string())):
        got += [ids[a:b] for a, b in zip(at, at[1:])]
    for text, ids in zip(texts, got, strict=True):
        assert ids.tolist() == own.encode_ordinary(text or "")
        raw, begin = merge.decode(ids)
        assert raw.tobytes().decode() == (text or "") and len(begin) == len(ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cut_texts_encode_like_whole_ones(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    texts = [x or "" for x in ODD] + ["x <|endoftext|> y", "İstanbul ΣΑΣ"] + random_texts(3_000, seed=2)
    got = [ids.tolist() for ids in tokens.encoder(path).encode(pa.array(texts))]
    assert got == [x.ids for x in whole.encode_batch(texts, add_special_tokens=False)]


def test_main_text_on_held_out_pages(spark):
    pages = [leaf_blocks(p) for p in labelled_pages(300)]
    field = main_text.train_field(pages[:220])
    wrong = sum(got != b.labelled for page in pages[220:] for b, got in zip(page, field.decode(page)))
    assert wrong <= 0.01 * sum(map(len, pages[220:]))
    page = ("<body><nav><a href=x>Home</a></nav><article><h1>Tom &amp; Co</h1><p>One  <b>two</b>\nthree.<p>Short"
            "<script>if (a < b) {}</script></article><footer>&copy; somebody, 2020</footer>")
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (None, "u", ""), (4, "u", "<a b='")],
                                 "page_id bigint, url string, html string")
    texts = {r["page_id"]: r["text"] for r in main_text.extract_main_text(rows, labelled_pages(220)).collect()}
    assert texts == {1: "Tom & Co\nOne two three.\nShort", 2: "", None: "", 4: ""}


def test_toxicity_finds_unseen_forms_of_insults():
    draw = np.random.default_rng(4)
    parts = ["ba", "de", "fi", "go", "lu", "mar", "ten", "sol"]
    word = lambda: "".join(draw.choice(parts, draw.integers(1, 4)))

    def text(toxic):
        words = [word() for _ in range(draw.integers(5, 120))]
        if toxic:  # a made-up insult with a random ending
            for _ in range(2):
                words[draw.integers(len(words))] = "zrqwik" + word()
        return " ".join(words)

    labels = np.arange(900) % 2
    texts = pa.array([text(x) for x in labels])
    network = toxicity.train_network(texts.slice(0, 600), labels[:600])
    right = (toxicity.score_texts(network, texts.slice(600)) >= 0.5) == labels[600:]
    assert right.mean() > 0.93
    assert toxicity.score_texts(network, pa.array(["", None, "!!"], pa.string())).tolist() == [0, 0, 0]
    assert toxicity.train_network(texts.slice(0, 3), np.zeros(3, int)) is None


def test_small_texts_of_every_kind_pass_all_operators(spark):
    docs = frame(spark, ODD + ODD[:4])
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert personal_data.personal_data(docs).count() == len(ODD) + 4
    assert toxicity.toxicity_scores(docs, None).agg({"score": "max"}).first()[0] == 0
    for row in byte_pairs.encoded(docs, ranks).join(docs.select("doc_id", "text"), "doc_id").collect():
        assert len(row["ids"]) == len(row["offsets"]) and (not row["offsets"] or row["offsets"][0] == 0)
    digests = {r["doc_id"]: r["decoded_sha256"] for r in byte_pairs.round_trip_digests(docs, ranks).collect()}
    assert digests[5] == sha256(ODD[5].encode()).hexdigest()


def test_statistics_of_many_texts_take_little_memory():
    texts = pa.array([" ".join(f"w{k * n % 997}" for k in range(300)) for n in range(2000)])
    tracemalloc.start()
    for _, _, block in blocks(texts):
        quality.statistics(block)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 40e6
