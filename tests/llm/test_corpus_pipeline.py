"""The whole corpus pipeline on a small table made up here, read back from its packed token ids."""

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_pipeline_keeps_clean_texts_once_without_repeats_and_addresses(spark, tmp_path):
    draw = np.random.default_rng(12)
    prose = lambda n: " ".join(f"word{k}" for k in draw.integers(1, 100_000, n))
    texts = {k: prose(150) for k in range(40)}
    passage = prose(60)
    texts[50], texts[51] = (f"{prose(90)} {a} {passage} {b} {prose(90)}" for a, b in (("one", "end"), ("two", "finish")))
    texts[60] = f"{prose(60)} write to me@mail.example soon"
    texts |= {70: texts[3], 71: texts[4] + " end", 80: "too short", 81: "same five words again now " * 30, 82: None}
    spark.createDataFrame([(k, x, "en", "web", len(x or "")) for k, x in texts.items()],
                          "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "piece").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {}
    for r in pieces:
        ids[r["doc_id"]] = np.append(ids.get(r["doc_id"], np.zeros(0, "<u4")), np.frombuffer(r["ids"], "<u4"))
    got = {doc: tokenizer.decode(found[:-1].tolist()) for doc, found in ids.items()}
    assert set(got) == {*range(40), 50, 51, 60}
    assert all(got[k] == texts[k] for k in range(40)) and got[50] == texts[50]
    assert passage not in got[51] and got[51] == texts[51].replace(f" {passage} ", "")
    assert got[60] == texts[60].replace("me@mail.example", "<EMAIL>")
    rooms = {}
    for r in pieces:
        rooms.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert all(sum(n for _, n in found) <= 1024 for found in rooms.values())
