"""Quality scores of the byte network on held-out texts and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from ledgerflow.llm import byte_network, jobs


def invented(seed: int, good: bool, n: int) -> str:
    """Made-up words; those of a bad text end in signs."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) + ("" if good else rng.choice(["##", "%%", "&&"])) for _ in range(n))


def test_quality_of_held_out_texts(spark, scratch):
    rows = [(i, invented(i, i % 5 > 0, 20 + i % 90), None, None, int(i % 5 > 0)) for i in range(900)]
    # A long text whose only bad part comes last, missing and empty texts, and copies of one id.
    rows += [(5000, invented(1, True, 20_000) + invented(2, False, 20_000), "en", "a", 0), (5001, None, "en", "a", 1), (5002, "", None, "a", None)]
    rows += [(5003, "same", "en", "b", 1)] * 30
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality int").repartition(4)
    df.drop("quality").write.parquet(f"{scratch}/documents.parquet")
    df.select("doc_id", "quality").write.parquet(f"{scratch}/labels.parquet")
    found = jobs.document_quality_scores(spark, scratch).toPandas()
    assert len(found) == len(rows) and found["score"].between(0, 1).all()
    assert (found["predicted"] == (found["score"] >= 0.7)).all()
    known = found[found["held_out"] & (found["doc_id"] < 900)]
    assert len(known) > 150 and (known["predicted"] == (known["doc_id"] % 5 > 0)).mean() > 0.97
    assert (found[found["doc_id"] == 5000]["predicted"] == 0).all()


def test_chunks_hold_every_run_of_bytes():
    texts = ["x" * n for n in (0, 1, 255, 256, 257, 1000)] + ["".join(map(chr, range(32, 127))) * 9]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    starts, of_text = byte_network.chunk_starts(offsets)
    chunks = byte_network.chunk_bytes(data, starts, np.repeat(offsets[1:], np.diff(of_text)))
    width = byte_network.WIDTH
    for i, text in enumerate(texts):
        runs = {c[j:j + width].tobytes() for c in chunks[of_text[i]:of_text[i + 1]] for j in range(byte_network.CHUNK)}
        assert {text[j:j + width].encode() for j in range(len(text) - width + 1)} <= runs


def test_score_does_not_depend_on_neighbours():
    rng = np.random.default_rng(1)
    model = byte_network.ByteNetwork(rng.normal(size=(8, 256, 16)).astype(np.float32), rng.normal(size=32), 0.1)
    texts = [invented(i, i % 2 > 0, i * 37) for i in range(9)]
    together = byte_network.score_slice(model, pa.array(texts))
    assert np.array_equal(together, [byte_network.score_slice(model, pa.array([t]))[0] for t in texts])


def test_one_kind_of_label(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "id long, text string")
    for good, want in ([(1, 1)], 1), ([(1, 0)], 0), ([], 1):
        score = byte_network.scorer(byte_network.fit(docs, spark.createDataFrame(good, "id long, good int")))
        assert {round(r[0], 6) for r in docs.select(score("text")).collect()} == {want}
