"""Corpus operators against plain Python versions, on small made-up texts with odd rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import (
    fingerprints, language, language_model, mixing, near_duplicates, packing, quality_rules, shards, toxicity, urls,
)
from ledgerflow.llm.tables import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, node string"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=4)) for _ in range(n))


def shingles(text: str) -> Counter:
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    return Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4)))


def overlap(a: str, b: str) -> float:
    a, b = shingles(a), shingles(b)
    common = sum((a & b).values())
    return common / (sum(a.values()) + sum(b.values()) - common)


#: Invented texts: an original with near copies, exact copies, nulls, blanks, one long word, repeats.
BASE = words(1, 200)
TEXTS = [BASE, BASE + " end", "start " + BASE, BASE, words(2, 200), words(2, 100), None, None, "", " \n ", "x" * 700_000,
         "one two", "one two", "a b c " * 80, "a b c " * 90, words(3, 3000), "é ü　ñ  ß   !", "#a# $b$ <c>"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, "ab"[i % 2] if i % 5 else None, None, 7, "extra") for i, t in enumerate(TEXTS)]
    rows += [rows[4], (None, "no id", "en", "b", 1, 1, "extra")]
    return stored(spark.createDataFrame(rows, SCHEMA).repartition(3))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_classes_equal_those_of_all_pairs(docs, empty):
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.document_classes(docs).collect()}
    least = {i: i for i in range(len(TEXTS))}
    for _ in TEXTS:
        for i, a in enumerate(TEXTS):
            for j, b in enumerate(TEXTS):
                if a is not None and b is not None and overlap(a, b) >= 0.8:
                    least[i] = min(least[i], least[j])
    assert found == least | {None: None}
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == sorted(set(least.values()))
    assert near_duplicates.one_of_each(empty).count() == 0


def test_large_group_of_near_copies_is_one_class(spark):
    rows = [(i, f"{BASE} {words(100 + i, 8)}") for i in range(60)] + [(60, BASE)]
    found = near_duplicates.document_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["class_id"] for r in found} == {0}


def test_sketches_lose_no_pair(spark):
    rng, rows = random.Random(5), []
    for i in range(120):
        a = words(i, 150 if i % 2 else 3000).split()
        b = [w if rng.random() > i / 800 else "new" for w in a]
        rows.append((" ".join(a), " ".join(b), len(a) + len(b) - 8))
    sketch = near_duplicates.sketch()
    df = stored(spark.createDataFrame(rows, "x string, y string, n long").withColumns({"a": sketch("x"), "b": sketch("y")}))
    found = df.withColumn("near", near_duplicates.may_overlap("a", "b", F.col("n"), 0.8)).collect()
    assert all(r["near"] for r in found if overlap(r["x"], r["y"]) >= 0.8)
    # Short texts are told apart sharply, long ones by signature bits alone: 0.58 less the deviations of their own.
    assert not any(r["near"] for r in found if overlap(r["x"], r["y"]) < (0.7 if r["n"] < 1000 else 0.43))


def test_fingerprints_estimate_overlap(spark):
    rows = [(a, b) for a in (BASE, "one two", "") for b in (BASE, BASE[:600], words(9, 100), "one two", "", None)]
    prints = fingerprints.fingerprint()
    df = spark.createDataFrame(rows, "a string, b string").withColumn("x", prints("a")).withColumn("y", prints("b"))
    for r in df.withColumn("near", fingerprints.likeness()("x", "y")).collect():
        a, b = set(shingles(r["a"])), set(shingles(r["b"] or ""))
        assert abs(r["near"] - len(a & b) / len(a | b)) < 0.15
        assert (r["x"] == r["y"]) == (r["a"] == (r["b"] or ""))


def test_packing_round_trip(docs, empty):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    pieces = stored(docs.select("doc_id", packing.token_pieces(file)("text").alias("p")).selectExpr("doc_id", "posexplode(p) as (piece, at)")
                    .selectExpr("doc_id", "piece", "at.*"))
    ids: dict = {}
    filled: dict = {}
    for r in packing.pack(pieces, ["doc_id", "piece"]).orderBy("doc_id", "piece").collect():
        ids.setdefault(r["doc_id"], {})[r["start"]] = pa.py_buffer(bytes(r["ids"]))
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(TEXTS):
        data = b"".join(bytes(b) for _, b in sorted(ids[i].items()))
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_TOKEN]
        assert memoryview(data).cast("I").tolist() == want
    for spans in filled.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS
    assert packing.pack(empty.selectExpr("doc_id", "size as length"), ["doc_id"]).count() == 0


def test_added_tokens_and_their_parts_have_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["one <|endoftext|> two", "a<|endoftext|>", "<|endoftext|><|endoftext|>\n", "<|endoftext |> <|endof text|>"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", packing.token_pieces(file)("t").alias("p")).collect()
    for r in found:
        want = Tokenizer.from_file(file).encode(r["t"], add_special_tokens=False).ids
        assert memoryview(bytes(r["p"][0]["ids"])).cast("I").tolist() == [*want, packing.END_TOKEN]


def test_fullest_combination_is_the_best_of_all():
    rng = random.Random(4)
    for _ in range(50):
        lengths = [rng.randint(1, 40) for _ in range(9)]
        best = max(s for m in range(512) if (s := sum(x for i, x in enumerate(lengths) if m >> i & 1)) <= 70)
        found = packing.fullest(Counter(lengths), 70)
        assert sum(found) == best and not Counter(found) - Counter(lengths)


def test_shards_are_even_and_rebalancing_moves_little(spark, docs, scratch):
    rows = spark.range(3000).selectExpr("id as doc_id", "repeat('x', int(id % 50)) || id % 1000 as text")
    found = shards.shard_documents(rows, 7, f"{scratch}/map").toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= found["size"].max()
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert shards.shard_documents(docs, 3, f"{scratch}/odd").count() == docs.count()
    copies = shards.shard_documents(spark.range(4000).selectExpr("id as doc_id", "repeat(string(id % 40), 9) as text"), 5, f"{scratch}/copies")
    assert copies.groupBy("text_crc32").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0
    sizes = copies.toPandas().groupby("shard")["size"].sum()
    assert sizes.max() < 1.1 * sizes.min()
    slots = spark.range(shards.SLOTS).selectExpr("int(id) virtual_slot", "id % 97 + 1 bytes")
    old = stored(shards.edit_map(slots, 10))
    new = shards.edit_map(slots, 11, old).toPandas().set_index("virtual_slot").sort_index()
    before = old.toPandas().set_index("virtual_slot").sort_index()["shard"]
    assert (new["shard"] != before).mean() < 0.35 and set(new["version"]) == {2}


def test_mix_reaches_targets(docs, empty):
    rows = stored(mixing.with_sizes(docs.select("doc_id", "source", "text")))
    weights = mixing.cyclic_weights(docs)
    assert weights == {"a": 5, "b": 2, None: 1}
    found = mixing.mix_sources(rows, weights).toPandas()
    assert len(found) == docs.count() and (found["taken"] <= 3 * found["size"]).all()
    sums = found.groupby("source", dropna=False).agg({"taken": "sum", "target": "first"})
    assert (sums["taken"] - sums["target"]).abs().max() <= 2
    assert mixing.mixed_documents(docs, weights).columns == docs.columns
    assert mixing.mixed_documents(empty, {}).count() == 0


def test_seats_go_to_the_highest_quotients():
    import numpy as np
    shares = np.array([53.0, 24.0, 23.0, 0.5])
    for seats in (1, 7, 50):
        want = [0] * 4
        for _ in range(seats):
            want[max(range(4), key=lambda i: shares[i] / (2 * want[i] + 1))] += 1
        assert mixing.quotas(shares, seats).tolist() == want


def test_statistics_and_rules(spark, docs):
    for r in quality_rules.with_statistics(docs.drop("size")).collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        runs = Counter(zip(w, w[1:], w[2:]))
        inside = {j for i, x in enumerate(zip(w, w[1:], w[2:])) if runs[x] > 1 for j in (i, i + 1, i + 2)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), len(inside))
    rows = [(i, words(i, 20) + (" ##" * 9 if i % 3 == 0 else ""), i % 3 == 0) for i in range(200)]
    labelled = stored(quality_rules.with_statistics(spark.createDataFrame(rows, "id long, text string, bad boolean")))
    rules = quality_rules.learn_rules(labelled)
    assert labelled.where(quality_rules.covered_by(rules) != labelled["bad"]).count() == 0
    assert quality_rules.learn_rules(labelled.limit(0)) == []


def test_rules_find_rare_and_many_kinds(spark):
    schema = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long, bad boolean"
    # Made-up statistics: 1 % of the documents have many symbols; then eight lengths of bad documents, with good ones between.
    rare = [(100 + i % 50, 500 + i % 7, 90 + i % 5 if i % 100 == 0 else i % 20, 9, 0, 0, i % 100 == 0) for i in range(6000)]
    many = [(500 * k, 2500 * k, 0, 9, 0, i, k % 2 == 0) for k in range(1, 18) for i in range(100)]
    for rows in (rare, many):
        labelled = stored(spark.createDataFrame(rows, schema))
        assert labelled.where(quality_rules.covered_by(quality_rules.learn_rules(labelled)) != labelled["bad"]).count() == 0
    # Labels that follow nothing give no rules.
    noise = random.Random(3)
    labelled = stored(spark.createDataFrame([(*r[:-1], noise.random() < 0.2) for r in rare], schema))
    assert labelled.where(quality_rules.covered_by(quality_rules.learn_rules(labelled))).count() < 300


def test_many_toxic_words_are_learned(spark):
    # 400 made-up words, each in ten toxic texts only.
    rng = random.Random(8)
    marks = ["".join(rng.choices("uvwxyz", k=5)) for _ in range(400)]
    rows = [(i, f"{words(i, 4)} {marks[i % 400]}" if i < 4000 else words(i, 5), int(i < 4000)) for i in range(40_000)]
    docs = spark.createDataFrame(rows, "id long, text string, toxic int")
    score = toxicity.scorer(toxicity.fit(docs.select("id", "text"), docs.select("id", "toxic")))
    clean = spark.createDataFrame([(words(-1, 4),)], "text string").select(score("text")).first()[0]
    new = spark.createDataFrame([(f"{words(-1, 4)} {m}",) for m in marks], "text string")
    assert new.where(score("text") > 2 * clean).count() > 340


def test_every_site_has_its_own_rate(spark):
    # Made-up sites of one suffix: those with odd numbers are blocked.
    rows = [(f"http://s{i}.com/{j}",) for i in range(800) for j in range(12)] + [(f"http://s{i}.com:80/x",) for i in range(4)]
    pages = urls.with_parts(spark.createDataFrame(rows, "url string"))
    number = F.regexp_extract("host", r"^s(\d+)\.com$", 1)
    model = urls.fit(pages.where(number != "").withColumn("block", number.cast("int") % 2))
    found = urls.with_features(pages.where(number != ""), model.rates, model.usual)
    assert found.where((F.col("_site_rate") > 0.5) != (number.cast("int") % 2 == 1)).count() == 0


def test_url_columns_stay(spark):
    pages = spark.createDataFrame([("http://a.com/", 1, 2), ("http://b.com/", 3, 4), ("http://c.org/", 5, 6)], "url string, length int, entropy int")
    found = urls.judge(pages, [urls.Rule("a.com", "/", True), urls.Rule("b.com", "/", False)])
    assert found.columns == ["url", "length", "entropy", "host", "path", "rule", "verdict"]
    assert sorted(r["length"] for r in found.collect()) == [1, 3, 5]


def test_url_rules(spark):
    rules = [urls.Rule("com", "/", True), urls.Rule("a.com", "/x/", False)]
    rows = [(u,) for u in ("http://A.com/x/1", "http://b.A.com/x/?q", "http://aa.com/x/", "http://a.com", "nothing", None, "http://c.org/#t")]
    found = {r["url"]: r for r in urls.judge(spark.createDataFrame(rows, "url string"), rules).collect()}
    assert [found[u[0]]["rule"] for u in rows] == ["a.com/x/", "a.com/x/", "com/", None, None, None, None]
    assert found[None]["host"] == "" and found["http://a.com"]["host"] == "a.com"
    assert all(r["verdict"] in ("allow", "block") for r in found.values())


def test_language_on_held_out_texts(spark, docs, empty):
    alphabets = {"xx": "abcde", "yy": "defgh"}
    rng = random.Random(5)
    rows = [(lang, " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))) for lang, letters in alphabets.items() for _ in range(60)]
    model = language.learn(spark.createDataFrame(rows[::2], "lang string, text string"))
    found = spark.createDataFrame(rows[1::2], "lang string, text string").withColumn("f", language.identifier(model)("text")).collect()
    assert all(r["f"]["lang"] == r["lang"] and 0.5 < r["f"]["score"] <= 1 for r in found)
    odd = docs.select("text", language.identifier(model)("text").alias("f")).collect()
    assert all((r["f"]["lang"] == "und") == (not any(map(str.isalpha, r["text"] or ""))) for r in odd)
    assert language.in_known_languages(empty).count() == 0


def test_language_with_one_text_wins_no_others(spark):
    # Made-up languages of 40,000 words each, and a third with a single short text.
    known = {lang: [a + b + c + d for a in letters for b in letters for c in letters for d in letters]
             for lang, letters in {"xx": "abcdefghijklmn", "yy": "mnopqrstuvwxyz"}.items()}
    rng = random.Random(7)
    rows = [(lang, " ".join(rng.choices(some, k=2000))) for lang, some in known.items() for _ in range(100)]
    model = language.learn(spark.createDataFrame([*rows, ("zz", "éàü ßöä")], "lang string, text string"))
    rows = [(lang, " ".join(rng.choices(some, k=30))) for lang, some in known.items() for _ in range(20)] + [("zz", "éàü"), ("zz", "ßöäü")]
    found = spark.createDataFrame(rows, "lang string, text string").withColumn("f", language.identifier(model)("text")).collect()
    assert [r["f"]["lang"] for r in found] == [r["lang"] for r in found]


def test_toxicity_on_held_out_texts(spark, docs, empty):
    # "zzbad" stands for an insult.
    rows = [(i, words(i, 30) + (" zzbad, " if i % 4 == 0 else " ") + words(-i, 5), int(i % 4 == 0) if i % 3 else None) for i in range(600)]
    df = spark.createDataFrame(rows, "id long, text string, toxic int")
    score = toxicity.scorer(toxicity.fit(df.where("id < 400"), df.where("id < 400")))
    found = df.where("id >= 400").withColumn("score", score("text")).collect()
    assert sum((r["score"] >= 0.5) == (r["id"] % 4 == 0) for r in found) >= 0.97 * len(found)
    assert docs.where(score("text") < 0.5).count() == docs.count()
    assert toxicity.without_toxic(empty, empty.selectExpr("doc_id", "int(size) as toxic")).count() == 0


def test_unigram_score_and_better_model(spark, docs):
    rng = random.Random(6)
    # Most words of a held-out text are new, but made of known syllables.
    parts = [a + b for a in "bdfgklmnprstvz" for b in "aeiou"]
    rows = [(i, " ".join("".join(rng.choices(parts, k=2)) for _ in range(20))) for i in range(300)]
    df = stored(spark.createDataFrame(rows, "doc_id long, text string"))
    found = language_model.score_texts(df.where("doc_id >= 250"), df.where("doc_id < 250").select("text")).toPandas()
    assert found["score"].sum() > found["base_score"].sum()
    odd = language_model.score_texts(docs.select("doc_id", "text"), docs.where("doc_id < 0").select("text"))
    assert odd.count() == docs.count() and odd.where("score >= 0 or n_known > 0").count() == 0


def letters(n_texts: int) -> list[str]:
    """Made-up texts of random letters, in which five letters in a row hardly ever come again."""
    rng = random.Random(5)
    return ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3000)) for _ in range(n_texts)]


def test_long_contexts_stay_apart_in_large_training_texts(spark):
    texts = letters(300)
    training = spark.createDataFrame([(t,) for t in texts * 2], "text string").repartition(4)
    known = spark.createDataFrame([(t,) for t in texts[:20]], "text string")
    assert language_model.score_texts(known, training).agg(F.sum("score")).first()[0] > -0.2 * 20 * 3000
    # Null texts leave enough of the others to learn from.
    nulls = spark.range(300_000).selectExpr("string(null) AS text")
    assert language_model.score_texts(known, training.union(nulls)).agg(F.sum("score")).first()[0] > -0.2 * 20 * 3000


def test_mixing_weights_fit_all_training_bytes(spark):
    texts = [(words(i, 100),) for i in range(1000)]
    counts = stored(language_model.key_counts(spark.createDataFrame(texts, "text string")))
    model = language_model.fit_mixing(counts, language_model.short_counts(counts), 3)
    rows = counts.toArrow()
    keys, n = rows["key"].to_numpy(), rows["n"].to_numpy()
    orders = [language_model.counts_of_order(keys, n, order) for order in range(1, language_model.ORDERS + 1)]
    odds, gate = language_model.bit_inputs(keys, language_model.path_counts(keys, orders), seen=1)
    errors = n[:, None] * (language_model.bits_of(keys) - language_model.predict(model, odds, gate)[0])
    # At the best weights, what an order says does not tell which way the mix errs.
    assert abs((errors[:, :, None] * odds).sum((0, 1)) / n.sum()).max() < 1e-3


def test_checksum_of_ids_matches_python(docs):
    from ledgerflow.llm.jobs import held_out
    for r in docs.select("doc_id", held_out(4, 2).alias("held")).collect():
        assert r["held"] == (r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2)
