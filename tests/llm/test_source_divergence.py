"""Differences of sources against a plain version that visits every term of every pair."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from ledgerflow.llm.source_divergence import divergence

SCHEMA = "doc_id long, text string, lang string, source string, value long, term string"


def plain_divergence(rows, least_docs, top_terms):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        own = {s: c for (la, s), c in groups.items() if la == lang}

        def rates(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}
        p, q = {s: rates(c) for s, c in own.items()}, rates(sum(own.values(), Counter()))
        for s in own:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in own if o != s]
            terms = [(q[t] - p[s][t], t.encode()) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, items in ("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms]):
                out += [(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(items)]
    return sorted(out)


def test_differences_equal_those_of_all_terms(spark):
    rng = random.Random(8)
    known = [a + b for a in ("the", "Ünd", "x", "é", "Zz", "日本") for b in "abcdefgh"]
    rows = []
    for i in range(900):
        source = rng.choice(["s1", "s1", "s1", "s1", "s2", "S3", "é4", None])
        pool = known[:20] if source == "s2" else known
        rows.append((rng.choice([" ", ", ", "\n", "7"]).join(rng.choices(pool, k=rng.randint(0, 30))), rng.choice(["en", "en", "de"]), source))
    rows += [(None, "en", "silent"), ("alone", None, "s1"), ("", "", None), ("one@two THREE " * 50, "fr", "s9")] + [rows[0]] * 40
    docs = spark.createDataFrame([(i, *r, 1, "clash") for i, r in enumerate(rows)], SCHEMA).repartition(6)
    found = sorted(map(tuple, divergence(docs, 12, 7).collect()))
    assert found == plain_divergence(rows, 12, 7)
    assert divergence(docs.limit(0)).count() == 0
