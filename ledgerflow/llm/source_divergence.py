"""How far the sources of a language differ in their words, and which words set each apart.

A document is a row with a text, a lang and a source (null: ''). A term is a
run of letters or non-ASCII characters, with A-Z lower-cased; each language
keeps the terms that enough of its documents hold. Within a source a term has
the smoothed rate ``1 + floor(10**9 * (count + 5) / (N + 5 * V))``, where N is
the source's number of kept terms' occurrences and V the number of kept terms.
Two sources differ by the sum of the differences of their rates over all V.

That sum isn't taken term by term. It is known in closed form for sources that
lack a term; what remains are corrections for terms that both hold. The terms'
rows (the rates of their sources, ordered by source) are inserted into a
frequent-pattern tree, where rows with equal beginnings share a path and each
node counts its rows. A correction depends only on a node and one ancestor, so
it is computed once for this pair and multiplied by the node's count. Trees are
built in tasks and their corrections added up. All arithmetic is exact.

Repeated rows count as documents of their own. Without documents there are no
rows; a source without terms differs from the others by its even rates.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import stored

#: Lower-cases A-Z and blanks all other ASCII characters that aren't letters.
TERM_BYTES = bytes((b | 32 if chr(b).isalpha() else 32) if b < 128 else b for b in range(256))
#: Counters that a task keeps before it passes them on, and entries of one tree.
MOST_COUNTERS, MOST_ENTRIES = 500_000, 1_000_000


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, docs) in counts.items():
            terms = pa.array([b"", *times], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms)), pa.array([source] * len(terms)), terms,
                 pa.array([0, *times.values()], pa.int64()), pa.array([0, *map(docs.__getitem__, times)], pa.int64())],
                ["lang", "source", "term", "times", "docs"])
        counts.clear()

    for batch in batches:
        for text, lang, source in zip(*(batch.column(c) for c in ("text", "lang", "source"))):
            times, docs = counts.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
            terms = text.as_py().encode().translate(TERM_BYTES).split()
            times.update(terms)
            docs.update(set(terms))
        if sum(len(times) for times, _ in counts.values()) > MOST_COUNTERS:
            yield from rows()
    yield from rows()


def term_counts(docs: DataFrame, least_docs: int) -> DataFrame:
    """Occurrences of every term that ``least_docs`` documents of its language hold: lang, term,
    source, times, lang_times (those in the whole language).

    Each source also has a row with an empty term, so that none is lost. Tasks
    pass on their sums, and one shuffle serves both the choice of terms and
    their counts.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    sums = texts.mapInArrow(_count_terms, "lang string, source string, term string, times bigint, docs bigint")
    # Sorting by term first tells most rows apart by their first bytes.
    everywhere = Window.partitionBy("term", "lang")
    return (sums.withColumns({"lang_docs": F.sum("docs").over(everywhere), "lang_times": F.sum("times").over(everywhere)})
            .where((F.col("lang_docs") >= least_docs) | (F.col("term") == ""))
            .groupBy("lang", "term", "source", "lang_times").agg(F.sum("times").alias("times")))


def rate(times: Column | str, total: str, terms: str = "n_terms") -> Column:
    """Smoothed occurrences per 10**9, as a whole number, exact however large the counts are."""
    times = (F.col(times) if isinstance(times, str) else times).cast("decimal(19,0)")
    parts = F.greatest(F.col(total) + 5 * F.col(terms), F.lit(1)).cast("decimal(20,0)")
    scaled = ((times + 5) * F.lit(1_000_000_000).cast("decimal(10,0)")).cast("decimal(38,0)")
    return 1 + F.call_function("div", scaled, parts)


def insert_rows(language: np.ndarray, row: np.ndarray, source: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, ...]:
    """A prefix tree of rows of (source, value) entries: each node's parent, entry and number of rows.

    Entries come row by row. A node's entry is the number of one of the entries
    it stands for; a first node has parent -1. Languages share no node.
    """
    depth = np.arange(len(row)) - np.searchsorted(row, row)
    parents, entries, counts, made = [], [], [], 0
    at = np.full(row.max(initial=0) + 1, -1)
    for level in range(depth.max(initial=-1) + 1):
        here = np.flatnonzero(depth == level)
        keys = np.stack([language[here], at[row[here]], source[here], value[here]])
        _, first, node, times = np.unique(keys, axis=1, return_index=True, return_inverse=True, return_counts=True)
        parents.append(at[row[here[first]]])
        entries.append(here[first])
        counts.append(times)
        at[row[here]] = made + node.ravel()
        made += len(first)
    return tuple(np.concatenate([np.zeros(0, np.int64), *x]) for x in (parents, entries, counts))


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique, which = np.unique(keys, return_inverse=True)
    totals = np.zeros(len(unique), np.int64)
    np.add.at(totals, which, values)
    return unique, totals


def _tree_corrections(table: pa.Table) -> pa.RecordBatch:
    """What terms held by two sources add to the sum of the lesser rates, for each pair in order."""
    entries = table.column("entries").combine_chunks()
    row = np.repeat(np.arange(len(entries)), np.diff(entries.offsets.to_numpy()))
    flat = entries.flatten()
    names, languages = flat.field("source").dictionary_encode(), table.column("lang").combine_chunks().dictionary_encode()
    source, language = names.indices.to_numpy().astype(np.int64), languages.indices.to_numpy().astype(np.int64)[row]
    value, absent = flat.field("rate").to_numpy(), flat.field("absent").to_numpy()
    parent, entry, times = insert_rows(language, row, source, value)
    n = len(names.dictionary)
    keys, values = np.zeros(0, np.int64), np.zeros(0, np.int64)
    node, ancestor = np.arange(len(parent)), parent
    while len(node := node[ancestor >= 0]):
        ancestor = ancestor[ancestor >= 0]
        a, b = entry[ancestor], entry[node]
        more = (np.minimum(value[a], value[b]) - np.minimum(value[a], absent[b])
                - np.minimum(absent[a], value[b]) + np.minimum(absent[a], absent[b])) * times[node]
        keys, values = summed(np.append(keys, (language[b] * n + source[a]) * n + source[b]), np.append(values, more))
        ancestor = parent[ancestor]
    return pa.RecordBatch.from_arrays(
        [languages.dictionary.take(pa.array(keys // n // n)), names.dictionary.take(pa.array(keys // n % n)),
         names.dictionary.take(pa.array(keys % n)), pa.array(values)], ["lang", "source", "other", "common"])


def _corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += len(batch.column("entries").flatten())
        if size > MOST_ENTRIES:
            yield _tree_corrections(pa.Table.from_batches(waiting))
            waiting, size = [], 0
    if size:
        yield _tree_corrections(pa.Table.from_batches(waiting))


def ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", F.col("value").cast("bigint").alias("value"),
                       F.row_number().over(order).alias("rank"))


def source_differences(kept: DataFrame, sources: DataFrame) -> DataFrame:
    """The sum of differences of rates between every two sources of a language.

    ``kept``: lang, source, term, rate and absent (the source's rate of a term
    it lacks); ``sources``: lang, source, n_terms and absent.
    |a - b| is a + b - 2 * min(a, b). The sum of the lesser rates starts from
    terms that both sources lack; then come those that only a source with the
    lower ``absent`` holds, and last those of the trees.
    """
    held = kept.groupBy("lang", "source").agg(F.sum(F.col("rate") - F.col("absent")).alias("above"))
    sources = sources.join(held, ["lang", "source"], "left").withColumn(
        "all_rates", F.col("n_terms") * F.col("absent") + F.coalesce("above", F.lit(0)))
    other = sources.select("lang", F.col("source").alias("item"), F.col("absent").alias("item_absent"), F.col("all_rates").alias("item_rates"))
    alike = kept.groupBy("lang", "source", "rate", "absent").agg(F.count("*").alias("times"))
    one_sided = (alike.join(other, "lang").where("item_absent > absent")
                 .groupBy("lang", "source", "item").agg(F.sum(F.expr("times * (least(rate, item_absent) - absent)")).alias("common")))
    entry = F.struct("source", F.col("rate"), F.col("absent"))
    trees = (kept.groupBy("lang", "term").agg(F.sort_array(F.collect_list(entry)).alias("entries")).select("lang", "entries")
             .mapInArrow(_corrections, "lang string, source string, other string, common bigint").withColumnRenamed("other", "item"))
    common = one_sided.union(trees)
    common = (common.union(common.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "common"))
              .groupBy("lang", "source", "item").agg(F.sum("common").alias("common")))
    both = F.col("n_terms") * F.least("absent", "item_absent") + F.coalesce("common", F.lit(0))
    return (sources.join(other, "lang").where("source != item").join(common, ["lang", "source", "item"], "left")
            .select("lang", "source", "item", (F.col("all_rates") + F.col("item_rates") - 2 * both).alias("value")))


def divergence(docs: DataFrame, least_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """For each source of each language its distance to every other (part ``pair``) and
    the ``top_terms`` terms it uses more than the language does (part ``term``), ranked.

    Columns: lang, source, part, item (the other source, or the term), value, rank.
    """
    counts = stored(term_counts(docs, least_docs))
    held = counts.where("term != ''")
    languages = (held.groupBy("lang").agg(F.count_distinct("term").alias("n_terms"), F.sum("times").alias("lang_total")))
    totals = held.groupBy("lang", "source").agg(F.sum("times").alias("total"))
    sources = (counts.where("term = ''").select("lang", "source")
               .join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
               .na.fill(0, ["total", "n_terms", "lang_total"]).withColumn("absent", rate(F.lit(0), "total")))
    sources = stored(sources)
    kept = stored(held.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", rate("times", "total").alias("rate"), "absent", rate("lang_times", "lang_total").alias("lang_rate")))
    apart = kept.where("rate > lang_rate").select("lang", "source", F.col("term").alias("item"), (F.col("rate") - F.col("lang_rate")).alias("value"))
    return ranked(source_differences(kept, sources), "pair").union(ranked(apart, "term").where(F.col("rank") <= top_terms))
