"""Classes of near-duplicate texts by the weighted overlap of their word shingles.

Texts are compared as multisets of five-word shingles. BagMinHash signatures
make two texts agree in a component with a chance equal to their weighted
Jaccard similarity: every shingle runs Poisson processes over its weight,
which is split into the intervals [0, 1), [1, 2), [2, 4), [4, 8) and so on, and
a component keeps the earliest point of all processes. Texts that agree in one
band of components meet in a bucket, and pairs are verified by exact overlap.

Work stays near linear in the size of a bucket. Equal texts count once. All
texts of a bucket are first compared with its hub, the one that meets most
others in all its buckets; among edited copies this is the original. Linked
texts form classes, and only texts of a bucket that are still in different
classes are then compared with each other, so no link that joins two classes
is lost.

Two different texts share a key with a chance of 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import stored
from ledgerflow.llm.word_hashing import BASE, WordHasher, mix, slices_by_bytes, text_bytes

SIMILARITY = 0.8
SHINGLE_WORDS = 5
#: At the similarity of 0.8, a pair shares none of the bands with a chance of 3 in 100,000.
BANDS, BAND_ROWS = 26, 5
#: Components in the sketches that tell unlike texts of a bucket apart: one bit of each, 64 to a long.
SKETCHED = 256
#: Bits of a sketch that shingles flip.
FLIPPED = 1280


def weighted(shingles: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each row: a key for the pair, the shingle, the row and the count."""
    keys, first, counts = np.unique(shingles + mix(row.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
    return keys, shingles[first], row[first], counts


def signatures(shingles: np.ndarray, row: np.ndarray, counts: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """BagMinHash signatures: ``size`` points in time for each row, from its weighted shingles."""
    # One process for each interval of a shingle's weight; interval k > 0 is [2**(k-1), 2**k).
    levels = np.ceil(np.log2(counts)).astype(np.int64) + 1
    unit = np.repeat(np.arange(len(counts)), levels)
    level = np.arange(len(unit)) - np.repeat(np.cumsum(levels) - levels, levels)
    start = np.where(level > 0, 2.0 ** (level - 1), 0)
    rate = np.maximum(start, 1)
    seed = mix(shingles[unit] + level.astype(np.uint64) * np.uint64(BASE))
    row, top = row[unit], counts[unit]
    time = np.zeros(len(unit))
    points = np.full(n_rows * size, np.inf)
    drawn, width = 0, 1
    while len(unit):
        turn = np.arange(drawn, drawn + width, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)
        draw = mix(seed[:, None] + turn)
        uniform = ((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53
        at = time[:, None] + np.cumsum(-np.log(uniform), 1) / rate[:, None]
        other = mix(draw)
        weight = start[:, None] + (other >> np.uint64(32)).astype(float) * 2.0 ** -32 * rate[:, None]
        component = row[:, None] * size + ((other & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64)
        inside = weight < top[:, None]
        np.minimum.at(points, component[inside], at[inside])
        time = at[:, -1]
        going = time < points.reshape(n_rows, size).max(1)[row]
        unit, row, top, time, start, rate, seed = (x[going] for x in (unit, row, top, time, start, rate, seed))
        drawn, width = drawn + width, min(32, 2 * width if drawn else 1)
    return points.reshape(n_rows, size)


def band_keys() -> Callable[..., Column]:
    """A function of a text column that gives the number of shingles and the key of every band."""
    def keys(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        powers = mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
        for column in columns:
            sizes, bands = [np.zeros(0, np.int64)], [np.zeros((0, BANDS), np.uint64)]
            for part in slices_by_bytes(column):
                shingles, row = hasher.shingles(*text_bytes(part), SHINGLE_WORDS)
                _, distinct, rows, counts = weighted(shingles, row)
                points = signatures(distinct, rows, counts, len(part), BANDS * BAND_ROWS)
                bits = mix(points.view(np.uint64))
                bands.append(mix((bits.reshape(-1, BANDS, BAND_ROWS) * powers).sum(2) + np.arange(BANDS, dtype=np.uint64)))
                sizes.append(np.bincount(row, minlength=len(part)))
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(sizes)), long_lists(bands)], ["n", "bands"])
    return F.arrow_udf(keys, "n long, bands array<long>")


def long_lists(parts: list[np.ndarray]) -> pa.Array:
    """The rows of unsigned matrices as lists of longs."""
    flat = pa.array(np.concatenate(parts).view(np.int64).ravel())
    return pa.FixedSizeListArray.from_arrays(flat, parts[0].shape[1]).cast(pa.list_(pa.int64()))


def sketch() -> Callable[..., Column]:
    """A function of a text column that gives a few hundred bits to compare texts by.

    The first longs have one bit of each of many signature components. In the
    others every shingle flips one bit, chosen by its hash; the second, third
    and so on of equal shingles count as different ones.
    """
    def sketches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        for column in columns:
            out = [np.zeros((0, (SKETCHED + FLIPPED) // 64), np.uint64)]
            for part in slices_by_bytes(column, 1 << 18):
                _, distinct, rows, counts = weighted(*hasher.shingles(*text_bytes(part), SHINGLE_WORDS))
                chosen = mix(signatures(distinct, rows, counts, len(part), SKETCHED).view(np.uint64))
                turn = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                place = mix(np.repeat(distinct, counts) + turn.astype(np.uint64) * np.uint64(BASE)) % np.uint64(FLIPPED)
                flips = np.bincount(np.repeat(rows, counts) * FLIPPED + place.astype(np.int64), minlength=len(part) * FLIPPED)
                bits = np.hstack([chosen, flips.reshape(-1, FLIPPED).astype(np.uint64)]) & np.uint64(1)
                out.append((bits.reshape(len(part), -1, 64) << np.arange(64, dtype=np.uint64)).sum(2))
            yield long_lists(out)
    return F.arrow_udf(sketches, "array<long>")


def may_overlap(a: str, b: str, shingles: Column, threshold: float) -> Column:
    """Whether two sketches can be those of texts of similarity ``threshold`` with ``shingles`` in total.

    Signature bits agree as often as they should, less six standard
    deviations, which one pair in a billion misses. Flipped bits never differ in more places than the shingles
    that only one text has, so these lose no pair; they are sharp for short texts.
    """
    def differing(start: int, end: int) -> Column:
        longs = [F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(start // 64, end // 64)]
        return sum(longs[1:], longs[0])
    unlike = (1 - threshold) / 2
    most = SKETCHED * unlike + 6 * (SKETCHED * unlike * (1 - unlike)) ** 0.5
    flips = differing(SKETCHED, SKETCHED + FLIPPED)
    return (differing(0, SKETCHED) <= most) & (flips <= (1 - threshold) / (1 + threshold) * shingles + 1e-6)


def overlap() -> Callable[..., Column]:
    """A function of two text columns that gives the weighted Jaccard similarity of their shingles."""
    def similarity(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        for a, b in columns:
            out, start = [np.zeros(0)], 0
            for part in slices_by_bytes(a):
                n = len(part)
                shingles = [hasher.shingles(*text_bytes(x), SHINGLE_WORDS) for x in (part, b[start:start + n])]
                (x, _, row, nx), (y, _, _, ny) = (weighted(*s) for s in shingles)
                _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
                common = np.bincount(row[i], np.minimum(nx[i], ny[j]), n)
                total = sum(np.bincount(r, minlength=n) for _, r in shingles)
                out.append(common / (total - common))
                start += n
            yield pa.array(np.concatenate(out))
    return F.arrow_udf(similarity, "double")


def classes(links: DataFrame) -> DataFrame:
    """The connected classes of ``links`` (a, b): each linked node with the least node of its class (node, root).

    Roots spread over links and are then looked up in turn, which halves the way to go in every step.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    roots = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).withColumn("root", F.least("node", "root"))
    roots, changed = stored(roots), True
    while changed:
        near = (both.join(roots, both["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near")))
        step = stored(roots.join(near, F.col("node") == F.col("a")).select("node", "root", F.least("root", "near").alias("next")))
        ahead = step.select(F.col("node").alias("next"), F.col("next").alias("last"))
        found = stored(step.join(ahead, "next").select("node", F.col("last").alias("root"), (F.col("root") != F.col("last")).alias("changed")))
        changed = not found.where("changed").isEmpty()
        roots = found.drop("changed")
    return roots


def linked(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Those of the distinct ``pairs`` (a, b) whose ``texts`` (node, text) overlap enough."""
    x = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    y = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(x, "a").join(y, "b").where(overlap()("text_a", "text_b") >= threshold).select("a", "b")


def text_classes(docs: DataFrame, threshold: float = SIMILARITY) -> tuple[DataFrame, DataFrame]:
    """Every row's key (doc_id, node: a hash of the text), and the root of every node in a class (node, root).

    The node of a null text is null. Texts without words are alike.
    """
    node = F.xxhash64("text")
    keyed = docs.select("doc_id", F.when(F.col("text").isNotNull(), node).alias("node"), "text")
    rows = stored(keyed.select("doc_id", "node", band_keys()("text").alias("of")))
    distinct = rows.where("node is not null").groupBy("node").agg(F.first("of").alias("of"))
    bands = distinct.select("node", "of.n", F.explode("of.bands").alias("band"))
    buckets = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(bands.join(buckets, "band"))
    met = members.groupBy("node").agg(F.sum("size").alias("met"))
    hubs = members.join(met, "node").groupBy("band").agg(F.max(F.struct("met", "node"))["node"].alias("hub"))
    members = stored(members.join(hubs, "band").select("band", "node", "n", "hub"))
    texts = stored(keyed.where("node is not null").select("node", "text")
                   .join(members.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]))
    pairs = members.where("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    links = stored(linked(pairs, texts, threshold))
    roots = classes(links)

    apart = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = apart.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    apart = apart.where("node <> hub").join(mixed.select("band"), "band", "left_semi")
    sketches = texts.join(apart.select("node").distinct(), "node", "left_semi").select("node", sketch()("text").alias("sketch"))
    apart = stored(apart.join(sketches, "node"))
    x, y = (apart.select("band", *[F.col(c).alias(f"{c}_{s}") for c in ("node", "n", "root", "sketch")]) for s in "ab")
    close = (F.least("n_a", "n_b") >= threshold * F.greatest("n_a", "n_b")) & (F.col("root_a") < F.col("root_b"))
    close = close & may_overlap("sketch_a", "sketch_b", F.col("n_a") + F.col("n_b"), threshold)
    pairs = x.join(y, "band").where(close).select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()
    more = stored(linked(pairs, texts, threshold))
    if not more.isEmpty():
        roots = classes(links.union(more))
    return rows.select("doc_id", "node"), roots


def document_classes(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Every row's class of near duplicates (doc_id, class_id: the least doc_id of the class).

    A row with a null text is a class of its own.
    """
    rows, roots = text_classes(docs, threshold)
    rows = rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return rows.join(least, "root", "left").select("doc_id", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"))


def one_of_each(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """The row with the least doc_id of each class, and every row with a null text.

    Of rows equal in doc_id and text, one stays.
    """
    rows, roots = text_classes(docs, threshold)
    rows = rows.where("node is not null").groupBy("doc_id", "node").agg(F.count("*").alias("times"))
    rows = rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "node")
    rows = stored(rows.withColumn("place", place))
    first = rows.groupBy("root").agg(F.min("place").alias("first"))
    judged = rows.join(first, "root").select("doc_id", "node", "times", (F.col("place") == F.col("first")).alias("stays"))
    gone = stored(judged.where("not stays or times > 1")).select(F.col("doc_id").alias("_id"), F.col("node").alias("_node"), "stays")
    keyed = docs.withColumn("_key", F.when(F.col("text").isNotNull(), F.xxhash64("text")))
    same = (F.col("_key") == F.col("_node")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    kept = keyed.join(gone, same, "left_anti")
    repeated = gone.where("stays")
    if not repeated.isEmpty():
        kept = kept.union(keyed.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "_key"]))
    return kept.drop("_key")
