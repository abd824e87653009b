"""Log-probabilities of texts by logistic context mixing, and by a unigram baseline.

The mixing model predicts a text bit by bit. For each order, it knows what
followed the last 1 to 5 bytes in all training texts. The orders' predictions
are mixed in the logistic domain by weights that a gate chooses (which bit it
is and how many orders know the context), and the mix is refined by a map of
how often such predictions came true. Weights and map are learned from all
training bytes, each predicted from the others.

A byte and the five before it make a key, and a byte's probability depends on
its key alone. How often each key occurs is a Spark table that grows with the
texts, and no two contexts share a count. The most frequent keys' probabilities
are at hand in every task; the others are joined. Null texts count as empty;
every text ends with an end symbol, so an empty text has a probability too.
A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import stored
from ledgerflow.llm.word_hashing import WordHasher, mix, slices_by_bytes, text_bytes

ORDERS = 5
#: Orders whose counts every task has at hand; longer contexts are dealt out by the last bytes.
SHORT_ORDERS = 2
#: About how many distinct keys a task works on.
KEYS_PER_TASK = 1 << 17
#: Most keys whose probability every task has at hand.
COMMON_KEYS = 1 << 20
#: How often all counted keys are gone over at most until the weights settle.
ROUNDS = 12
#: Which bit of a byte it is, and how many orders know the context.
GATES = 8 * (ORDERS + 1)
#: Cells of the refining map for each gate, by the mixed log-odds from -12 to 12.
CELLS = 25
#: The most frequent words, whose counts every task has at hand.
COMMON_WORDS = 1 << 16
SMOOTHING = 0.1


class Counts(NamedTuple):
    """Sorted keys of one order, and the sums of their counts before each and after the last."""
    keys: np.ndarray
    sums: np.ndarray


class MixingModel(NamedTuple):
    weights: np.ndarray
    refined: np.ndarray


def histories(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of every text, and its end: the byte and the five before it as one number; and the offsets."""
    end, nothing = (pa.scalar(x, pa.large_string()) for x in ("\0", ""))
    data, offsets = text_bytes(pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), end, nothing))
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint64)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    keys = data.copy()
    for back in range(1, ORDERS + 1):
        keys[back:] |= np.where(place[back:] >= back, data[:-back], np.uint64(0)) << np.uint64(8 * back)
    return keys.view(np.int64), offsets


def key_counts(texts: DataFrame) -> DataFrame:
    """How often each key occurs in ``texts`` (text): key, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch["text"], 1 << 22):
                keys, n = np.unique(histories(part)[0], return_counts=True)
                yield pa.RecordBatch.from_pydict({"key": keys, "n": n})
    return texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def of_order(keys: np.ndarray, order: int) -> np.ndarray:
    """Keys cut to a byte and the ``order`` bytes before it."""
    return keys & ((1 << 8 * (order + 1)) - 1)


def counts_of_order(keys: np.ndarray, n: np.ndarray, order: int) -> Counts:
    distinct, place = np.unique(of_order(keys, order), return_inverse=True)
    return Counts(distinct, np.append(0, np.bincount(place, n, len(distinct)).cumsum()))


def path_counts(keys: np.ndarray, orders: list[Counts]) -> np.ndarray:
    """How often the context of each key was followed by the first 0 to 8 bits of its byte, by order."""
    out = np.zeros((len(keys), len(orders), 9))
    for i, (known, sums) in enumerate(orders):
        for open_bits in range(9):
            first = of_order(keys, i + 1) >> open_bits << open_bits
            out[:, i, 8 - open_bits] = sums[np.searchsorted(known, first + (1 << open_bits))] - sums[np.searchsorted(known, first)]
    return out


def short_counts(counts: DataFrame) -> list[Counts]:
    """The counts of the ``SHORT_ORDERS``, which have few distinct keys in any amount of text."""
    key = F.col("key").bitwiseAND(F.lit((1 << 8 * (SHORT_ORDERS + 1)) - 1))
    rows = counts.groupBy(key.alias("key")).agg(F.sum("n").alias("n")).toArrow()
    return [counts_of_order(rows["key"].to_numpy(), rows["n"].to_numpy(), order) for order in range(1, SHORT_ORDERS + 1)]


def over_keys(wanted: DataFrame | None, counts: DataFrame, short: list[Counts], tasks: int,
              rows_of: Callable[[Iterator[tuple[np.ndarray, np.ndarray]]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """The rows that each task makes of its share of the distinct keys ``wanted`` (key; None: all counted ones) and their path counts."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [[batch[c].to_numpy(zero_copy_only=False) for c in ("key", "n", "wanted")] for batch in batches]
        if not rows:
            return
        keys, n, asked = map(np.concatenate, zip(*rows, strict=True))
        orders = [*short, *(counts_of_order(keys, n, order) for order in range(SHORT_ORDERS + 1, ORDERS + 1))]
        keys = np.sort(keys[asked])
        parts = (keys[i:i + 10_000] for i in range(0, len(keys), 10_000))
        yield from rows_of((part, path_counts(part, orders)) for part in parts)

    rows = counts.select("key", "n", F.lit(wanted is None).alias("wanted"))
    if wanted is not None:
        rows = rows.union(wanted.select("key", F.lit(0).cast("long"), F.lit(True)))
    # Keys with the same last bytes before them meet in one task, which thus knows all counts of the longer contexts.
    context = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * (SHORT_ORDERS + 1)) - 1))
    return rows.repartition(tasks, context).mapInArrow(work, schema)


def for_keys(wanted: DataFrame, counts: DataFrame, short: list[Counts], tasks: int,
             values: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """``values`` of the distinct keys ``wanted`` (key) and their path counts: key, values."""
    def rows_of(parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for keys, paths in parts:
            found = values(keys, paths).astype(np.float32)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), found.shape[1]).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([pa.array(keys), lists], ["key", "values"])
    return over_keys(wanted, counts, short, tasks, rows_of, "key long, values array<float>")


def bits_of(keys: np.ndarray) -> np.ndarray:
    return (keys[:, None] >> np.arange(7, -1, -1)) & 1


def bit_inputs(keys: np.ndarray, paths: np.ndarray, seen: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """For each key and each of the 8 bits of its byte: the orders' log-odds, and the gate.

    ``seen`` is how often the key's own place has been counted, which is taken off.
    """
    paths = np.maximum(paths - seen, 0).transpose(0, 2, 1)
    before, after = paths[:, :-1], paths[:, 1:]
    odds = np.log((after + 0.05) / (before - after + 0.05)) * (2 * bits_of(keys) - 1)[:, :, None]
    return odds, (before > 0.5).sum(2) * 8 + np.arange(8)


def predict(model: MixingModel, odds: np.ndarray, gate: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The chance of a 1 after mixing, the cell of the refining map, and the refined chance."""
    mixed = np.clip((odds * model.weights[gate]).sum(-1), -12, 12)
    p = 1 / (1 + np.exp(-mixed))
    cell = gate * CELLS + np.round(mixed + 12).astype(np.int64)
    return p, cell, np.clip((p + model.refined[cell]) / 2, 1e-6, 1 - 1e-6)


def gate_sums(model: MixingModel, keys: np.ndarray, paths: np.ndarray) -> np.ndarray:
    """Sums over all bytes that the keys stand for, a row per gate: the loss, its downward slope
    and its curvature by the weights, and for each cell how many bits were 1 and how many there were."""
    odds, gate = bit_inputs(keys, paths, seen=1)
    p, cell, _ = predict(model, odds, gate)
    bits, gate, cell, p, odds = bits_of(keys).ravel(), gate.ravel(), cell.ravel(), p.ravel(), odds.reshape(-1, ORDERS).T
    # The longest order's whole path is the key itself.
    times = np.repeat(paths[:, -1, 8], 8)
    slope, curve = times * (bits - p) * odds, times * p * (1 - p) * odds
    sums = [-times * np.log(np.where(bits == 1, p, 1 - p)), *slope, *(curve[i] * odds[j] for i in range(ORDERS) for j in range(ORDERS))]
    by_cell = [np.bincount(cell, x, GATES * CELLS).reshape(GATES, CELLS) for x in (times * bits, times)]
    return np.hstack([np.stack([np.bincount(gate, x, GATES) for x in sums], 1), *by_cell])


def fit_mixing(counts: DataFrame, short: list[Counts], tasks: int) -> MixingModel:
    """Learns weights and map from all bytes counted in ``counts`` (key, n), by Newton's method.

    A gate's step that makes its predictions worse is taken back and tried at a quarter of its length.
    """
    start = 1 / (1 + np.exp(-np.arange(-12.0, 13)))
    weights, step = np.full((GATES, ORDERS), 1 / ORDERS), np.zeros((GATES, ORDERS))
    total = counts.agg(F.sum("n")).first()[0]
    if not total:
        return MixingModel(weights, np.tile(start, GATES))
    # Tasks give whole numbers, whose sum is the same in any order.
    scale = 2.0 ** 45 / total

    def sums_with(model: MixingModel) -> np.ndarray:
        def rows_of(parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
            sums = sum(gate_sums(model, *part) for part in parts).ravel()
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(sums)), "part": np.round(sums * scale).astype(np.int64)})
        sums = over_keys(None, counts, short, tasks, rows_of, "place long, part long").groupBy("place").agg(F.sum("part").alias("sum"))
        return sums.toArrow().sort_by("place")["sum"].to_numpy().reshape(GATES, -1) / scale

    best = None
    for _ in range(ROUNDS):
        found = sums_with(MixingModel(weights + step, np.tile(start, GATES)))
        better = np.full(GATES, True) if best is None else found[:, 0] < best[:, 0]
        weights = np.where(better[:, None], weights + step, weights)
        best = found if best is None else np.where(better[:, None], found, best)
        slope, curve = best[:, 1:ORDERS + 1], best[:, ORDERS + 1:-2 * CELLS].reshape(GATES, ORDERS, ORDERS)
        newton = np.linalg.solve(curve + np.eye(ORDERS), slope[:, :, None])[:, :, 0]
        step = np.where(better[:, None], newton, step / 4)
        # Half of slope times step is about what the next step gains.
        if (slope * newton).sum() / 2 < 1e-5 * best[:, 0].sum():
            break
    ones, hits = best[:, -2 * CELLS:-CELLS], best[:, -CELLS:]
    return MixingModel(weights, ((ones + 50 * start) / (hits + 50)).ravel())


def log10_chances(model: MixingModel) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of keys and their path counts that gives the log10 probability of each key's byte."""
    def chances(keys: np.ndarray, paths: np.ndarray) -> np.ndarray:
        one = predict(model, *bit_inputs(keys, paths))[2]
        return np.log10(np.where(bits_of(keys) == 1, one, 1 - one)).sum(1, keepdims=True)
    return chances


class CommonKeys:
    """Looks up the values of keys, which come with the most important last."""
    SLOT_BITS = 22

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = np.full(1 << self.SLOT_BITS, -1), np.zeros(1 << self.SLOT_BITS, np.float32)
        slot = self.slots(keys)
        self.keys[slot] = keys
        won = self.keys[slot] == keys
        self.values[slot[won]] = values[won]
        order = keys[~won].argsort()
        # The last one is larger than any key.
        self.other_keys, self.other_values = np.append(keys[~won][order], 1 << 62), np.append(values[~won][order], 0)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.view(np.uint64)) >> np.uint64(64 - self.SLOT_BITS)).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key's value, or 0, and whether it is known."""
        slot = self.slots(keys)
        known = self.keys[slot] == keys
        out = np.where(known, self.values[slot], 0).astype(float)
        others = np.flatnonzero(~known)
        place = np.searchsorted(self.other_keys, keys[others])
        known[others] = self.other_keys[place] == keys[others]
        out[others] = np.where(known[others], self.other_values[place], 0)
        return out, known


def common_keys(counts: DataFrame) -> DataFrame:
    """The most frequent keys of ``counts``, ``COMMON_KEYS`` at most; equally frequent ones all or none."""
    least = None
    sizes = counts.groupBy("n").agg(F.count("*").alias("keys")).toArrow().sort_by([("n", "descending")])
    fits = sizes["keys"].to_numpy().cumsum() <= COMMON_KEYS
    if fits.any():
        least = int(sizes["n"].to_numpy()[fits][-1])
    return counts.where(F.col("n") >= F.lit(least))


#: Stands for the end of a text among the hashes of words.
END = np.uint64(1)


def word_totals(texts: DataFrame) -> DataFrame:
    """How often each word, and the end, occurs in ``texts`` (text): word (a 64-bit hash), n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=True)
        for batch in batches:
            for part in slices_by_bytes(batch["text"], 1 << 24):
                words = np.append(hasher.hash_words(*text_bytes(part))[0], np.full(len(part), END))
                distinct, n = np.unique(words, return_counts=True)
                yield pa.RecordBatch.from_pydict({"word": distinct.view(np.int64), "n": n})
    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Adds n_tokens, n_known, train_tokens, base_score and score to ``docs`` (text), learning from ``training`` (text).

    Common words and keys are looked up in each task; all others are joined with their counts.
    """
    counts = stored(key_counts(training))
    tasks, short = counts.count() // KEYS_PER_TASK + 1, short_counts(counts)
    chances = log10_chances(fit_mixing(counts, short, tasks))
    at_hand = common_keys(counts)
    found = for_keys(at_hand, counts, short, tasks, chances).toArrow().sort_by("key")
    turn = at_hand.toArrow().sort_by("key")["n"].to_numpy().argsort(kind="stable")
    keys, values = found["key"].to_numpy()[turn], found["values"].combine_chunks().flatten().to_numpy()[turn]
    totals = stored(word_totals(training))
    n_all, n_distinct = totals.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = totals.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).collect()
    words = np.array([r["word"] for r in common], np.int64).view(np.uint64)
    order = words.argsort()
    words, times = np.append(words[order], np.uint64(0xFFFFFFFFFFFFFFFF)), np.append(np.array([r["n"] for r in common], float)[order], 0)
    everything = n_all + SMOOTHING * (n_distinct + 1)
    logs = np.log10((times + SMOOTHING) / everything)
    columns = docs.drop("text").columns
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.drop("text").schema]
                       + ["n_tokens long", "_known long", "_base double", "_score double", "_rare array<long>", "_keys array<long>"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, common = WordHasher(lower=True), CommonKeys(keys, values)

        def lists(values: np.ndarray, by: np.ndarray, n: int) -> pa.Array:
            """The values of each of ``n`` rows."""
            starts = np.append(0, np.bincount(by, minlength=n).cumsum())
            return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values[by.argsort(kind="stable")]))

        for batch in batches:
            start = 0
            for part in slices_by_bytes(batch["text"]):
                hashes, rows = hasher.hash_words(*text_bytes(part))
                row = np.append(np.repeat(np.arange(len(part)), np.diff(rows)), np.arange(len(part)))
                hashes = np.append(hashes, np.full(len(part), END))
                place = np.searchsorted(words[:-1], hashes)
                found = (words[place] == hashes) & (times[place] > 0)
                every, ends = histories(part)
                logs_of, near = common.find(every)
                far = np.flatnonzero(~near)
                new = [np.bincount(row, minlength=len(part)), np.bincount(row[found], minlength=len(part)),
                       np.bincount(row[found], logs[place[found]], len(part)).astype(float), np.add.reduceat(logs_of, ends[:-1]),
                       lists(hashes[~found].view(np.int64), row[~found], len(part)),
                       lists(every[far], np.searchsorted(ends, far, "right") - 1, len(part))]
                kept = [batch[c][start:start + len(part)] for c in columns]
                yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, new[:4]), *new[4:]],
                                                 [*columns, "n_tokens", "_known", "_base", "_score", "_rare", "_keys"])
                start += len(part)

    scored = stored(docs.select(*columns, "text").mapInArrow(score, schema).withColumn("_row", F.monotonically_increasing_id()))
    rare = scored.select("_row", F.explode("_rare").alias("word")).join(totals, "word", "left")
    sums = rare.groupBy("_row").agg(F.count("n").alias("_more"), F.sum(
        F.log10((F.coalesce("n", F.lit(0)) + SMOOTHING) / everything)).alias("_logs"))
    far = scored.select("_row", F.explode("_keys").alias("key"))
    more = (far.join(for_keys(far.select("key").distinct(), counts, short, tasks, chances), "key")
            .groupBy("_row").agg(F.sum(F.get("values", F.lit(0))).alias("_more_score")))
    return (scored.drop("_rare", "_keys").join(sums, "_row", "left").join(more, "_row", "left")
            .withColumn("score", F.col("_score") + F.coalesce("_more_score", F.lit(0.0)))
            .withColumn("n_known", F.col("_known") + F.coalesce("_more", F.lit(0)))
            .withColumn("train_tokens", F.lit(n_all).cast("long"))
            .withColumn("base_score", F.col("_base") + F.coalesce("_logs", F.lit(0.0)))
            .select(*columns, "n_tokens", "n_known", "train_tokens", "base_score", "score"))
