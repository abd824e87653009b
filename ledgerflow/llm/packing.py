"""Tokenizing texts and packing them into full training sequences.

Packing is by minimum bin slack: for each sequence, subset sums held as bits of
an integer find the combination of available pieces that fills it best, and
these pieces are taken away. Only lengths matter for that, so the plan works on
the number of pieces of each length and repeats a combination as often as the
pieces allow. Its size depends on the length of a sequence, not on the corpus.

A null text counts as empty and has one piece with the end token alone.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import sum_before

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
CACHED_WORDS = 200_000


def token_pieces(tokenizer_file: str, sequence: int = SEQUENCE_TOKENS, end: int = END_TOKEN) -> Callable[..., Column]:
    """A function of a text column that gives the pieces of its token ids, with the end token.

    Each piece has start (ids before it in its document), length and ids (32-bit
    little-endian). Texts of more than ``sequence`` ids are cut into pieces of
    that length, of which the first may be shorter. A byte-level tokenizer always
    begins a token at white space after a word, and where a run of letters ends
    in ASCII, so texts are split there, and each part is encoded once in a task
    and looked up afterwards. A text with other than ASCII white space, or with
    one of the tokenizer's added tokens, is encoded as a whole.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    added = [re.escape(t["content"]) for t in json.loads(definition).get("added_tokens", [])]

    def pieces(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers
        tokenizer = Tokenizer.from_str(definition)
        letters = r" ?[A-Za-zÀ-ÖØ-öø-ÿ]++(?![^\x00-\x7f])"
        is_word = re.compile(letters).fullmatch
        find = re.compile(letters + r"|[ \t-\r]*[^ \t-\r]+|[ \t-\r]+").findall
        model = tokenizer.model
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        visible = {i: as_bytes(chr(i))[0][0] for i in (32, *range(65, 256)) if is_word("a" + chr(i)) or i == 32}
        undivided = re.compile("|".join([r"[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]", *added])).search
        cache: dict[str, bytes] = {}

        def encode(text: str) -> bytes:
            if is_word(text):
                found = [t.id for t in model.tokenize(text.translate(visible))]
            else:
                found = tokenizer.encode(text, add_special_tokens=False).ids
            return array("I", found).tobytes()

        def ids(text: str) -> bytes:
            if undivided(text):
                return encode(text)
            parts = find(text)
            try:
                return b"".join([cache[x] for x in parts])
            except KeyError:
                if len(cache) > CACHED_WORDS:
                    # The words met first are mostly the frequent ones.
                    for x in list(islice(cache, CACHED_WORDS // 2, None)):
                        del cache[x]
                new = [x for x in set(parts) if x not in cache]
                cache.update(zip(new, map(encode, new), strict=True))
                out = b"".join([cache[x] for x in parts])
                for x in new:
                    if len(x) > 100:
                        del cache[x]
                return out

        last = array("I", [end]).tobytes()
        for column in columns:
            counts, starts, lengths, values = [0], [], [], []
            for text in column.to_pylist():
                data = ids(text or "") + last
                n = len(data) // 4
                cuts = [0, *range(n % sequence or sequence, n + 1, sequence)]
                counts.append(len(cuts) - 1)
                for a, b in zip(cuts, cuts[1:]):
                    starts.append(a)
                    lengths.append(b - a)
                    values.append(data[4 * a:4 * b])
            items = pa.StructArray.from_arrays(
                [pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(values, pa.binary())],
                ["start", "length", "ids"])
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), items)

    return F.arrow_udf(pieces, "array<struct<start: long, length: long, ids: binary>>")


class Slot(NamedTuple):
    """A run of sequences that each hold a piece of one length at the same offset."""
    length: int
    first_piece: int
    times: int
    first_sequence: int
    offset: int


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """Available lengths with the largest sum of at most ``room``; longer ones are tried first."""
    reach, states = 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted((x for x, n in counts.items() if n and x <= room), reverse=True):
        before, left, step = reach, min(counts[length], room // length), 1
        while left:
            take = min(step, left)
            reach |= (reach << (take * length)) & mask
            left, step = left - take, step * 2
        states.append((length, before))
        if reach >> room:
            break
    rest, out = reach.bit_length() - 1, []
    for length, before in reversed(states):
        while not before >> rest & 1:
            out.append(length)
            rest -= length
    return out


def plan_sequences(counts: dict[int, int], sequence: int = SEQUENCE_TOKENS) -> list[Slot]:
    """Puts all pieces, given as the number of each length, into sequences of minimum slack.

    Every sequence starts with the longest piece left.
    """
    counts = {int(x): int(n) for x, n in counts.items() if n}
    used = dict.fromkeys(counts, 0)
    slots, sequences = [], 0
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        pieces = [longest, *fullest(counts, sequence - longest)]
        counts[longest] += 1
        times = min(counts[x] // pieces.count(x) for x in set(pieces))
        offset = 0
        for length in pieces:
            slots.append(Slot(length, used[length], times, sequences, offset))
            used[length] += times
            counts[length] -= times
            offset += length
        sequences += times
        counts = {x: n for x, n in counts.items() if n}
    return slots


def pack(pieces: DataFrame, order: list[str], sequence: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds sequence_id and offset to every piece (a ``length`` column and the columns of ``order``).

    Pieces of one length are numbered in a fixed random order. ``pieces`` is
    read several times; store it first.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = pieces.sparkSession.createDataFrame(
        plan_sequences(counts, sequence), "length long, first_piece long, times long, first_sequence long, offset long")
    turn = F.col("_place") - F.col("first_piece")
    numbered = sum_before(pieces, ["length"], order, F.lit(1), "_place")
    return (numbered.join(F.broadcast(slots), (numbered["length"] == slots["length"]) & turn.between(0, F.col("times") - 1))
            .drop(slots["length"]).withColumn("sequence_id", F.col("first_sequence") + turn)
            .drop("_place", "first_piece", "times", "first_sequence"))
