"""Language identification with words first and character n-grams for unseen words.

A word seen in training scores its log frequency in each language. For an
unseen word the longest character n-grams that training knows stand in, by
their mean; a word without any is left out. The language with the best mean
over all words of the text wins, and ties go to the name that sorts first.

A text without letters, or null, has language ``und`` and score 0. So does
every text if there was nothing to learn from.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: About how many texts of each language the model is learned from at most.
TEXTS_PER_LANGUAGE = 4000
LONGEST_GRAM = 5
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    units: list[str]
    scores: np.ndarray


def word_counts(texts: DataFrame) -> DataFrame:
    """Counts of lower-case words by language (lang, word, n) of ``texts`` (lang, text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                counts[lang].update(re.findall(r"[^\W\d_]+", text.lower()))
        for lang, words in counts.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(words), "word": list(words), "n": list(words.values())})
    return (texts.mapInArrow(count, "lang string, word string, n long")
            .groupBy("lang", "word").agg(F.sum("n").alias("n")))


def unit_counts(words: DataFrame) -> DataFrame:
    """Counts (lang, size, unit, n) of the words of ``words`` (lang, word, n), with size 0, and of all their n-grams."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for lang, word, n in zip(*(batch[c].to_pylist() for c in ("lang", "word", "n")), strict=True):
                counts[lang, 0, word] += n
                for size in range(1, LONGEST_GRAM + 1):
                    for gram in ngrams(word, size):
                        counts[lang, size, gram] += n
            langs, sizes, units = zip(*counts, strict=True) if counts else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(sizes, pa.int32()), pa.array(units, pa.string()),
                                              pa.array(counts.values(), pa.int64())], ["lang", "size", "unit", "n"])
    return (words.mapInArrow(count, "lang string, size int, unit string, n long")
            .groupBy("lang", "size", "unit").agg(F.sum("n").alias("n")))


def learn(texts: DataFrame) -> LanguageModel:
    """Learns from ``texts`` (lang, text), of which rows with a null are left out.

    A language with more than ``TEXTS_PER_LANGUAGE`` texts is learned from
    about as many, chosen by a hash of the text. All their words are kept, and
    all n-grams that occur twice or more.
    """
    texts = texts.where("lang is not null and text is not null").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], [], np.zeros((0, 0)))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, TEXTS_PER_LANGUAGE / n))])
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    found = unit_counts(word_counts(texts.where(chance < share[F.col("lang")]))).toArrow()
    languages = sorted(sizes)
    units, scores = [], []
    for size in range(LONGEST_GRAM + 1):
        rows = found.filter(pc.equal(found["size"], size))
        names = rows["unit"].combine_chunks().dictionary_encode()
        counts = np.zeros((len(names.dictionary), len(languages)))
        counts[names.indices, pc.index_in(rows["lang"], pa.array(languages))] = rows["n"]
        kept = counts.sum(1) > min(size, 1)
        # An n-gram is told from a word by the blank in front of it.
        units += [" " * min(size, 1) + unit for unit in names.dictionary.filter(pa.array(kept)).to_pylist()]
        scores.append(log_frequencies(counts)[kept])
    return LanguageModel(languages, units, np.concatenate(scores).astype(np.float32))


def log_frequencies(counts: np.ndarray) -> np.ndarray:
    """Log10 of each count's share in its column.

    Unseen ones count as half of one in the largest column, so that a language
    with few texts gains nothing from what it has not seen.
    """
    sums = np.maximum(counts.sum(0), 1)
    return np.log10(np.where(counts > 0, counts / sums, 0.5 / sums.max()))


def ngrams(word: str, size: int) -> list[str]:
    """Character n-grams of a word with marked ends."""
    word = f"<{word}>"
    return [word[i:i + size] for i in range(len(word) - size + 1)]


def identifier(model: LanguageModel) -> Callable[..., Column]:
    """A function of a text column that gives (language, score), the score being 0 to 1."""
    def identify(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        find = re.compile(r"[^\W\d_]+").findall
        places = dict(zip(model.units, range(len(model.units)), strict=True))
        # Room for unseen words; the last row stands for words without any known n-gram.
        scores = np.vstack([model.scores, np.zeros((1 << 17, len(model.languages)), np.float32)])
        known, nothing = len(model.units), len(scores) - 1
        fresh: dict[str, int] = {}

        def backed_off(word: str) -> int:
            if len(fresh) + 1 >= 1 << 17:
                fresh.clear()
            for size in range(LONGEST_GRAM, 0, -1):
                found = [places[g] for g in (" " + g for g in ngrams(word, size)) if g in places]
                if found:
                    at = fresh[word] = known + len(fresh)
                    scores[at] = scores[found].mean(0)
                    return at
            return nothing

        def place(word: str) -> int:
            at = places.get(word)
            if at is None:
                at = fresh.get(word)
            return backed_off(word) if at is None else at

        def judge(text: str | None) -> tuple[str, float]:
            if not model.languages or not text or not any(map(str.isalpha, text)):
                return UNDETERMINED, 0.0
            total, n = np.zeros(len(model.languages)), 0
            words = find(text.lower())
            for i in range(0, len(words), 1 << 16):
                at = np.fromiter(map(place, words[i:i + (1 << 16)]), np.int64)
                at = at[at != nothing]
                total, n = total + scores[at].sum(0), n + len(at)
            chance = 10.0 ** (total / max(n, 1) - (total / max(n, 1)).max())
            best = int(chance.argmax())
            return model.languages[best], float(chance[best] / chance.sum())

        for column in columns:
            names, certain = zip(*map(judge, column.to_pylist()), strict=True) if len(column) else ((), ())
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(certain, pa.float64())], ["lang", "score"])
    return F.arrow_udf(identify, "lang string, score double")


def in_known_languages(docs: DataFrame, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the languages of the ``lang`` column,
    with a score of ``least`` or more."""
    return docs.where(identifier(learn(docs))("text")["score"] >= least)
