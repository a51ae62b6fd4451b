"""Language-model scores from a log-frequency Bloom filter.

All training documents' words and word pairs are counted. A count is
quantised to its power of two, and an n-gram enters the filter once for each
power up to its own. To read a count back, the filter is asked for the first
power, the second and so on until one is missing. The filter grows with the
number of n-grams. It is cut by their hash into slices of a fixed size, and a
worker holds one slice at a time while it reads many texts' counts from it.
A token's probability is a mix of its share after the word before it and of
its share of all tokens.

Beside it stands an exact word model. The most frequent words' counts are sent
to the workers, up to HEAD_WORDS; all other words are joined with their counts.

Defined cases: a null or empty text is the end token alone; without training
documents every word is unknown; repeated rows count as documents of their
own; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm.frames import emit, stored, table, without
from ledgerlens.llm.words import Words, chunks, mix

HEAD_WORDS = 1_000_000
FILTER_WORDS = 1 << 22
ENTRIES_PER_WORD = 8
POWERS = 48
PAIR_SHARE = 0.3
COUNT_AT_ONCE = 3_000_000
PROBE_AT_ONCE = 4_000_000
PROBE_BLOCK = 1 << 18

_END = np.uint64(0x2545F4914F6CDD1D)
SCORES = "n_tokens long, n_known long, base_score double, score double"


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, word hash, hash of the pair with the word before) per token; a text ends with the end token.

    Word hashes are even and pair hashes odd, so that one table holds both.
    """
    word = np.insert(words.hashes(lower=True), words.first[1:], _END) & ~np.uint64(1)
    text = np.repeat(np.arange(len(words.counts)), words.counts + 1)
    before = np.roll(word, 1)  # each text, the first too, begins after an end token
    pair = mix(before * np.uint64(0x9E3779B97F4A7C15) + word) | np.uint64(1)
    return text, word, pair


def count_ngrams(docs: DataFrame) -> DataFrame:
    """gram and n for every word and word pair."""

    def compute(batch: pa.RecordBatch) -> Iterator[list]:
        held: list[np.ndarray] = []
        for _, stop, words in chunks(batch["text"]):
            held += _tokens(words)[1:]
            if sum(map(len, held)) > COUNT_AT_ONCE or stop == batch.num_rows:
                grams, n = np.unique(np.concatenate(held), return_counts=True)
                held = []
                yield [grams.view(np.int64), n]

    counted = emit(docs.select("text"), "gram long, n long", compute).groupBy("gram").agg(F.sum("n").alias("n"))
    return stored(counted, "ngram-counts")


def _places(grams: np.ndarray, power: int, filter_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Where an n-gram's entry for a power lies in its slice: a word of the slice, and three bits in it."""
    item = mix(grams + np.uint64(power * 0x632BE59BD9B4E019 % 2**64))
    one = np.uint64(1)
    bits = (one << (item & np.uint64(63))) | (one << ((item >> np.uint64(6)) & np.uint64(63))) | (one << ((item >> np.uint64(12)) & np.uint64(63)))
    return (item >> np.uint64(32)) & np.uint64(filter_words - 1), bits


def _slice_of(grams: np.ndarray, slices: int) -> np.ndarray:
    return ((grams >> np.uint64(1)) % np.uint64(slices)).astype(np.int32)


def build_filter(counts: DataFrame, entries: int, filter_words: int) -> list[Broadcast]:
    """The slices of the filter, each of filter_words (a power of two) 64-bit words, sent to the workers."""
    slices = max(1, math.ceil(entries / (ENTRIES_PER_WORD * filter_words)))

    def compute(batch: pa.RecordBatch) -> Iterator[list]:
        grams = batch["gram"].to_numpy().view(np.uint64)
        part, top = _slice_of(grams, slices), np.log2(batch["n"].to_numpy()).astype(int)
        for power in range(int(top.max(initial=-1)) + 1):
            at, bits = _places(grams[top >= power], power, filter_words)
            yield [part[top >= power], at.astype(np.int32), bits.view(np.int64)]

    found = emit(counts, "slice int, at int, bits long", compute).groupBy("slice", "at").agg(F.bit_or("bits").alias("bits"))
    found, out = stored(found, "ngram-filter"), []
    for i in range(slices):
        own = found.where(F.col("slice") == i).select("at", "bits").toArrow()
        bits = np.zeros(filter_words, dtype=np.uint64)
        bits[own["at"].to_numpy()] = own["bits"].to_numpy().view(np.uint64)
        out.append(counts.sparkSession.sparkContext.broadcast(bits))
    return out


def quantised(slices: list[Broadcast], grams: np.ndarray) -> np.ndarray:
    """The middle of each n-gram's power of two, or 0 if the filter doesn't have it.

    A slice is read once for all n-grams, but asked for a block of them at a
    time: what it takes to work out their places is several times their size.
    """
    out, part = np.zeros(len(grams)), _slice_of(grams, len(slices))
    for i, one in enumerate(slices):
        # A broadcast's value stays in memory once read, so of several slices each is read anew.
        bits = one.value if len(slices) == 1 else one.load_from_path(one._path)
        own = np.flatnonzero(part == i)
        for start in range(0, len(own), PROBE_BLOCK):
            left = own[start : start + PROBE_BLOCK]
            for power in range(POWERS):
                at, wanted = _places(grams[left], power, len(bits))
                left = left[bits[at] & wanted == wanted]
                if not len(left):
                    break
                out[left] = 1.4 * 2**power if power else 1
    return out


class Tokens(NamedTuple):
    """The tokens of some texts: text, place among the distinct words, and hash of the pair with the word before."""

    text: np.ndarray
    distinct: np.ndarray
    of: np.ndarray
    pair: np.ndarray


class NgramModel:
    """What workers need to score a text."""

    def __init__(self, counts: DataFrame):
        words = counts.where("gram & 1 = 0")
        power = F.floor(F.log2("n")).cast("int")
        sizes = {(r["power"], r["pair"]): (r["grams"], r["total"]) for r in self._sizes(counts, power)}
        self.total = sum(total for (_, pair), (_, total) in sizes.items() if not pair)
        self.distinct = sum(grams for (_, pair), (grams, _) in sizes.items() if not pair)
        self.entries = sum((power + 1) * grams for (power, _), (grams, _) in sizes.items())
        head = POWERS
        while head and sum(g for (p, pair), (g, _) in sizes.items() if not pair and p >= head - 1) <= HEAD_WORDS:
            head -= 1
        known = words.where(power >= head).toArrow()
        order = np.argsort(known["gram"].to_numpy().view(np.uint64))
        self.words = known["gram"].to_numpy().view(np.uint64)[order]
        self.counts = known["n"].to_numpy()[order]

    @staticmethod
    def _sizes(counts: DataFrame, power: F.Column) -> list:
        by = counts.groupBy(power.alias("power"), (F.expr("gram & 1") == 1).alias("pair"))
        return by.agg(F.count(F.lit(1)).alias("grams"), F.sum("n").alias("total")).collect()

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.5) / (self.total + 0.5 * (self.distinct + 1)))

    def score(self, texts: int, tokens: Tokens, about: np.ndarray, pairs: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
        """Per text: tokens, known ones, base and model score so far; and the words whose counts are not here.

        about and pairs are the filter's counts of the distinct words and of
        each token's pair. The words come as text, word and how often it stands there.
        """
        text, distinct, of, _ = tokens
        at = np.minimum(np.searchsorted(self.words, distinct), max(0, len(self.words) - 1))
        here = self.words[at] == distinct if len(self.words) else np.zeros(len(distinct), dtype=bool)
        base = np.where(here, self.base(self.counts[at] if len(self.words) else 0), 0.0)
        single = np.minimum(1, 10 ** self.base(about))[of]
        before = np.roll(about[of], 1)
        before[np.flatnonzero(np.r_[True, text[1:] != text[:-1]])] = about[distinct == (_END & ~np.uint64(1))]
        pairs = np.minimum(pairs, before)
        model = np.log10(PAIR_SHARE * pairs / np.maximum(before, 1) + (1 - PAIR_SHARE) * single)
        sums = [np.bincount(text, x, texts) for x in (np.ones(len(text)), here[of], base[of], model)]
        away = ~here[of]
        keys, n = np.unique(text[away] * len(distinct) + of[away], return_counts=True)
        return sums, keys // len(distinct), distinct[keys % len(distinct)], n


def score(docs: DataFrame, training: DataFrame, filter_words: int = FILTER_WORDS) -> DataFrame:
    """docs without text, with n_tokens, n_known, train_tokens, base_score and score."""
    counts = count_ngrams(training)
    model = NgramModel(counts)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    slices = build_filter(counts, model.entries, filter_words)
    rows = without(docs, ["n_tokens", "n_known", "train_tokens", "base_score", "score", "_row", "_away"])
    others = [f for f in rows.schema.fields if f.name != "text"]
    new = StructType.fromDDL(f"{SCORES}, _row long, _away array<struct<gram: long, times: long>>").fields

    def scored_parts(held: list[tuple[pa.RecordBatch, Tokens]], row: int) -> Iterator[pa.RecordBatch]:
        grams = [x for _, own in held for x in (own.distinct, own.pair)]
        about = np.split(quantised(slices, np.concatenate(grams)), np.cumsum([len(x) for x in grams])[:-1])
        for (batch, own), singles, pairs in zip(held, about[::2], about[1::2]):
            texts = batch.num_rows
            (tokens, known, base, total), text, gram, n = shared.value.score(texts, own, singles, pairs)
            away = pa.StructArray.from_arrays([pa.array(gram.view(np.int64)), pa.array(n)], names=["gram", "times"])
            ends = np.searchsorted(text, np.arange(texts + 1)).astype(np.int32)
            part = [c for c, name in zip(batch.columns, batch.schema.names) if name != "text"]
            part += [pa.array(tokens.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(base), pa.array(total)]
            part += [pa.array(np.arange(row, row + texts)), pa.ListArray.from_arrays(pa.array(ends), away)]
            yield pa.RecordBatch.from_arrays(part, names=[f.name for f in (*others, *new)])
            row += texts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, held, size = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            for start, stop, words in chunks(batch["text"]):
                text, word, pair = _tokens(words)
                held.append((batch.slice(start, stop - start), Tokens(text, *np.unique(word, return_inverse=True), pair)))
                size += len(pair)
                if size > PROBE_AT_ONCE:
                    yield from scored_parts(held, row)
                    row, held, size = row + sum(b.num_rows for b, _ in held), [], 0
        if held:
            yield from scored_parts(held, row)

    scored = stored(rows.mapInArrow(run, StructType([*others, *new])), "model-scores")
    away = scored.select("_row", F.inline("_away")).join(counts, "gram", "left")
    n, size = F.coalesce("n", F.lit(0)), math.log10(model.total + 0.5 * (model.distinct + 1))
    away = away.groupBy("_row").agg(
        F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("_known"),
        F.sum(F.col("times") * (F.log10(n + 0.5) - size)).alias("_base"),
    )
    added = {
        "n_known": F.col("n_known") + F.coalesce("_known", F.lit(0)),
        "base_score": F.col("base_score") + F.coalesce("_base", F.lit(0.0)),
        "train_tokens": F.lit(model.total).cast("long"),
    }
    return scored.drop("_away").join(away, "_row", "left").withColumns(added).drop("_row", "_known", "_base")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is, by a model of four fifths of them."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    scored = score(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
