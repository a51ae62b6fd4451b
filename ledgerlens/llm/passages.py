"""Repeated passages: runs of words that also stand elsewhere are cut out, down to MIN_WORDS words.

Seeds are winnowed: of all SEED_WORDS-word runs in a stretch of MIN_WORDS words
the one with the smallest hash is its seed, so equal stretches have equal
seeds in the same place. Seeds that occur once can't be part of a repeat. A
seed that occurs again is extended both ways. If the text around it is the
same at all its places, the whole surroundings are one match; otherwise each
stretch around it is matched by itself. Overlapping matches join to the
maximal repeats. No pairs of places are formed, so a passage that a
third of all documents share costs one row per place.

Defined cases: a null or short text keeps all its words; of repeated rows each
is a repeat of the other; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.frames import add_columns, emit, hash_filter, in_filter, may_meet, stored, table, without
from ledgerlens.llm.words import Runs, Words, chunks, windows

MIN_WORDS = 35
SEED_WORDS = 8


def _leftmost_least(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest of each width consecutive values, the first of equal ones."""
    at, have = np.arange(len(values)), 1
    while have < width:
        step = min(have, width - have)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        have += step
    return at


def _seeds(words: Words, min_words: int) -> tuple[np.ndarray, ...]:
    """Seeds in order: text, hash, first stretch that has it, last such stretch, hash of all their words; and Runs.

    A stretch is given by its first word.
    """
    hashes = words.hashes()
    runs = Runs(hashes)
    if len(hashes) < min_words:
        none = np.zeros(0, dtype=np.int64)
        return none, none.astype(np.uint64), none, none, none.astype(np.uint64), runs
    grams = windows(hashes, SEED_WORDS)
    seed = _leftmost_least(grams, min_words - SEED_WORDS + 1)
    owner = words.text_of_word()
    start = np.flatnonzero(owner[min_words - 1 :] == owner[: len(seed)])
    seed = seed[start]
    first = np.flatnonzero(np.r_[True, seed[1:] != seed[:-1]][: len(seed)])
    last = np.r_[first[1:], len(seed)][: len(first)] - 1
    around = runs.hash(start[first], start[last] + min_words)
    return owner[start[first]], grams[seed[first]], start[first], start[last], around, runs


def _keys() -> tuple[F.Column, F.Column]:
    """Two hashes that only equal documents share."""
    return F.xxhash64("doc_id", F.lit(7)).alias("key1"), F.xxhash64("text").alias("key2")


def repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """key1, key2 and spans per document with repeats: [first word, word after the last] of each match."""

    def find(batch: pa.RecordBatch) -> Iterator[list]:
        for _, _, words in chunks(batch["text"]):
            _, seed, _, _, around, _ = _seeds(words, min_words)
            yield [seed.view(np.int64), around.view(np.int64)]

    seeds = emit(docs.select("text"), "hash long, around long", find).groupBy("hash")
    seeds = seeds.agg(F.min("around").alias("a"), F.max("around").alias("b"), F.count(F.lit(1)).alias("n"))
    again, varied = hash_filter(seeds.where("n > 1"), F.lit(True), F.col("a") != F.col("b"))

    def extend(batch: pa.RecordBatch) -> Iterator[list]:
        key1, key2 = (batch[c].to_numpy() for c in ("key1", "key2"))
        for row, _, words in chunks(batch["text"]):
            text, seed, first, last, around, runs = _seeds(words, min_words)
            shared, single = in_filter(again.value, seed), in_filter(varied.value, seed)
            whole, parts = np.flatnonzero(shared & ~single), np.flatnonzero(shared & single)
            count = last[parts] - first[parts] + 1
            part = np.repeat(parts, count)
            start = first[part] + np.arange(len(part)) - np.repeat(np.cumsum(count) - count, count)
            match = np.r_[around[whole], runs.hash(start, start + min_words)]
            owner = np.r_[text[whole], text[part]]
            begin, end = np.r_[first[whole], start], np.r_[last[whole], start] + min_words
            begin, end = begin - words.first[owner], end - words.first[owner]
            yield [key1[row + owner], key2[row + owner], match.view(np.int64), begin.astype(np.int32), end.astype(np.int32)]

    places = emit(docs.select(*_keys(), "text"), "key1 long, key2 long, match long, begin int, end int", extend)
    places = stored(places, "passage-places")
    again.destroy()
    varied.destroy()
    repeated = places.groupBy("match").count().where("count > 1").select("match")
    places = places.join(repeated, "match", "left_semi")
    return places.groupBy("key1", "key2").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))


def _cut(words: Words, covered: np.ndarray, text: int) -> bytes:
    """The text without its covered words; white space between the others stays."""
    low, high = words.first[text], words.first[text + 1]
    at, end = words.text_at[text], words.text_at[text + 1]
    change = np.diff(np.r_[0, covered[low:high], 0])
    out = []
    for begin, stop in zip(low + np.flatnonzero(change == 1), low + np.flatnonzero(change == -1)):
        out.append(words.data[at : words.start[begin]].tobytes())
        at = words.end[stop - 1]
    return b"".join([*out, words.data[at:end].tobytes()])


def cut_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """docs with repeated passages cut out of text, and with n_words (before) and n_removed.

    docs needs doc_id and text.
    """
    rows = without(docs, ["n_words", "n_removed", "key1", "key2", "spans"])
    rows = rows.withColumns(dict(zip(("key1", "key2"), _keys())))
    spans = stored(repeated_spans(docs, min_words), "passage-spans")
    repeats = may_meet(spans, ["key1", "key2"])
    rows = rows.where(~repeats).unionByName(rows.where(repeats).join(spans, ["key1", "key2"], "left"), allowMissingColumns=True)
    rows = rows.drop("key1", "key2")

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts, counts, removed = [], [], []
        spans = batch["spans"]
        for start, stop, words in chunks(batch["text"]):
            part = spans.slice(start, stop - start)
            flat, owner = part.flatten(), np.repeat(np.arange(stop - start), part.value_lengths().fill_null(0).to_numpy())
            change = np.zeros(len(words.start) + 1, dtype=np.int64)
            np.add.at(change, words.first[owner] + flat.field("begin").to_numpy(), 1)
            np.add.at(change, words.first[owner] + flat.field("end").to_numpy(), -1)
            covered = (np.cumsum(change)[:-1] > 0).astype(np.int8)
            gone = np.diff(np.r_[0, np.cumsum(covered)][words.first])
            counts.append(words.counts)
            removed.append(gone)
            old = batch["text"].slice(start, stop - start)
            if gone.any():
                old = pa.array([_cut(words, covered, i).decode() if n else old[i].as_py() for i, n in enumerate(gone)], pa.string())
            texts.append(old.cast(pa.string()))
        numbers = [pa.array(np.concatenate(x or [[]]), pa.int64()) for x in (counts, removed)]
        return [pa.concat_arrays(texts) if texts else pa.array([], pa.string()), *numbers]

    rows = add_columns(rows, "cut_text string, n_words long, n_removed long", compute)
    names = [c for c in rows.columns if c not in ("spans", "cut_text")]
    return rows.select(*(F.col("cut_text").alias(c) if c == "text" else F.col(c) for c in names))


def kept_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages that also stand elsewhere are gone."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    space = r"[\x20\x09-\x0D]+"
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), space, " "))
    return cut_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
