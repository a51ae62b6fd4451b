"""Runs of words that repeat with a period, such as a sentence said over and over.

A run is a longest stretch of words in which each word equals the one a period
before it, at least MIN_REPEATS periods and MIN_WORDS words long.

Squares (a piece followed by its copy) are caught online over dyadic blocks.
Each completed block of 2**k words keeps a catcher. With every word that is
appended, the catcher compares its block with the last 2**k words; they are
equal at a distance p if the text repeats there with period p. Blocks of
2**k words serve the periods from 2**k to 2**(k + 1) - 1, so each word takes
part in a constant number of comparisons per level. Squares caught by
neighbouring blocks at the same distance merge into a run, and a suffix
comparison on either side finds where the run begins and ends.

A comparison depends on nothing but its two pieces of text, so NumPy makes those
of all catchers of a level at once, for many texts together.

Defined cases: a null text has no words and no runs; equal rows get equal
results; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.frames import add_columns
from ledgerlens.llm.words import Runs, Words, chunks, mix, windows

MIN_WORDS = 24
MIN_REPEATS = 3
SMALLEST_BLOCK = 8
COMPARED_AT_ONCE = 1 << 22
FOUND = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _catch(hashes: np.ndarray, blocks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(block, distance) of all squares caught by blocks of size words, by distance, then block."""
    least = 1 if size == SMALLEST_BLOCK else size
    suffixes = np.r_[windows(hashes, size), np.zeros(2 * size, np.uint64)]
    later = np.lib.stride_tricks.sliding_window_view(suffixes, 2 * size - least)
    step, caught, distance = max(1, COMPARED_AT_ONCE // size), [], []
    for part in (blocks[i : i + step] for i in range(0, len(blocks), step)):
        at, age = np.nonzero(later[part + least] == suffixes[part, None])
        caught.append(part[at])
        distance.append(age + least)
    caught, distance = np.concatenate(caught or [blocks]), np.concatenate(distance or [blocks])
    order = np.lexsort((caught, distance))
    return caught[order], distance[order]


def _common(runs: Runs, at: np.ndarray, period: np.ndarray, limit: np.ndarray, size: int, ahead: bool) -> np.ndarray:
    """How many words, fewer than size and at most limit, keep the period from at on, or right before it."""
    length = np.zeros_like(at)
    while size > 1:
        size //= 2
        more = length + size
        fits = np.flatnonzero(more <= limit)
        a = at[fits] + length[fits] if ahead else at[fits] - more[fits]
        equal = runs.hash(a, a + size) == runs.hash(a + period[fits], a + period[fits] + size)
        length[fits[equal]] = more[fits[equal]]
    return length


def find_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """text, start (in its text), length and smallest period of each run, by text, start and period."""
    counts = words.counts
    text = words.text_of_word()
    # A value of its own after each text keeps squares inside the texts.
    hashes = np.empty(len(text) + len(counts), np.uint64)
    hashes[np.arange(len(text)) + text] = words.hashes()
    hashes[words.first[1:] + np.arange(len(counts))] = mix(np.arange(1, len(counts) + 1, dtype=np.uint64) << np.uint64(40))
    first = words.first[:-1] + np.arange(len(counts))
    runs, total, size, found = Runs(hashes), len(hashes), SMALLEST_BLOCK, [np.zeros((3, 0), np.int64)]
    while (long := counts >= max(MIN_WORDS, MIN_REPEATS * size)).any():
        blocks = np.arange(0, total - size + 1, size)
        blocks = blocks[long[np.searchsorted(first, blocks, side="right") - 1]]
        at, period = _catch(hashes, blocks, size)
        new = np.ones(len(at) + 1, bool)
        new[1:-1] = (period[1:] != period[:-1]) | (at[1:] != at[:-1] + size)
        start, end, period = at[new[:-1]], at[new[1:]] + size, period[new[:-1]]
        start = start - _common(runs, start, period, start, size, ahead=False)
        end = end + period + _common(runs, end, period, total - end - period, size, ahead=True)
        enough = end - start >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
        found.append(np.stack([start, end, period])[:, enough])
        size *= 2
    start, end, period = np.hstack(found)
    # A run also repeats with multiples of its period: the smallest counts.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    smallest = np.ones(len(start), bool)
    smallest[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    start, end, period = start[order], end[order], period[order]
    text = np.searchsorted(first, start, side="right") - 1
    return text, start - first[text], end - start, period


def _kept_words(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    at = np.flatnonzero(kept)
    change = np.bincount(words.start[at], minlength=len(words.data) + 1) - np.bincount(words.end[at], minlength=len(words.data) + 1)
    inside = np.cumsum(change)[:-1] > 0
    text = words.text_of_word()[at]
    gaps = words.end[at[:-1][text[1:] == text[:-1]]]
    data = words.data.copy()
    data[gaps], inside[gaps] = 0x20, True
    ends = np.r_[0, np.cumsum(inside)][words.text_at]
    return pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[inside].tobytes())).cast(pa.string())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """docs with runs, by start and period, and collapsed: the words of text without the repeats of any run."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        counts, columns, texts = [np.zeros(1, np.int64)], [], []
        for _, _, words in chunks(batch["text"]):
            text, *run = find_runs(words)
            start, length, period = run
            change = np.zeros(len(words.start) + 1, np.int64)
            np.add.at(change, words.first[text] + start + period, 1)
            np.add.at(change, words.first[text] + start + length, -1)
            texts.append(_kept_words(words, np.cumsum(change)[:-1] == 0))
            counts.append(np.bincount(text, minlength=len(words.counts)))
            columns.append(np.stack(run))
        fields = np.hstack(columns or [np.zeros((3, 0), np.int64)])
        runs = pa.StructArray.from_arrays([pa.array(x) for x in fields], names=["start", "length", "period"])
        runs = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), runs)
        return [runs, pa.concat_arrays(texts) if texts else pa.array([], pa.string())]

    return add_columns(docs, FOUND, compute)


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with the most repeats, and digests of all runs and of the collapsed text."""

    def rank(run: Column) -> Column:
        return F.struct((run["length"] / run["period"]).alias("repeats"), -run["start"], -run["period"], run.alias("run"))

    def line(run: Column) -> Column:
        return F.concat_ws(",", run["start"], run["length"], run["period"])

    rows = collapse_runs(docs.select("doc_id", "text"))
    lines = F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), "")
    most = F.array_max(F.transform("runs", rank))["run"]
    digests = [F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")]
    rows = rows.select("doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"), *digests)
    milli = F.expr("1000 * most.length div most.period").alias("exponent_milli")
    return rows.select("doc_id", "n_runs", "most.start", "most.length", "most.period", milli, "runs_sha256", "collapsed_sha256")
