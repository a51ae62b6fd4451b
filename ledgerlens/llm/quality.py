"""Quality rules: word statistics of each text, and lines that a host repeats over its documents.

Site furniture (menus, licence lines, cookie notes) stands on many documents
of one host. Lines are normalised (A-Z in lower case, white space reduced to
the gaps between words) and hashed, and the distinct documents that hold a
line are counted per host. Lines above the limit are removed, and a document
that loses most of its words is rejected.

A line may stand on 20 documents of its host, or on 5 % of them if that is more:
furniture is on a good part of a host's pages, however many there are, while a
text that was copied and edited many times is not. Equal texts count once.

Defined cases: a null text has no words; a null host is a host of its own;
repeated rows get equal results; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.frames import add_columns, emit, may_meet, packed, stored, table, unpacked, without
from ledgerlens.llm.words import Runs, Words, byte_runs, chunks, mix

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_DOCUMENTS_PER_LINE = 20
MAX_PERCENT_PER_LINE = 5
MIN_LEFT_PERCENT = 50

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _per_text(positions: np.ndarray, text_at: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(positions, text_at))


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lines that hold a word: text, first byte, byte after the last, first word, word after the last."""
    breaks = np.flatnonzero(words.data == 0x0A)
    start = np.union1d(breaks + 1, words.text_at[:-1])
    start = start[start < len(words.data)]
    end = np.minimum(
        np.append(breaks, len(words.data))[np.searchsorted(breaks, start)],
        words.text_at[np.searchsorted(words.text_at, start, side="right")],
    )
    first, last = np.searchsorted(words.start, start), np.searchsorted(words.start, end)
    full = last > first
    start, end, first, last = start[full], end[full], first[full], last[full]
    return np.searchsorted(words.text_at, start, side="right") - 1, start, end, first, last


def _seen_before(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(equal to an earlier one of the same text, equal to any other one of it)."""
    keys = hashes ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    earlier, other = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    earlier[order], other[order] = same[:-1], same[:-1] | same[1:]
    return earlier, other


def _measures(words: Words) -> list[np.ndarray]:
    data, at = words.data, words.text_at
    inside = np.ones(len(data), dtype=bool)
    inside[(data == 0x20) | ((data >= 0x09) & (data <= 0x0D)) | ((data & 0xC0) == 0x80)] = False
    line_text, start, end, _, _ = _lines(words)
    earlier, _ = _seen_before(line_text, byte_runs(words).hash(start, end))
    owner = words.text_of_word()
    whole = np.flatnonzero(owner[2:] == owner[:-2])
    _, again = _seen_before(owner[whole], Runs(words.hashes()).hash(whole, whole + 3))
    covered = np.zeros(len(owner), dtype=bool)
    for shift in range(3):
        covered[whole[again] + shift] = True
    texts = len(at) - 1
    return [
        words.counts,
        _per_text(np.flatnonzero(inside), at),
        _per_text(np.flatnonzero(_SYMBOL[data]), at),
        np.bincount(line_text[earlier], minlength=texts),
        np.bincount(owner[covered], minlength=texts),
    ]


def measure(docs: DataFrame, cut: bool = False) -> DataFrame:
    """docs with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of the whole text.

    With cut, also with cleaned: the text without the lines listed in numbers.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        parts = [_measures(words) for _, _, words in chunks(batch["text"])]
        columns = [pa.array(np.concatenate([p[i] for p in parts] or [[]]), pa.int64()) for i in range(5)]
        return [*columns, _without_lines(batch["text"], batch["numbers"])] if cut else columns

    return add_columns(docs, MEASURES + (", cleaned string" if cut else ""), compute)


def _keyed(docs: DataFrame) -> DataFrame:
    """text and host of each row, with two hashes that equal rows share."""
    row = (F.xxhash64("doc_id", "source").alias("key1"), F.xxhash64("text").alias("key2"))
    return docs.select(*row, F.xxhash64("source").alias("host"), "text")


def _line_hashes(words: Words, host: np.ndarray) -> tuple[np.ndarray, ...]:
    text, _, _, first, last = _lines(words)
    hashes = Runs(words.hashes(lower=True)).hash(first, last)
    return text, mix(hashes ^ host[text].astype(np.uint64)), last - first


def _uint(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).view(np.uint64)


def frequent_lines(docs: DataFrame, max_documents: int = MAX_DOCUMENTS_PER_LINE) -> DataFrame:
    """Hashes of the (host, line) pairs on more distinct documents than max_documents and than 5 % of the host's."""

    def compute(batch: pa.RecordBatch) -> Iterator[list]:
        host, copy = _uint(batch["host"]), _uint(batch["key2"])
        for start, stop, words in chunks(batch["text"]):
            text, line, _ = _line_hashes(words, host[start:stop])
            yield [host[start + text].view(np.int64), line.view(np.int64), copy[start + text].view(np.int64)]

    rows = _keyed(docs)
    held = emit(rows.select("host", "key2", "text"), "host long, line long, copy long", compute).distinct()
    lines = held.groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max_documents)
    hosts = rows.select("host", "key2").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("documents"))
    return lines.join(hosts, "host").where(100 * F.col("n") > MAX_PERCENT_PER_LINE * F.col("documents")).select("line")


def _removed(docs: DataFrame, frequent: DataFrame) -> DataFrame:
    """Per document that holds frequent lines: their numbers (among its lines with words) and their words."""

    def compute(batch: pa.RecordBatch) -> Iterator[list]:
        host, key1, key2 = (_uint(batch[c]) for c in ("host", "key1", "key2"))
        for start, stop, words in chunks(batch["text"]):
            text, line, n = _line_hashes(words, host[start:stop])
            number = np.arange(len(text)) - np.searchsorted(text, text)
            at = text + start
            yield [key1[at].view(np.int64), key2[at].view(np.int64), line.view(np.int64), number.astype(np.int32), n.astype(np.int32)]

    held = emit(_keyed(docs), "key1 long, key2 long, line long, number int, words int", compute)
    hits = held.join(frequent, "line", "left_semi").groupBy("key1", "key2", "number").agg(F.max("words").alias("words"))
    return hits.groupBy("key1", "key2").agg(F.sum("words").alias("removed_words"), F.collect_list("number").alias("numbers"))


def review(docs: DataFrame, max_documents: int = MAX_DOCUMENTS_PER_LINE, cut: bool = False) -> DataFrame:
    """docs with their measures, removed_words, base_failed, kept and the numbers of the lines to remove.

    docs needs doc_id, source and text. A document is kept if it has at least
    50 words, at most half of them in repeated three-word runs, and keeps at
    least half of its words once its host's frequent lines are gone. With cut,
    cleaned is the text without them.
    """
    removed = stored(_removed(docs, stored(frequent_lines(docs, max_documents), "frequent-lines")), "removed-lines")
    key1, key2 = F.xxhash64("doc_id", "source"), F.xxhash64("text")
    rows = without(docs, ["key1", "key2", "numbers", "removed_words"]).withColumns({"key1": key1, "key2": key2})
    loses = may_meet(removed, ["key1", "key2"])
    rows = rows.where(~loses).unionByName(rows.where(loses).join(removed, ["key1", "key2"], "left"), allowMissingColumns=True)
    rows = measure(rows.drop("key1", "key2"), cut)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    lost = F.coalesce("removed_words", F.lit(0))
    left_enough = 100 * (F.col("n_words") - lost) >= MIN_LEFT_PERCENT * F.col("n_words")
    return rows.withColumns({"removed_words": lost, "base_failed": failed, "kept": ~failed & left_enough})


def _drop_lines(text: str, numbers: list[int]) -> str:
    gone, number, out = set(numbers), 0, []
    for line in text.split("\n"):
        full = bool(line.strip(" \t\n\r\x0b\x0c"))
        if not (full and number in gone):
            out.append(line)
        number += full
    return "\n".join(out)


def _without_lines(texts: pa.Array, numbers: pa.Array) -> pa.Array:
    numbers = numbers.to_pylist()
    if not any(numbers):
        return texts.cast(pa.string())
    return pa.array([_drop_lines(t, n) if n else t for t, n in zip(texts.to_pylist(), numbers)], pa.string())


def clean(docs: DataFrame, max_documents: int = MAX_DOCUMENTS_PER_LINE) -> DataFrame:
    """The kept documents with their columns as they were, without their hosts' frequent lines."""
    rows = review(packed(docs, "doc_id", "source", "text"), max_documents, cut=True)
    return unpacked(rows.where("kept"), docs.columns, "cleaned")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics and the verdict on every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return review(docs).select("doc_id", *counts, "base_failed", "kept", "removed_words")
