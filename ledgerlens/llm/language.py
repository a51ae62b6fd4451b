"""Language identification with a bit-sliced Bloom filter over character n-grams.

Each slot of the filter is a bit mask with a bit for every language. An n-gram
sets its languages' bits in a few slots, and the AND of these slots gives all
languages that have the n-gram, in one look-up. A text's languages are scored
by how many of its n-grams carry their bit, less the number expected from
false positives. An n-gram belongs to a language if it is about as frequent
there as in any other.

The filter is fitted on about SAMPLE_DOCS labelled documents per language,
picked by a hash of their id; every document is then judged by its whole text.

Defined cases: a null text or one without a letter is "und" with score 0; a
text with letters but no known n-gram gets the language with the most labelled
documents and score 0; ties go to the language first in order; without
labelled documents all are "und"; repeated rows get equal results.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.frames import add_columns, emit, table
from ledgerlens.llm.words import mix

SAMPLE_DOCS = 2000
SLOTS = 1 << 20
PROBES = 2
MIN_COUNT = 3
MIN_SHARE_OF_MOST = 0.3
CHUNK_CHARS = 1 << 20
UNKNOWN = "und"

_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """For each code point whether it is a letter; made once per process."""
    if not _letters:
        table = np.zeros(0x110000, dtype=bool)
        table[[i for i in range(0x32400) if unicodedata.category(chr(i))[0] == "L"]] = True
        _letters.append(table)
    return _letters[0]


def _grams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, row after the last, has a letter, owner of each n-gram, n-gram hashes) for runs of texts."""
    letter, row = _is_letter(), 0
    while row < len(texts):
        held, size, start = [], 0, row
        while row < len(texts) and size < CHUNK_CHARS:
            held.append(f" {(texts[row].as_py() or '').lower()} ")
            size += len(held[-1])
            row += 1
        points = np.frombuffer("".join(held).encode("utf-32-le"), dtype=np.uint32)
        owner = np.repeat(np.arange(len(held)), [len(t) for t in held])
        points = np.where(letter[points], points, 0).astype(np.uint64)
        lettered = np.bincount(owner[points > 0], minlength=len(held)) > 0
        # Three characters around a letter; whatever is no letter counts as a gap.
        three = (points[:-2] << np.uint64(42)) | (points[1:-1] << np.uint64(21)) | points[2:]
        good = (points[1:-1] > 0) & (owner[2:] == owner[:-2])
        yield start, row, lettered, owner[1:-1][good], mix(three[good])


class LanguageFilter:
    """masks[slot] has a bit per language; more than 64 languages take several columns."""

    def __init__(self, languages: list[str], common: str):
        self.languages, self.common = languages, common
        self.masks = np.zeros((SLOTS, max(1, -(-len(languages) // 64))), dtype=np.uint64)
        self.false = np.zeros(len(languages))

    @staticmethod
    def _slots(grams: np.ndarray) -> list[np.ndarray]:
        return [(grams >> np.uint64(20 * i)) & np.uint64(SLOTS - 1) for i in range(PROBES)]

    def add(self, language: int, grams: np.ndarray) -> None:
        for slots in self._slots(grams):
            self.masks[slots, language // 64] |= np.uint64(1 << (language % 64))

    def finish(self) -> None:
        """Notes how often each language's bit is found for an n-gram it doesn't have."""
        self.false = np.array([self._bit(self.masks, i).mean() ** PROBES for i in range(len(self.languages))])

    @staticmethod
    def _bit(masks: np.ndarray, language: int) -> np.ndarray:
        return (masks[:, language // 64] >> np.uint64(language % 64)) & np.uint64(1)

    def predict(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        names, scores = [], []
        for start, stop, lettered, owner, grams in _grams(texts):
            found = self.masks[self._slots(grams)[0]]
            for slots in self._slots(grams)[1:]:
                found = found & self.masks[slots]
            n = np.bincount(owner, minlength=stop - start)
            hits = np.zeros((stop - start, len(self.languages)))
            for i in range(len(self.languages)):
                hits[:, i] = np.bincount(owner, self._bit(found, i), stop - start)
            hits = np.maximum(0, (hits - n[:, None] * self.false) / (1 - self.false))
            total = hits.sum(axis=1)
            for i in range(stop - start):
                if not lettered[i] or not self.languages:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                elif not total[i]:
                    names.append(self.common)
                    scores.append(0.0)
                else:
                    best = int(hits[i].argmax())
                    names.append(self.languages[best])
                    scores.append(float(hits[i, best] / total[i]))
        return names, scores


def fit(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageFilter:
    """A filter from the columns doc_id, text and lang of labelled documents."""
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageFilter([], UNKNOWN)
    share = F.lit(0.0)
    for language, size in sizes.items():
        share = F.when(F.col("lang") == language, min(1.0, sample_docs / size)).otherwise(share)
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30)

    def compute(batch: pa.RecordBatch) -> Iterator[list]:
        number = {name: i for i, name in enumerate(languages)}
        lang = np.array([number[x] for x in batch["lang"].to_pylist()], dtype=np.int64)
        for start, _, _, owner, grams in _grams(batch["text"]):
            of = lang[start + owner]
            for i in np.unique(of):
                values, counts = np.unique(grams[of == i], return_counts=True)
                yield [np.full(len(values), i, dtype=np.int32), values.view(np.int64), counts.astype(np.int64)]

    counted = emit(labelled.where(drawn), "lang int, gram long, n long", compute).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    found = counted.where(F.col("n") >= MIN_COUNT).toArrow()
    lang, gram, n = found["lang"].to_numpy(), found["gram"].to_numpy().view(np.uint64), found["n"].to_numpy()
    share_of = n / np.bincount(lang, n, len(languages))[lang] if len(n) else n
    values, at = np.unique(gram, return_inverse=True)
    most = np.zeros(len(values))
    np.maximum.at(most, at, share_of)
    model = LanguageFilter(languages, max(languages, key=lambda x: sizes[x]))
    typical = share_of >= MIN_SHARE_OF_MOST * most[at]
    for i in range(len(languages)):
        model.add(i, gram[typical & (lang == i)])
    model.finish()
    return model


def identify(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """docs with lang_pred and score, from nothing but the text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        names, scores = shared.value.predict(batch["text"])
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    return add_columns(docs, "lang_pred string, score double", compute)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    model = fit(docs.where(~held_out))
    judged = identify(docs.select("doc_id", "text"), model)
    return judged.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
