"""Packing of tokenized documents into training sequences of a fixed length.

Bounded-space online best-fit: a task keeps a fixed number of open sequences.
A bit set has a bit for each amount of free space that an open sequence has,
so the tightest fit for a piece is the lowest bit at or above its length. If a
new sequence would exceed the number of open ones, the fullest is closed.
Each task packs the documents it reads, so memory is bounded and a lost task
is repeated by itself; a task leaves a few sequences partly filled at its end.

Defined cases: a null or empty text is one piece that holds the end token;
repeated rows are packed as documents of their own; an empty table gives an
empty result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm.frames import table, without

SEQUENCE_TOKENS = 4096
OPEN_SEQUENCES = 1024
END_TOKEN = 1
CACHED_WORDS = 1_000_000
BATCH_WORDS = 1_000
BATCH_CHARS = 1 << 20
PIECES = "piece int, start long, length long, tokens binary, sequence_id long, offset long"


class BestFit:
    """Places pieces into sequences of equal capacity, with at most max_open of them open."""

    def __init__(self, capacity: int, max_open: int, first_sequence: int = 0):
        self.capacity, self.max_open, self.next_sequence = capacity, max_open, first_sequence
        self.open: dict[int, list[int]] = {}  # free space -> sequences
        self.spaces = 0  # bit f: some open sequence has f places free
        self.count = 0

    def _take(self, free: int) -> int:
        sequences = self.open[free]
        sequence = sequences.pop()
        if not sequences:
            self.spaces ^= 1 << free
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset in it) for a piece of length tokens."""
        fitting = self.spaces >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.next_sequence
            self.next_sequence += 1
        left = free - length
        if left:
            if self.count == self.max_open:
                fullest = (self.spaces & -self.spaces).bit_length() - 1
                if left <= fullest:  # the piece's own sequence is the fullest
                    return sequence, self.capacity - free
                self._take(fullest)
            self.open.setdefault(left, []).append(sequence)
            self.spaces |= 1 << left
            self.count += 1
        return sequence, self.capacity - free


class WordTokenizer:
    """Token ids of texts by a tokenizer that never joins words over a space or line feed.

    Ids of words are remembered, so a word is tokenized once for many texts.
    """

    def __init__(self, definition: str, cached_words: int = CACHED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}
        self.cached_words = cached_words

    def _ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word; words of letters alone go through the tokenizer as one text."""
        out: list[bytes] = []
        for at in range(0, len(words), BATCH_WORDS):
            part = words[at : at + BATCH_WORDS]
            ids = np.array(self.tokenizer.encode(" ".join(part), add_special_tokens=False).ids, dtype="<u4")
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            if len(ends) == len(part):
                data = ids.tobytes()
                out += [data[a:b] for a, b in zip([0, *ends], ends)]
            else:
                found = self.tokenizer.encode_batch(part, add_special_tokens=False)
                out += [np.array(e.ids, dtype="<u4").tobytes() for e in found]
        return out

    def _learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > self.cached_words:
            self.known.clear()
            new = list(words)
        letters = [w for w in new if w.isalpha()]
        others = [w for w in new if not w.isalpha()]
        self.known.update(zip(letters, self._ids(letters)))
        found = self.tokenizer.encode_batch(others, add_special_tokens=False)
        self.known.update((w, np.array(e.ids, dtype="<u4").tobytes()) for w, e in zip(others, found))

    def tokens(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        words = [_words(text) for text in texts]
        self._learn(set().union(*words))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


# Where a full stop or comma is more than the end of a word, or lower case depends on what stands around. The
# separators 0x1C to 0x1F are white space to Python, not to the tokenizer.
_JOINED = re.compile(r"[^\w\s][.,]|[.,][^\w\s]|_|[\u03a3\u0130\x1c-\x1f]")


def _words(text: str) -> list[str]:
    """Parts of the text that the tokenizer treats alike wherever they stand, in as few forms as possible."""
    if not _JOINED.search(text):
        text = text.lower().replace(".", " . ").replace(",", " , ")
    return text.replace("\n", " ").split(" ")


_TOKENIZERS: dict[tuple[int, int], WordTokenizer] = {}


def _tokenizer(definition: str, cached_words: int) -> WordTokenizer:
    """One tokenizer per worker process, kept from task to task."""
    key = (hash(definition), cached_words)
    if key not in _TOKENIZERS:
        _TOKENIZERS.clear()
        _TOKENIZERS[key] = WordTokenizer(definition, cached_words)
    return _TOKENIZERS[key]


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_token: int = END_TOKEN,
    open_sequences: int = OPEN_SEQUENCES,
    cached_words: int = CACHED_WORDS,
) -> DataFrame:
    """The columns of docs but text, once per piece, with its tokens and its place in a sequence.

    A document is the ids of its text and the end token; only one longer than
    a sequence is cut. tokens holds little-endian 32-bit ids. A worker remembers
    the ids of up to cached_words words: fewer take less memory and more time.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    new = StructType.fromDDL(PIECES)
    rows = without(docs, new.names)
    others = [c for c in rows.columns if c != "text"]
    end = np.array([end_token], dtype="<u4").tobytes()
    size = 4 * sequence_tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value, cached_words)
        fit = BestFit(sequence_tokens, open_sequences, TaskContext.get().partitionId() << 40)
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                owner, columns = [], [[] for _ in new.names]
                texts, held = [], 0
                while at + len(texts) < batch.num_rows and held < BATCH_CHARS:
                    texts.append(batch["text"][at + len(texts)].as_py() or "")
                    held += len(texts[-1])
                for tokens in tokenizer.tokens(texts):
                    tokens += end
                    for piece, start in enumerate(range(0, len(tokens), size)):
                        part = tokens[start : start + size]
                        sequence, offset = fit.place(len(part) // 4)
                        owner.append(at)
                        for column, value in zip(columns, (piece, start // 4, len(part) // 4, part, sequence, offset)):
                            column.append(value)
                    at += 1
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
                arrays = [batch[c].take(pa.array(owner, pa.int64())) for c in others]
                arrays += [pa.array(c, k) for c, k in zip(columns, kinds)]
                yield pa.RecordBatch.from_arrays(arrays, names=[*others, *new.names])

    rows = rows.select(*others, "text")
    return rows.mapInArrow(run, StructType([f for f in rows.schema.fields if f.name != "text"] + new.fields))


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def summary(pieces: DataFrame) -> DataFrame:
    """Where each piece went, with a checksum in place of its tokens."""
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset"
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 4096 tokens."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return summary(pack(docs, default_tokenizer_file()))
