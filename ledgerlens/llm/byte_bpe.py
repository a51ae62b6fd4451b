"""Byte-level BPE: exact token ids in linear time, and back to bytes.

Bytes become Latin-1 characters, so that pyahocorasick can hold the tokens and
find the longest at each place. The encoder walks from the left and takes it. A token may follow another only if
merging their bytes would give exactly these two tokens; this is worked out
once per pair and remembered. If no token may follow, the last one gives way
to the next shorter token that starts in the same place. Places that can't be
left are marked, so none is tried twice. The path found is the one that merging pairs by
rank would give.

Defined cases: a null or empty text has no tokens; repeated rows get equal
results; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import os
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.frames import add_columns, table

# How the vocabulary's texts are cut into pieces before merging.
PIECE = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
CACHED_WORDS = 600_000
CACHED_PAIRS = 2_000_000


class ByteBpe:
    """Encoder and decoder for one vocabulary of (token bytes, rank) lines."""

    def __init__(self, vocabulary: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
        self.bytes = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            self.bytes[rank] = token
        self.halves: dict[int, tuple[int, int]] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}
        self.tokens: dict[str, int] = {}
        self.longest = max(map(len, self.ranks), default=0)
        self.finder = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            if self._reachable(token, rank):
                self.tokens[token.decode("latin-1")] = rank
                self.finder.add_word(token.decode("latin-1"), rank)
        self.finder.make_automaton()
        self.sizes = list(map(len, self.bytes))
        self.begins: dict[str, int] = {}
        self.shorter: dict[int, int] = {}
        self._note_prefixes()

    def _merge(self, token: bytes, below: int) -> list[bytes]:
        """token's parts after all merges of a rank under below, lowest rank and leftmost first."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, below) for a, b in zip(parts, parts[1:])]
            rank = min(ranks)
            if rank >= below:
                break
            at = ranks.index(rank)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _reachable(self, token: bytes, rank: int) -> bool:
        """Whether merging the token's own bytes gives the token; notes the two parts of its last merge."""
        if len(token) == 1:
            return True
        parts = self._merge(token, rank)
        if len(parts) == 2:
            self.halves[rank] = (self.ranks[parts[0]], self.ranks[parts[1]])
        return len(parts) == 2

    def _stable(self, left: int, right: int) -> bool:
        """Whether left and right stay two tokens when their joined bytes are merged.

        Looks at the border between them, undoing merges from the last to the
        first. They stay apart if at no time the parts that touch there could
        have merged before the merge that hid one of them.
        """
        until = len(self.bytes)
        while True:
            joined = self.ranks.get(self.bytes[left] + self.bytes[right])
            if joined is not None and joined < until:
                return False
            # The left side's merge comes first on a tie, as merging runs from left to right.
            undo_left = left in self.halves and (right not in self.halves or left > right)
            if undo_left:
                until, left = left, self.halves[left][1]
            elif right in self.halves:
                until, right = right + 1, self.halves[right][0]
            else:
                return True

    def _follows(self, left: int, right: int) -> bool:
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= CACHED_PAIRS:
                self.pairs.clear()
            known = self.pairs[left, right] = self._stable(left, right)
        return known

    def _note_prefixes(self) -> None:
        """For each beginning of a token the longest token in it, and for each token the next shorter one."""
        for text, token in self.tokens.items():
            inside = -1
            for length in range(1, len(text)):
                inside = self.tokens.get(text[:length], inside)
                self.begins[text[:length]] = inside
            self.begins[text] = token
            self.shorter[token] = inside

    def encode_piece(self, data: bytes) -> list[int]:
        """The ids of one piece."""
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        piece = data.decode("latin-1")
        prefix, begins, pairs, sizes, most = self.finder.longest_prefix, self.begins, self.pairs, self.sizes, self.longest
        dead: set[int] = set()
        path: list[int] = []
        at, last, size = 0, -1, len(piece)
        rest = piece[:most]
        token = begins[rest[: prefix(rest)]]
        while at < size:
            while token >= 0:
                end = at + sizes[token]
                if end not in dead:
                    fits = last < 0 or pairs.get((last, token))
                    if fits or fits is None and self._follows(last, token):
                        path.append(token)
                        at, last = end, token
                        rest = piece[at : at + most]
                        token = begins[rest[: prefix(rest)]] if rest else -1
                        break
                token = self.shorter[token]
            else:
                dead.add(at)
                token = path.pop()
                at -= sizes[token]
                last = path[-1] if path else -1
                token = self.shorter[token]
        return path

    def _encode_pieces(self, text: str) -> bytes:
        out = []
        for piece in PIECE.findall(text):
            out += self.encode_piece(piece.encode())
        return array("i", out).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit numbers in the machine's byte order.

        Where single spaces and line feeds part the words, a word and what
        stands before it can be cut into pieces by itself, so its ids are
        remembered. Other texts are cut as a whole.
        """
        if "  " in text or "\n " in text or " \n" in text or "\n\n" in text:
            return self._encode_pieces(text)
        first, *words = text.replace("\n", " \n").split(" ")
        known = self.words
        if len(known) >= CACHED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            if word.isascii() and word.isalpha():
                known[word] = array("i", self.encode_piece(b" " + word.encode())).tobytes()
                continue
            inner = word[1:] if word[:1] == "\n" else word
            if not inner or inner[0].isspace() or inner[-1].isspace():
                return self._encode_pieces(text)
            known[word] = self._encode_pieces(word if word[0] == "\n" else " " + word)
        return b"".join([self._encode_pieces(first), *map(known.__getitem__, words)])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each list of ids stands for; null stays null."""
        flat = ids.flatten()
        size_before = np.r_[0, np.cumsum(np.array(self.sizes)[flat.to_numpy()])]
        ends = np.r_[0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy())]
        # Arrow lays the chosen tokens' bytes one after another: these are the texts, but for where they end.
        texts = pa.array(self.bytes, pa.large_binary()).take(flat).buffers()[2] or pa.py_buffer(b"")
        texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(size_before[ends].astype(np.int64)), texts])
        return pc.if_else(ids.is_valid(), texts, None).cast(pa.binary())


_CODERS: dict[int, ByteBpe] = {}


def _coder(vocabulary: bytes) -> ByteBpe:
    """One coder per worker process, kept from task to task."""
    key = hash(vocabulary)
    if key not in _CODERS:
        _CODERS.clear()
        _CODERS[key] = ByteBpe(vocabulary)
    return _CODERS[key]


def _vocabulary(docs: DataFrame, path: str):
    with open(path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """docs with ids, the tokens of the whole text."""
    vocabulary = _vocabulary(docs, vocabulary_file)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        coder = _coder(vocabulary.value)
        ids = [coder.encode(text.as_py() or "") for text in batch["text"]]
        offsets = np.zeros(len(ids) + 1, dtype=np.int32)
        np.cumsum([len(x) // 4 for x in ids], out=offsets[1:])
        return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))]

    return add_columns(docs, "ids array<int>", compute)


def decode(rows: DataFrame, vocabulary_file: str) -> DataFrame:
    """rows with decoded, the bytes that their ids stand for."""
    vocabulary = _vocabulary(rows, vocabulary_file)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [_coder(vocabulary.value).decode(batch["ids"])]

    return add_columns(rows, "decoded binary", compute)


def default_vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    path = default_vocabulary_file()
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode(docs, path).select("doc_id", "ids")
    return decode(encoded, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
