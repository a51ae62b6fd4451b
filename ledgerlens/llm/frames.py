"""Small helpers shared by the text operators: input tables, added columns, stored results, hash filters."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.session import new_output_dir

FILTER_WORDS = 1 << 20
BATCH_BYTES = 8 << 20


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def without(rows: DataFrame, names: list[str]) -> DataFrame:
    """rows without the columns called like one of names, in any case."""
    taken = {n.lower() for n in names}
    return rows.select(*(rows[c] for c in rows.columns if c.lower() not in taken))


def packed(docs: DataFrame, *needed: str) -> DataFrame:
    """The needed columns, and all but text in a column ``row``, where no name can clash with a new column."""
    return docs.select(F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("row"), *needed)


def unpacked(rows: DataFrame, columns: list[str], text: str = "text") -> DataFrame:
    """The columns that packed() put away, and text from the column named."""
    return rows.select(*(F.col(text).alias(c) if c == "text" else F.col("row")[c].alias(c) for c in columns))


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of up to BATCH_BYTES; a larger row is a run of its own."""
    if batch.num_rows < 2 or batch.nbytes <= BATCH_BYTES:
        yield batch
    else:
        half = batch.num_rows // 2
        yield from _pieces(batch.slice(0, half))
        yield from _pieces(batch.slice(half))


def add_columns(rows: DataFrame, fields: str, compute: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """rows with further columns, which compute makes from each Arrow batch.

    A column of the input that is called like a new one is replaced.
    """
    new = StructType.fromDDL(fields)
    rows = without(rows, new.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in _pieces(whole)):
            names = [*batch.schema.names, *new.names]
            yield pa.RecordBatch.from_arrays([*batch.columns, *compute(batch)], names=names)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, StructType(rows.schema.fields + new.fields))


def emit(rows: DataFrame, fields: str, compute: Callable[[pa.RecordBatch], Iterator[list]]) -> DataFrame:
    """A new table: for each Arrow batch of rows, the column lists that compute yields."""
    names = StructType.fromDDL(fields).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in compute(batch):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, fields)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """rows written once to the shared folder and read back: cuts the lineage, and gives Spark the true size."""
    path = new_output_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _folded(at: np.ndarray, bits: np.ndarray, words: int) -> np.ndarray:
    """A bit set as small as keeps it mostly empty. The place of a word in the large set gives its hashes' lowest bits."""
    at, bits = at[bits != 0], bits[bits != 0]
    small = 1 << max(6, len(at).bit_length() - 2)
    if 64 * small <= words:
        out = np.zeros(small, dtype=np.uint64)
        np.bitwise_or.at(out, at & (small - 1), np.uint64(1) << ((at >> (small.bit_length() - 1)) & 63).astype(np.uint64))
    else:
        out = np.zeros(words, dtype=np.uint64)
        out[at] = bits.view(np.uint64)
    return out


def _bits(hashes: DataFrame, conditions: tuple[F.Column, ...], words: int) -> list[np.ndarray]:
    word = F.expr(f"hash & {words - 1}L").alias("word")
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {words.bit_length() - 1}) & 63 as int))")
    sets = [F.bit_or(F.when(c, bit).otherwise(F.lit(0).cast("long"))).alias(f"bits{i}") for i, c in enumerate(conditions)]
    found = hashes.groupBy(word).agg(*sets).toArrow()
    return [_folded(found["word"].to_numpy(), found[f"bits{i}"].to_numpy(), words) for i in range(len(conditions))]


def hash_filter(hashes: DataFrame, *conditions: F.Column, words: int = FILTER_WORDS) -> list[Broadcast]:
    """For each condition, a bit set of the hashes (column ``hash``) that meet it, sent to all workers.

    A set has at most 64 * words bits whatever the input, so it is safe to broadcast;
    destroy it once the rows that it helped to find are stored.
    The lowest bits of a hash decide, as callers often pick the smallest hashes.
    Hashes may share a bit: a set can hold too much, never too little. Use it
    to skip work, and decide exactly afterwards.
    """
    return [hashes.sparkSession.sparkContext.broadcast(bits) for bits in _bits(hashes, conditions, words)]


def in_filter(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    word, shift = hashes & np.uint64(len(bits) - 1), np.uint64(len(bits).bit_length() - 1)
    return (bits[word] >> ((hashes >> shift) & np.uint64(63))) & np.uint64(1) == 1


def may_meet(few: DataFrame, keys: list[str]) -> F.Column:
    """Whether a row may have a partner in few, by its keys.

    For a join of wide rows that mostly have none: rows without a partner go
    around the join, and only the others are shuffled.
    """
    (bits,) = _bits(few.select(F.xxhash64(*keys).alias("hash")), (F.lit(True),), FILTER_WORDS)
    words = few.sparkSession.createDataFrame(pa.table({"words": pa.array([bits.view(np.int64)])})).scalar()
    hashed = F.xxhash64(*keys)
    word = F.get(words, hashed.bitwiseAND(F.lit(len(bits) - 1)).cast("int"))
    place = F.shiftrightunsigned(hashed, len(bits).bit_length() - 1).bitwiseAND(F.lit(63)).cast("int")
    return word.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), place)) != 0
