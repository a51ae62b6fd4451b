"""Exact copies: counting quotient filters find repeated fingerprints, and bytes decide.

Each partition counts its texts' 64-bit fingerprints in a quotient filter: the
leading bits (the quotient) name a block, and a block holds the remaining bits
(the remainders) in ascending order with their counts. Blocks of the same
quotient merge without loss, as sorted lists whose counts add up. Only texts
whose fingerprint counts more than one are then grouped by their bytes, with
partial aggregation, so a group of any size costs one row per partition.

Defined cases: a null text equals the empty text; of equal texts the largest
doc_id stays (a null id only if there is no other), and of repeated rows with
that id one stays; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.frames import may_meet, stored, table, without

BLOCK_FINGERPRINTS = 1 << 20
FILTER = "quotient int, remainders binary, counts binary"


def _text() -> F.Column:
    return F.coalesce("text", F.lit(""))


def _counted(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending distinct fingerprints and their summed counts."""
    order = np.argsort(fingerprints, kind="stable")
    fingerprints, counts = fingerprints[order], counts[order]
    first = np.flatnonzero(np.r_[True, fingerprints[1:] != fingerprints[:-1]][: len(fingerprints)])
    return fingerprints[first], np.add.reduceat(counts, first) if len(first) else counts


def build_filters(fingerprints: DataFrame, quotient_bits: int) -> DataFrame:
    """One row per partition and quotient: sorted remainders and their counts."""
    shift = np.uint64(64 - quotient_bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            new = batch[0].to_numpy().view(np.uint64)
            known, counts = _counted(np.r_[known, new], np.r_[counts, np.ones(len(new), np.int64)])
        quotients = (known >> shift if quotient_bits else np.zeros_like(known)).astype(np.int32)
        names, first = np.unique(quotients, return_index=True)
        remainders = known & np.uint64((1 << (64 - quotient_bits)) - 1)
        ends = [*first[1:], len(known)]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(names, pa.int32()),
                pa.array([remainders[a:b].tobytes() for a, b in zip(first, ends)], pa.binary()),
                pa.array([counts[a:b].tobytes() for a, b in zip(first, ends)], pa.binary()),
            ],
            names=["quotient", "remainders", "counts"],
        )

    return fingerprints.mapInArrow(run, FILTER)


def merge_filters(filters: DataFrame, quotient_bits: int) -> DataFrame:
    """Fingerprints and their counts over all filters, where the count is above one."""

    def merge(blocks: pa.Table) -> pa.Table:
        remainders = np.frombuffer(b"".join(blocks["remainders"].to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(blocks["counts"].to_pylist()), np.int64)
        remainders, counts = _counted(remainders, counts)
        high = np.uint64(blocks["quotient"][0].as_py() << (64 - quotient_bits) if quotient_bits else 0)
        again = counts > 1
        return pa.table({"fingerprint": (remainders[again] | high).view(np.int64), "count": counts[again]})

    return filters.groupBy("quotient").applyInArrow(merge, "fingerprint long, count long")


def repeated_fingerprints(docs: DataFrame) -> DataFrame:
    """The text fingerprints that stand on more than one row."""
    spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = (max(spread, docs.count() // BLOCK_FINGERPRINTS) - 1).bit_length()
    return merge_filters(build_filters(docs.select(F.xxhash64(_text())), bits), bits).select("fingerprint")


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per text that stands on several rows: text_sha256, keep_id, group_size."""
    repeated = stored(repeated_fingerprints(docs), "repeated-fingerprints")
    texts = docs.select("doc_id", _text().alias("text")).withColumn("fingerprint", F.xxhash64("text"))
    groups = texts.join(repeated, "fingerprint", "left_semi").groupBy("text")
    groups = groups.agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    return stored(groups.select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "copy-groups")


def mark_copies(docs: DataFrame) -> DataFrame:
    """docs with text_sha256, keep_id, group_size and kept."""
    rows = without(docs, ["text_sha256", "keep_id", "group_size", "kept"])
    rows = rows.withColumn("text_sha256", F.sha2(_text(), 256)).join(copy_groups(docs), "text_sha256", "left")
    alone = rows.where("group_size is null").withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)}
    )
    same_row = Window.partitionBy("text_sha256", "doc_id").orderBy("group_size")
    grouped = rows.where("group_size is not null")
    grouped = grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.row_number().over(same_row) == 1))
    return alone.unionByName(grouped)


def drop_copies(docs: DataFrame) -> DataFrame:
    """docs with one row of each group of equal texts."""
    rows = docs.select(F.struct("*").alias("document"), "doc_id", F.sha2(_text(), 256).alias("text_sha256"))
    groups = copy_groups(docs)
    copied = may_meet(groups, ["text_sha256"])
    stays = rows.where(copied).join(groups, "text_sha256", "left").where("group_size is null or doc_id <=> keep_id")
    return rows.where(~copied).select("document.*").union(stays.dropDuplicates(["text_sha256"]).select("document.*"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stands for its text, and whether that is itself."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
