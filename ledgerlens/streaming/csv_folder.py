"""A folder of CSV exports as a stream: one cleaned table of their order lines, and what could not be read.

Files are read whole, oldest first, a set number of bytes at a time: exports are
often small, and a micro-batch for every few of them would cost more than reading
them. A file with the content of an earlier one is
skipped, also after a restart, as the contents read so far are a table of their
own. Per row_id the record of the largest file id counts, and within a file the
last one. All three tables keep complete versions (``sources.versions``), and
the table of contents is written last, so a stop at any point loses and doubles
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.clean import cleaned_deliveries
from ledgerlens.schema import CLEAN_COLUMNS, ORDER_LINE_SCHEMA
from ledgerlens.sources import exports, versions
from ledgerlens.streaming.landing import _start

FILE = "path string, modificationTime timestamp, length long, content binary"
CONTENTS = "digest string, earliest long"
QUARANTINE = "file_id long, record_no long, text string"
BYTES_PER_TRIGGER = 128 << 20
PLACE = "struct<file_id: long, record_no: long>"


def _unread(files: DataFrame, contents: DataFrame) -> DataFrame:
    """The files whose content was not read before, one of each content."""
    first = files.groupBy("digest").agg(F.min("file_id").alias("file_id"))
    return files.join(first.join(contents, "digest", "left_anti"), ["digest", "file_id"], "left_semi")


def _records(files: DataFrame) -> DataFrame:
    records = exports.parsed_records(files)
    place = F.struct("file_id", "record_no").alias("place")
    records = records.select(*exports.typed_columns(records), place, "text", (F.col("n_fields") == F.col("header_fields")).alias("whole"))
    return records.withColumn("good", F.col("whole") & F.col("row_id").isNotNull())


def start_csv_folder(
    spark: SparkSession,
    folder: str,
    table_dir: str,
    checkpoint_dir: str,
    file_id: Column,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the job; file_id works out a file's number from the column path."""
    for name in ("lines", "quarantine", "contents"):
        versions.create_table(spark, f"{table_dir}/{name}")

    def read_files(batch: DataFrame, epoch_id: int) -> None:
        digest = F.concat_ws(":", F.sha2("content", 256), F.length("content"))
        files = batch.select("path", file_id.cast("long").alias("file_id"), digest.alias("digest")).persist()
        contents = versions.read_table(spark, f"{table_dir}/contents", CONTENTS)
        # The paths of a micro-batch are few; sending them out leaves the content where it is read.
        unread = F.broadcast(_unread(files, contents).select("path", "file_id"))
        records = _records(batch.select("path", "content").join(unread, "path")).persist()
        lines = cleaned_deliveries(records.where("good"), order="place")
        versions.upsert(lines, versions.row_id_part(), f"{table_dir}/lines", epoch_id, "row_id", "place")
        failed = records.where("not good").select("place.file_id", "place.record_no", "text")
        versions.write_parts(failed, F.lit(epoch_id), f"{table_dir}/quarantine", epoch_id, [epoch_id])
        records.unpersist()
        # The greatest counts, so the earliest file is kept as the negative of its number.
        seen = files.select("digest", (-F.col("file_id")).alias("earliest"))
        versions.upsert(seen, F.lit(0), f"{table_dir}/contents", epoch_id, "digest", "earliest")
        files.unpersist()

    stream = spark.readStream.format("binaryFile").schema(FILE).option("maxBytesPerTrigger", bytes_per_trigger).load(folder)
    return _start(stream.writeStream.foreachBatch(read_files), checkpoint_dir, available_now)


def read_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """The cleaned order lines with the file each came from."""
    deliveries = spark.createDataFrame([], ORDER_LINE_SCHEMA).withColumn("place", F.lit(None).cast(PLACE))
    lines = versions.read_table(spark, f"{table_dir}/lines", cleaned_deliveries(deliveries, order="place").schema)
    return lines.where("ok").select(*CLEAN_COLUMNS, "place.file_id")


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records with a wrong number of fields or no row number, with their file and text."""
    return versions.read_table(spark, f"{table_dir}/quarantine", QUARANTINE)
