"""Raw CSV export files: split into records, type them, quarantine the malformed.

Each export is one row holding the whole file (ISO-8859-1 bytes), either from
a landed table or read from a path (``csv_files``). A file is split inside its
own row by Spark's JVM functions, so nothing is shuffled to rebuild records:

1. one regular-expression pass finds the records: LF ends a record unless it
   stands between quotes (a CR before it is dropped);
2. another splits each record into RFC 4180 fields (quoted fields may hold
   commas, doubled quotes and line breaks), which are then unquoted;
3. the field count is the number of fields found, so a record whose count
   differs from its file's header can be set aside.

Header names map to order-line columns per file, so column order and extra
columns (such as Notes) do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.schema import CSV_HEADER, MISSING_TOKENS, ORDER_LINE_SCHEMA
from ledgerlens.session import materialize

ENCODING = "ISO-8859-1"
# File ids sent to every executor; more of them are joined by a shuffle.
BROADCAST_FILES = 500_000

_TYPES = {f.name: f.dataType.simpleString() for f in ORDER_LINE_SCHEMA.fields}

# A record: fields and commas up to a line feed outside quotes. A quote opens a
# field only at its start, so 12" pipe is plain text; one that is never closed
# takes the rest of the file. Possessive repeats keep long records from
# exhausting the stack.
_RECORD = r'(?:,|"(?:[^"]++|"")*+"?[^,\n]*+|[^",\n][^,\n]*+)++'


def csv_files(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file, or the files of a folder, as rows of (file_id, file_name, byte_size, content).

    file_id is a hash of the file's full path.
    """
    files = spark.read.format("binaryFile").load(path)
    name = F.element_at(F.split("path", "/"), -1)
    return files.select(F.xxhash64("path").alias("file_id"), name.alias("file_name"), F.col("length").alias("byte_size"), "content")


def parsed_records(files: DataFrame) -> DataFrame:
    """Data records with their fields and their file's header.

    Columns: file_id, record_no (from 1), text, n_fields, header_fields
    (count), header (array of names), places (where each order-line column
    stands, NULL if the header lacks it), fields (array of raw values), values
    (fields with missing tokens as NULL). Blank lines outside quotes are not
    records.
    """
    found = F.regexp_extract_all(F.decode("content", ENCODING), F.lit(_RECORD), F.lit(0))
    texts = F.filter(F.transform(found, lambda r: F.regexp_replace(r, "\r$", "")), lambda r: r != "")
    # The header is worked out before the records become rows, so once per file.
    split = files.select("file_id", texts.alias("_texts"))
    split = split.select("file_id", "_texts", split_fields(F.try_element_at("_texts", F.lit(1))).alias("header"))
    places = [F.nullif(F.array_position("header", name), F.lit(0)).cast("int").alias(col) for name, col in CSV_HEADER.items()]
    split = split.select("*", F.size("header").alias("header_fields"), F.struct(*places).alias("places"))
    # Before a plain explode, Spark would split every file once more to leave out those without records.
    records = split.select("file_id", "header", "header_fields", "places", F.posexplode_outer("_texts").alias("record_no", "text"))
    records = records.where("record_no > 0").withColumns({"record_no": F.col("record_no").cast("long"), "fields": split_fields(F.col("text"))})
    return records.withColumns({"n_fields": F.size("fields"), "values": F.transform("fields", _missing_to_null)})


# A comma and the CSV field after it: a quoted run (doubled quotes inside,
# commas and line breaks allowed) or anything up to the next comma. Possessive
# repeats keep long fields from exhausting the stack.
_FIELD = ',("(?:[^"]++|"")*+"?[^,]*+|[^,]*+)'


def split_fields(text: Column) -> Column:
    """The fields of one CSV record, unquoted; empty fields become NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(f == "", F.lit(None).cast("string"))
        .when(f.startswith('"') & f.endswith('"') & (F.length(f) >= 2), F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'))
        .otherwise(f),
    )


def _missing_to_null(value: Column) -> Column:
    return F.when(~value.isin(list(MISSING_TOKENS)) & (value != ""), value)


def typed_columns(records: DataFrame) -> list[Column]:
    """Order-line columns of ``parsed_records``, by header name; missing tokens become NULL."""
    out = []
    for col in CSV_HEADER.values():
        value = F.try_element_at(records["values"], records[f"places.{col}"])
        kind = _TYPES[col]
        if kind != "string":
            value = F.trim(value).try_cast(kind)
            if kind == "double":
                value = F.nanvl(value, F.lit(None).cast("double"))
        out.append(value.alias(col))
    return out


def content_key(files: DataFrame) -> DataFrame:
    """file_id with the earliest file_id carrying byte-identical content."""
    digest = F.concat_ws(":", F.sha2(F.col("content"), 256), F.col("byte_size").cast("string"))
    keyed = files.select("file_id", digest.alias("_digest"))
    return keyed.select("file_id", F.min("file_id").over(Window.partitionBy("_digest")).alias("first_file_id"))


def distinct_files(files: DataFrame) -> DataFrame:
    """Files with repeated content read once, under the earliest file_id.

    The ids to read are worked out at once, so that the files can be picked
    where they are read instead of being shuffled with their content.
    """
    keys = materialize(content_key(files).where(F.col("file_id") == F.col("first_file_id")).select("file_id"))
    if keys.count() <= BROADCAST_FILES:
        keys = F.broadcast(keys)
    return files.join(keys, "file_id", "left_semi")


def read_sales_csv(files: DataFrame) -> DataFrame:
    """Every record of every file as a typed order line (no de-duplication).

    A record with too few fields keeps its missing trailing fields NULL; one
    with too many fields is dropped. Text is kept as decoded.
    """
    records = parsed_records(files).where(F.col("n_fields") <= F.col("header_fields"))
    return records.select(*typed_columns(records), "file_id")


def typed_records(files: DataFrame, distinct: DataFrame | None = None) -> DataFrame:
    """Every record of files as a typed order line, repeated files read once.

    ``malformed`` marks records whose field count differs from their header's;
    these also keep their text. record_no, n_fields and header_fields tell
    where a record stood and what it held. ``distinct`` takes the
    ``distinct_files`` if they are already known.
    """
    records = parsed_records(distinct_files(files) if distinct is None else distinct)
    malformed = F.col("n_fields") != F.col("header_fields")
    text = F.when(malformed, F.col("text")).alias("text")
    return records.select(*typed_columns(records), "file_id", "record_no", "n_fields", "header_fields", text, malformed.alias("malformed"))


def good_lines(records: DataFrame) -> DataFrame:
    """The order lines of well-formed ``typed_records``."""
    return records.where(~F.col("malformed")).select(*CSV_HEADER.values(), "file_id")


def quarantine(records: DataFrame) -> DataFrame:
    """The malformed ``typed_records``: file_id, record number, field counts and text."""
    return records.where("malformed").select("file_id", "record_no", "n_fields", "header_fields", "text")


def export_file_audit(files: DataFrame) -> DataFrame:
    """Per file: records, good, quarantined, and the earlier file it repeats."""
    records = parsed_records(files)
    counts = records.groupBy("file_id").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("n_fields") == F.col("header_fields")).alias("good"),
    )
    keys = content_key(files)
    repeat_of = F.when(F.col("first_file_id") < F.col("file_id"), F.col("first_file_id"))
    return (
        keys.join(counts, "file_id", "left")
        .select(
            "file_id",
            F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
            F.coalesce(F.col("good"), F.lit(0)).cast("long").alias("good"),
            (F.coalesce(F.col("records"), F.lit(0)) - F.coalesce(F.col("good"), F.lit(0))).cast("long").alias("quarantined"),
            repeat_of.cast("long").alias("repeat_of"),
        )
        .orderBy("file_id")
    )
