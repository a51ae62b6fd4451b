"""Sources against brute-force readings: CSV exports, redelivery, selections (odd and sf0.01 tables)."""

from __future__ import annotations

import csv
import io

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import filters
from ledgerlens.plans import inputs, publishing
from ledgerlens.plans.exports import write_export_landing
from ledgerlens.schema import CSV_HEADER, MISSING_TOKENS
from ledgerlens.session import new_output_dir
from ledgerlens.sources import exports, versions
from ledgerlens.sources.landing import latest_deliveries, read_order_lines, read_table
from ledgerlens.streaming import csv_folder
from tests.conftest import tables


def python_records(content: bytes) -> list[list[str]]:
    """Brute force: the standard library's CSV reader over the decoded file."""
    rows = list(csv.reader(io.StringIO(content.decode("iso-8859-1"), newline="")))
    return [r for r in rows if r]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_records_match_csv_module(spark, scale):
    files = read_table(spark, tables(scale), "export_files")
    ours = exports.parsed_records(files).select("file_id", "record_no", "n_fields", "fields").collect()
    by_file: dict[int, list] = {}
    for r in ours:
        by_file.setdefault(r.file_id, []).append(r)
    for f in files.select("file_id", "content").collect():
        expected = python_records(bytes(f.content))
        got = sorted(by_file.get(f.file_id, []), key=lambda r: r.record_no)
        assert len(got) == len(expected) - 1
        for row, exp in zip(got, expected[1:]):
            assert row.n_fields == len(exp)
            fields = [v for v in row.fields[: len(exp)]]
            assert fields == [v if v != "" else None for v in exp]


def test_quotes_inside_unquoted_fields_are_text(spark):
    # Made-up records with quotes in odd places.
    text = 'a,b,c\n1,12" pipe,x\n2,"9"" pipe, long",y\n3,plain,"two\nlines"\n4,5" x 7",\n5,"",""""\n6,"open'
    files = spark.createDataFrame([(1, bytearray(text.encode()))], "file_id long, content binary")
    found = [[v or "" for v in r.fields] for r in exports.parsed_records(files).orderBy("record_no").collect()]
    assert found[:-1] == python_records(text.encode())[1:-1]


def test_read_sales_csv_types_and_tokens(spark, tmp_path):
    # Made-up export for the test: quoted comma and quote, a line break in a
    # product name, missing tokens, a short record, CRLF endings.
    header = ",".join(CSV_HEADER) + ",Notes"
    rows = [
        '1,EU-1,03-04-2012,05-04-2012,First Class ,C1,"São ""x"", y",Consumer,Köln,,Germany,,EU,Central,P1,Furniture,Chairs,"Chair\nwith arms",12.5,2,0.1,3.25,1.5,High,',
        "2,EU-2,NA,#N/A,Same Day,C2,Ann,Corporate,Lyon,,France,,N/A,Central,P2,Technology,Phones,Phone,N/A,3,0,nan,2,Low,note",
        "3,EU-3,01-01-2013,02-01-2013,Same Day,C3,Bo",
    ]
    content = ("\r\n".join([header, *rows]) + "\r\n").encode("iso-8859-1")
    files = spark.createDataFrame([(7, "orders_export_20240101_000000.csv", len(content), bytearray(content))], "file_id long, file_name string, byte_size long, content binary")
    out = {r.row_id: r for r in exports.read_sales_csv(files).collect()}
    assert out[1].customer_name == 'São "x", y' and out[1].product_name == "Chair\nwith arms"
    assert out[1].ship_mode == "First Class " and out[1].sales == 12.5 and out[1].quantity == 2
    assert out[2].order_date is None and out[2].market is None and out[2].sales is None and out[2].profit is None
    assert out[3].customer_name == "Bo" and out[3].segment is None
    good, bad, counts = write_export_landing(files, str(tmp_path / "landing"))
    assert sorted(r.row_id for r in good.collect()) == [1, 2]
    assert [(r.record_no, r.n_fields, r.text) for r in bad.collect()] == [(3, 7, rows[2])]
    assert [tuple(r) for r in counts.select("file_id", "records", "good", "quarantined").collect()] == [(7, 3, 2, 1)]
    (tmp_path / "export.csv").write_bytes(content)
    from_disk = exports.read_sales_csv(exports.csv_files(spark, str(tmp_path / "export.csv"))).drop("file_id")
    assert {r.row_id: r for r in from_disk.collect()} == {r.row_id: r for r in exports.read_sales_csv(files).drop("file_id").collect()}
    assert "NA" in MISSING_TOKENS


def test_repeated_files_are_read_once(spark):
    files = read_table(spark, tables("sf0.01"), "export_files")
    audit = exports.export_file_audit(files).collect()
    digests = {}
    for f in files.select("file_id", "content").collect():
        digests.setdefault(bytes(f.content), []).append(f.file_id)
    for r in audit:
        same = [i for i in digests_of(digests, r.file_id) if i < r.file_id]
        assert r.repeat_of == (min(same) if same else None)
        assert r.records == r.good + r.quarantined
    kept = {r.file_id for r in exports.distinct_files(files).select("file_id").collect()}
    assert kept == {min(ids) for ids in digests.values()}


def digests_of(digests: dict, file_id: int) -> list[int]:
    return next(ids for ids in digests.values() if file_id in ids)


def test_latest_deliveries_matches_pandas(spark):
    raw = read_order_lines(spark, tables("odd"))
    ours = latest_deliveries(raw).toPandas().sort_values("row_id").reset_index(drop=True)
    pdf = raw.toPandas()
    expected = pdf.sort_values("loaded_at").groupby("row_id", as_index=False).tail(1).sort_values("row_id").reset_index(drop=True)
    assert list(ours.row_id) == list(expected.row_id)
    assert (ours.loaded_at.values == expected.loaded_at.values).all()
    pd.testing.assert_series_equal(ours.order_date, expected.order_date, check_names=False)


def brute_force_members(lines: pd.DataFrame, sels: pd.DataFrame) -> set[tuple[int, int]]:
    pairs = set()
    for s in sels.itertuples():
        for line in lines.itertuples():
            ok = True
            for dim, lst in filters.SELECTION_LISTS.items():
                value = getattr(line, dim)
                allowed = getattr(s, lst)
                if value is None or (allowed is not None and value not in list(allowed)):
                    ok = False
            lo = None if pd.isna(s.sales_min) else s.sales_min
            hi = None if pd.isna(s.sales_max) else s.sales_max
            if lo is not None and float(line.sales) < lo or hi is not None and float(line.sales) > hi:
                ok = False
            if ok:
                pairs.add((s.selection_id, line.row_id))
    return pairs


def test_selection_members_match_brute_force(spark):
    lines = spark.createDataFrame(
        [
            (1, 2023, "EU", "Furniture", "Chairs", "Consumer", 10.0),
            (2, 2024, "US", "Technology", "Phones", "Corporate", 500.0),
            (3, 2024, "EU", "Furniture", "Tables", "consumer", 20.0),
            (4, 2022, "APAC", "Office Supplies", "Paper", "Home Office", 5.0),
            (5, 2024, None, "Furniture", "Chairs", "Consumer", 7.0),
        ],
        "row_id int, year int, market string, category string, sub_category string, segment string, sales double",
    )
    # Made-up saved selections: NULL lists, empty lists, wrong case, trailing space, open bounds.
    sels = spark.createDataFrame(
        [
            (1, None, None, None, None, None, None, None),
            (2, [2024], ["EU", "US"], None, None, None, 10.0, None),
            (3, None, None, ["furniture"], None, None, None, None),
            (4, None, None, None, [], None, None, None),
            (5, [2023, 2024, 2024], None, ["Furniture"], None, ["Consumer ", "Consumer"], None, 15.0),
            (6, [], None, None, None, None, None, None),
        ],
        "selection_id int, years array<int>, markets array<string>, categories array<string>, sub_categories array<string>, segments array<string>, sales_min double, sales_max double",
    )
    got = {(r.selection_id, r.row_id) for r in filters.selection_members(lines, sels).collect()}
    assert got == brute_force_members(lines.toPandas(), sels.toPandas())


def test_fields_with_an_empty_first_one_and_a_very_long_quoted_one(spark):
    long = "x, " * 40_000
    records = [(",a,b",), (f'1,"{long}",2',), ('"a ""b""",,',)]
    rows = spark.createDataFrame(records, "text string").select(exports.split_fields(F.col("text")).alias("f")).collect()
    assert [r.f for r in rows] == [[None, "a", "b"], ["1", long, "2"], ['a "b"', None, None]]


def test_a_record_cut_inside_quotes_takes_the_rest_of_its_file(spark, tmp_path):
    # Made-up exports for the test: an unclosed quote, only a header, and nothing at all.
    cut = 'Row ID,Segment\r\n\r\n1,Consumer\r\n2,"Corp' + "orate\n3,x" * 20_000
    texts = {1: cut, 2: "Row ID,Segment\n", 3: ""}
    files = spark.createDataFrame([(i, "f.csv", len(t), bytearray(t.encode())) for i, t in texts.items()], "file_id long, file_name string, byte_size long, content binary")
    records = exports.parsed_records(files).orderBy("record_no").collect()
    assert [(r.file_id, r.record_no, r.text) for r in records] == [(1, 1, "1,Consumer"), (1, 2, cut[cut.index("2,") :])]
    _, _, counts = write_export_landing(files, str(tmp_path / "landing"))
    assert {r.file_id: (r.records, r.good + r.quarantined) for r in counts.collect()} == {1: (2, 2), 2: (0, 0), 3: (0, 0)}


def test_versions_repeated_or_stopped_change_nothing(spark):
    path = new_output_dir(spark, "test_versions")
    versions.create_table(spark, path)
    rows = spark.range(5).select(F.col("id").alias("row_id"), F.lit(1).alias("loaded_at"))
    part = F.col("row_id") % 2
    for version, batch in enumerate([rows, rows.where("row_id = 3").withColumn("loaded_at", F.lit(2))]):
        for _ in range(2):
            versions.upsert(batch, part, path, version, "row_id", "loaded_at")
    found = sorted(map(tuple, versions.read_table(spark, path, rows.schema).collect()))
    assert found == [(0, 1), (1, 1), (2, 1), (3, 2), (4, 1)]
    # Files of a run that stopped before its last step are not part of the table.
    rows.write.parquet(f"{path}/data-stopped")
    assert versions.read_table(spark, path, rows.schema).count() == 5


def test_publishing_again_changes_nothing(spark, sf0001):
    path = new_output_dir(spark, "test_publishing")
    lines = inputs.script_lines(spark, sf0001)
    assert publishing.publish_lines(lines, path, 1).where("change = 'added'").count() == lines.count()
    assert publishing.publish_lines(lines, path, 2).isEmpty()
    changed = lines.where("row_id % 2 = 0").withColumn("segment", F.nullif("segment", F.lit("Consumer")))
    changes = {r.change: r.n for r in publishing.publish_lines(changed, path, 3).groupBy("change").agg(F.count("*").alias("n")).collect()}
    assert changes == {"removed": lines.where("row_id % 2 = 1").count(), "changed": lines.where("row_id % 2 = 0 and segment = 'Consumer'").count()}


def test_an_export_is_split_once_and_its_header_searched_once(spark):
    files = read_table(spark, tables("odd"), "export_files")
    plan = exports.typed_records(files)._jdf.queryExecution().optimizedPlan().toString()
    per_record, _, per_file = plan.partition("Generate")
    assert "array_position" not in per_record and "array_position" in per_file
    assert plan.count(exports.ENCODING) == 1


def test_odd_export_files_keep_their_records(spark, tmp_path):
    # Made-up exports for the test: columns in another order, one name twice, an id for two files, no id, no content.
    rows = [
        (1, "Segment,Row ID,Segment\nConsumer,1,x\n,NA,y\n"),
        (1, "Row ID,Sales\n2,nan\n3,4.5\n4,1,1\n"),
        (2, "Row ID,Sales\n2,nan\n3,4.5\n4,1,1\n"),
        (None, "Row ID\n5\n"),
        (3, None),
        (3, None),
    ]
    files = spark.createDataFrame(
        [(i, "f.csv", t and len(t), t and bytearray(t.encode())) for i, t in rows], "file_id long, file_name string, byte_size long, content binary"
    )
    good, bad, counts = write_export_landing(files, str(tmp_path / "landing"))
    found = {(r.file_id, r.row_id, r.segment, r.sales) for r in good.collect()}
    assert found == {(1, 1, "Consumer", None), (1, None, None, None), (1, 2, None, None), (1, 3, None, 4.5)}
    assert [(r.file_id, r.record_no, r.n_fields, r.header_fields, r.text) for r in bad.collect()] == [(1, 3, 3, 2, "4,1,1")]
    assert sorted(tuple(r) for r in counts.collect()) == [(1, 5, 4, 1), (1, 5, 4, 1), (3, 0, 0, 0), (3, 0, 0, 0)]
    keys = {(r.file_id, r.first_file_id) for r in exports.content_key(files).collect()}
    assert keys == {(1, 1), (2, 1), (None, None), (3, 3)}


def test_a_stream_of_exports_numbers_and_hashes_each_file_once(spark, tmp_path):
    # Made-up exports for the test: the third repeats the first.
    texts = ["Row ID,Segment\n1,Consumer\nx,y\n", "Row ID,Segment\n1,Corporate\n2\n", "Row ID,Segment\n1,Consumer\nx,y\n"]
    (tmp_path / "files").mkdir()
    for i, text in enumerate(texts):
        (tmp_path / "files" / f"{i}.csv").write_text(text)
    numbered = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def number(path):
        numbered.add(1)
        return int(path.rsplit("/", 1)[1].split(".")[0])

    work = new_output_dir(spark, "test_csv_folder")
    query = csv_folder.start_csv_folder(spark, str(tmp_path / "files"), f"{work}/table", f"{work}/checkpoint", number("path"))
    query.awaitTermination()
    assert query.exception() is None
    assert numbered.value == len(texts)
    bad = csv_folder.read_quarantine(spark, f"{work}/table").collect()
    assert sorted(tuple(r) for r in bad) == [(0, 2, "x,y"), (1, 2, "2")]
