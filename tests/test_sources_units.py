"""Landing parsers, CSV round trip and layout jobs on small hand-built inputs."""

import datetime as dt
import glob
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from vaultspark import retail
from vaultspark.plans import landing as landing_jobs
from vaultspark.sources import landing, layout
from vaultspark.streaming import jobs

HEADER = "customer_id,first_name,last_name,email,phone,address,city,state,zip_code,created_date,updated_date"


def _lines(spark, file_name, lines):
    return spark.createDataFrame([(file_name, i + 1, line) for i, line in enumerate(lines)],
                                 "file_name string, line_no bigint, line string")


def test_csv_parse_quarantines_and_accounts_for_every_line(spark):
    lines = [
        "﻿" + HEADER,
        '1,Ann,Lee,a@x.test,555-1000,"1 Main St, Apt 2",Town,NY,00501,2024-01-02,2024-02-03\r',
        '2,Bo,"Say ""hi""",b@x.test,,2 Elm,Town,ny,01234-5678,2024-01-02,',
        "",
        "C-3,Cy,Do,c@x.test,555-1,3 Oak,Town,TX,12345,2024-01-02,2024-01-03",
        "4,Di,Ed,d@x.test,555-1,4 Oak,Town,TX,12345,2024-02-30,2024-01-03",
        "5,Ed,Fa,e@x.test,555-1,5 Oak,Town,TX,12345,2024-01-02",
        "6,Fi,Go,f@x.test,555-1,6 Oak,Town,TX,12345,13/01/2024,2024-01-03",
        '7,G"i,Ho,g@x.test,555-1,7 Oak,Town,TX,12345,2024-01-02,2024-01-03',
    ]
    parsed = landing.parse_csv_lines(_lines(spark, "drop/c.csv", lines))
    valid = {r.customer_id: r for r in parsed.valid.collect()}
    reasons = {r.line_no: r.reason for r in parsed.quarantine.collect()}
    assert set(valid) == {1, 2}
    assert valid[1].address == "1 Main St, Apt 2" and valid[1].zip_code == "00501"
    assert valid[1].updated_date == dt.date(2024, 2, 3)
    assert valid[2].last_name == 'Say "hi"' and valid[2].phone is None and valid[2].updated_date is None
    assert valid[2].state == "ny" and valid[2].zip_code == "01234-5678"
    assert reasons == {5: "bad_customer_id", 6: "bad_type", 7: "field_count", 8: "bad_type", 9: "malformed_csv"}
    assert len(valid) + len(reasons) + 1 + 1 == len(lines)


def test_conform_types_nulls_values_that_do_not_fit(spark):
    lines = [HEADER, 'x1,A,B,c,"",e,f,g,007,2024-13-01,2024-01-01', "1,A,B,c,d,e,f,g,h"]
    rows = landing.conform_csv_lines(_lines(spark, "drop/c.csv", lines)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.customer_id, r.zip_code, r.created_date, r.updated_date) == (None, "007", None, dt.date(2024, 1, 1))
    assert r.phone is None
    fails = {r.column_name: (r.checked, r.failed) for r in landing.type_failures(_lines(spark, "drop/c.csv", lines)).collect()}
    assert fails["customer_id"] == (1, 1) and fails["created_date"] == (1, 1) and fails["city"] == (1, 0)
    assert fails["phone"] == (0, 0)


def test_json_parse_types_and_quarantine(spark):
    # Made-up order lines for the test, including deliberately broken ones.
    lines = [
        '{"order_id": 1, "customer_id": 5, "order_date": "2024-01-02", "total_amount": 12.5, "status": "PENDING"}\r',
        '{"order_id": 2, "customer_id": null, "total_amount": 7, "note": "gift w\\u00e4ll"}',
        '{"order_id": 3, "total_amount": "12.50"}',
        '{"order_id": 4, "order_date": "2024-02-30"}',
        '{"order_id": 5, "total_amount": 1.234}',
        '{"order_id": 6, "cus',
        "",
        '{"customer_id": 9}',
        '{"order_id": 7, "status": "caf\\u00e9 "}',
        '{"order_id": 8}] x',
        '{"order_id": 9}} x',
        '{"order_id": 10}, {"order_id": 11}',
        '{"order_id": 12}\r\r x',
    ]
    parsed = landing.parse_json_lines(_lines(spark, "drop/o.json", lines))
    valid = {r.order_id: r for r in parsed.valid.collect()}
    reasons = {r.line_no: r.reason for r in parsed.quarantine.collect()}
    assert set(valid) == {1, 2, 7}
    assert float(valid[1].total_amount) == 12.5 and valid[1].order_date == dt.date(2024, 1, 2)
    assert valid[2].customer_id is None and float(valid[2].total_amount) == 7.0
    assert valid[7].status == "café "
    assert reasons == {3: "bad_total_amount", 4: "bad_order_date", 5: "bad_total_amount", 6: "malformed_json",
                       8: "bad_order_id", 10: "malformed_json", 11: "malformed_json", 12: "malformed_json", 13: "malformed_json"}


def test_only_one_trailing_carriage_return_is_dropped(spark):
    # Made-up customer lines for the test.
    fields = "1,a,b,c,d,e,f,g,h,2024-01-02,2024-01-03"
    lines = _lines(spark, "drop/c.csv", ["header", f"{fields}\r", f"{fields}\r\r", "\r"])
    parsed = landing.parse_csv_lines(lines)
    assert [r.line_no for r in parsed.valid.collect()] == [2]
    assert [(r.line_no, r.reason) for r in parsed.quarantine.collect()] == [(3, "bad_type")]
    conformed = {r.line_no: r.updated_date for r in landing.conform_csv_lines(lines).collect()}
    assert conformed == {2: dt.date(2024, 1, 3), 3: None}
    assert {r.column_name: r.failed for r in landing.type_failures(lines).collect()}["updated_date"] == 1


def _orders(spark):
    rows = [
        (1, 5, dt.date(2024, 1, 2), "12.50", "PENDING ", dt.date(2024, 1, 2), "f1", dt.datetime(2024, 1, 2, 1),
         dt.datetime(2024, 1, 2, 3)),
        (1, 5, dt.date(2024, 1, 2), "12.50", "PENDING ", dt.date(2024, 1, 2), "f1", dt.datetime(2024, 1, 2, 1),
         dt.datetime(2024, 1, 2, 3)),
        (2, None, None, None, "", None, "f2", dt.datetime(2024, 1, 3, 23, 59), dt.datetime(2024, 1, 4)),
        (3, 6, dt.date(2024, 1, 5), "-3.20", 'say "x", ok', dt.date(2024, 1, 5), "f3", dt.datetime(2024, 1, 5),
         dt.datetime(2024, 1, 9)),
    ]
    df = spark.createDataFrame(rows, "order_id bigint, customer_id bigint, order_date date, total_amount string, "
                                     "status string, created_date date, source_file string, extract_ts timestamp, "
                                     "landed_ts timestamp")
    return df.withColumn("total_amount", F.col("total_amount").cast("decimal(10,2)")).select(
        *retail.ORDER_SCHEMA.fieldNames())


def test_csv_export_round_trip_keeps_nulls_spaces_and_repeats(spark):
    df = _orders(spark)
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    layout.write_csv(df, path)
    back = layout.read_csv(spark, path, retail.ORDER_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())
    text = "".join(open(f).read() for f in glob.glob(path + "/*.csv"))
    assert text.startswith("order_id,") and "2024-01-02" in text and "-3.20" in text


def test_partitioned_write_puts_rows_under_their_utc_date(spark):
    df = _orders(spark)
    path = tempfile.mkdtemp(prefix="part-") + "/out"
    layout.write_partitioned_by_date(df, path)
    dirs = sorted(os.path.basename(p) for p in glob.glob(path + "/load_date=*"))
    assert dirs == ["load_date=2024-01-02", "load_date=2024-01-03", "load_date=2024-01-05"]
    back = spark.read.parquet(path)
    assert back.where("load_date = date'2024-01-03'").count() == 1
    assert sorted(back.drop("load_date").select(*df.columns).collect()) == sorted(df.collect())


def test_compact_and_zorder_keep_rows_and_bound_files(spark):
    df = spark.range(0, 4000).select(
        (F.col("id") % 97).alias("customer_id"),
        F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 365).cast("int")).alias("order_date"),
        F.col("id").alias("order_id"))
    base = tempfile.mkdtemp(prefix="layout-")
    df.repartition(40).write.parquet(base + "/small")
    compacted = layout.compact(spark, base + "/small", base + "/compact", 4)
    assert len(glob.glob(base + "/compact/*.parquet")) <= 4
    assert sorted(compacted.collect()) == sorted(df.collect())
    z = layout.zorder(spark, df, ["customer_id", "order_date"], base + "/z", n_files=8)
    assert sorted(z.collect()) == sorted(df.collect())
    files = glob.glob(base + "/z/*.parquet")
    assert len(files) <= 8
    # Each file covers a narrow slice of at least one clustered column.
    spans = []
    for f in files:
        stats = pq.ParquetFile(f).metadata.row_group(0).column(0).statistics
        spans.append(stats.max - stats.min)
    assert sum(spans) / len(spans) < 97 * 0.75


def test_csv_source_declared_schema_keeps_leading_zeros(spark):
    from vaultspark.sources.readers import read_csv_source
    from pyspark.sql.types import StringType, StructField, StructType, LongType
    folder = tempfile.mkdtemp(prefix="csvsrc-")
    with open(os.path.join(folder, "c.csv"), "w") as fh:
        fh.write("customer_id,zip_code\n1,00501\n2,12345\n")
    declared = StructType([StructField("customer_id", LongType()), StructField("zip_code", StringType())])
    assert [r.zip_code for r in read_csv_source(spark, folder, declared).orderBy("customer_id").collect()] == \
        ["00501", "12345"]
    assert [r.zip_code for r in read_csv_source(spark, folder).orderBy("customer_id").collect()] == [501, 12345]


def test_json_source_reads_declared_fields(spark):
    from vaultspark.sources.readers import read_json_source
    folder = tempfile.mkdtemp(prefix="jsonsrc-")
    with open(os.path.join(folder, "o.json"), "w") as fh:
        fh.write('{"order_id": 1, "status": "PENDING", "extra": 5}\n{"order_id": 2}\n')
    rows = read_json_source(spark, folder, "order_id bigint, status string").orderBy("order_id").collect()
    assert [(r.order_id, r.status) for r in rows] == [(1, "PENDING"), (2, None)]


def test_ingest_carries_on_past_a_missing_feed(spark):
    from vaultspark.plans.warehouse import Warehouse, ingest_succeeded
    folder = tempfile.mkdtemp(prefix="feeds-")
    for spec in retail.SOURCES:
        if spec.table != "products":  # one of four feeds is missing
            spark.createDataFrame([], spec.schema).write.parquet(os.path.join(folder, f"{spec.feed}.parquet"))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    results = wh.ingest(folder)
    assert {t: s for t, s, _ in results} == {"customers": "success", "products": "failed", "orders": "success",
                                            "order_items": "success"}
    assert not ingest_succeeded(results)
    assert set(wh.bronze_table("orders").columns) >= {"ingestion_timestamp", "source_system", "load_id", "source_file"}


def test_csv_parser_round_trips_random_quoted_fields(spark):
    import random
    rnd = random.Random(13)
    alphabet = ['a', 'Z', ' ', ',', '"', 'é', '1', '-', "'"]

    def text():
        return "".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 12)))

    def quote(value):
        if value is None:
            return ""
        if any(ch in value for ch in ',"') or rnd.random() < 0.3:
            return '"' + value.replace('"', '""') + '"'
        return value

    expected, lines = {}, [HEADER]
    for i in range(200):
        fields = [None if rnd.random() < 0.1 else text() for _ in range(8)]
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i)
        row = [str(i + 1), *fields, day.isoformat(), ""]
        lines.append(",".join([row[0], *[quote(f) for f in fields], row[9], row[10]]))
        expected[i + 1] = (*fields, day, None)
    parsed = landing.parse_csv_lines(_lines(spark, "drop/r.csv", lines))
    assert parsed.quarantine.count() == 0
    got = {r.customer_id: (r.first_name, r.last_name, r.email, r.phone, r.address, r.city, r.state, r.zip_code,
                           r.created_date, r.updated_date) for r in parsed.valid.collect()}
    assert got == expected


def test_landed_lines_are_written_once_by_outcome(spark, tmp_path):
    lines = ["order file", '{"order_id": 1, "total_amount": 2.50}', '{"order_id": "x"}', "", '{"order_id": 2}']
    written = landing_jobs.ingested(spark, landing.parse_json_lines(_lines(spark, "drop/o.json", lines)), str(tmp_path), "orders")
    assert sorted(r.order_id for r in written.valid.collect()) == [1, 2]
    assert sorted((r.line, r.reason) for r in written.quarantine.collect()) == [('order file', "malformed_json"), ('{"order_id": "x"}', "bad_order_id")]
    files = written.valid.select("_metadata.file_path").distinct().collect()
    assert files and all("outcome=valid" in f.file_path for f in files)


def test_streamed_order_lines_reach_bronze_once_across_restarts(spark, tmp_path):
    lines = spark.createDataFrame([(1, 10, "a"), (1, 10, "a"), (2, None, None)], "order_item_id long, order_id long, source_file string")
    sink, progress = str(tmp_path / "bronze"), str(tmp_path / "progress")
    for run in range(3):
        if run < 2:
            lines.withColumn("order_id", F.col("order_id") + run).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        jobs.run_available(jobs.bronze_stream(spark, str(tmp_path / "landing"), lines.schema, sink, progress, 1))
    rows = spark.read.parquet(sink)
    assert sorted(map(tuple, rows.select(*lines.columns).collect()), key=repr) == sorted(
        [(1, 10, "a"), (1, 10, "a"), (1, 11, "a"), (1, 11, "a"), (2, None, None), (2, None, None)], key=repr)
    loads = rows.groupBy("load_id").agg(F.count("*").alias("n"), F.countDistinct("ingestion_timestamp").alias("times"), F.min("source_system")).collect()
    assert sorted(map(lambda r: tuple(r)[1:], loads)) == [(3, 1, "sample_data")] * 2
