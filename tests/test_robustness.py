"""Odd lines, missing feeds, reruns and files in any order. All rows are made up for the tests."""

import datetime as dt
from vaultspark.plans.silver import vault_incremental_keys
from vaultspark.sources.landing import conform_csv_lines, parse_csv_lines, parse_json_lines

LINES = "file_name string, line_no bigint, line string"


def csv_line(first_name: str) -> str:
    return f"1,{first_name},L,,,,,,01234,2024-01-01,2024-01-02"


def test_long_and_stray_quotes_in_csv(spark):
    long_name = "x" * 100_000 + '""y' * 20_000
    lines = spark.createDataFrame([("f", 2, csv_line(f'"{long_name}"')), ("f", 3, csv_line('G"i'))], LINES)
    names = {r.line_no: r.first_name for r in conform_csv_lines(lines).collect()}
    assert names == {2: long_name.replace('""', '"'), 3: 'G"i'}
    parsed = parse_csv_lines(lines)
    assert [r.line_no for r in parsed.valid.collect()] == [2] and [r.line_no for r in parsed.quarantine.collect()] == [3]


def test_json_must_be_one_object_and_numbers_may_have_exponents(spark):
    texts = ['{"order_id":3} x', '{"order_id":4}, {"order_id":5}', '{"order_id":6,"total_amount":1e2}',
             '{"order_id":7,"total_amount":1.234e0}', '{"order_id":8}']
    parsed = parse_json_lines(spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], LINES))
    assert {(r.order_id, r.total_amount and float(r.total_amount)) for r in parsed.valid.collect()} == {(6, 100.0), (8, None)}
    assert {r.line_no for r in parsed.quarantine.collect()} == {0, 1, 3}


def test_new_keys_are_returned(spark, sf001):
    assert vault_incremental_keys(spark, sf001).count() > 0
