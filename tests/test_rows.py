"""Packed rows, on values made up for the test."""

from __future__ import annotations

import re
from itertools import product

from pyspark.sql import functions as F

from provider_analytics.functions.rows import packed, unpacked
from provider_analytics.operators import registry
from provider_analytics.operators.deactivations import reconciled_records
from provider_analytics.operators.registry import latest_records
from provider_analytics.schema import LIFECYCLE_DATES

VALUES = [None, "", "\x00", "\x01", "\x02", "\x01\x02", "\x01\x01\x00\x02", "a", "a\x00", "a\x01", "ab", "é", "\U0010ffff"]


def test_packed_rows_sort_as_their_columns_and_unpack(spark):
    rows = list(product(VALUES, VALUES))
    found = spark.createDataFrame(rows, "a string, b string").select("a", "b", packed(["a", "b"]).alias("row")).orderBy("row")
    found = found.select("a", "b", unpacked(F.col("row")).alias("values")).collect()
    assert [(r.a, r.b) for r in found] == sorted(rows, key=lambda row: [(v is None, (v or "").encode()) for v in row])
    assert all(r["values"] == [r.a, r.b] for r in found)


def test_current_records_are_shuffled_and_sorted_as_one_text(spark, capsys):
    rows = [("1", "b", None, "1/2/2017"), ("1", "a", "", "1/2/2017"), ("1", "a", None, "1/1/2017"), ("2", None, "x", "no date")]
    latest = latest_records(spark.createDataFrame(rows, "npi string, city string, state string, last_update_date string"))
    latest.explain()
    sorts = re.findall(r"Sort \[.*", capsys.readouterr().out)
    assert sorts and not any("city" in line for line in sorts)
    assert sorted(tuple(r) for r in latest.collect()) == [rows[1], rows[3]]


def test_larger_tables_are_ranked_in_more_parts(spark, monkeypatch):
    monkeypatch.setattr(registry, "PART_ROWS", 10, raising=False)
    latest = latest_records(spark.range(300).selectExpr("string(id) npi", "'1/2/2017' last_update_date"))
    assert latest.select(F.spark_partition_id()).distinct().count() > 8
    assert latest.count() == 300


def test_frequent_numbers_have_one_current_record(spark):
    numbers = F.expr("case id % 4 when 0 then 'a' when 1 then null else string(id) end").alias("npi")
    rows = spark.range(6000).select(numbers, F.format_string("1/%d/2017", F.col("id") % 28 + 1).alias("last_update_date"), F.col("id").cast("string").alias("city"))
    expected = {}
    for npi, updated, city in map(tuple, rows.collect()):
        expected[npi] = min(expected.get(npi, (0, "")), (-int(updated.split("/")[1]), city))
    assert sorted(map(str, latest_records(rows).select("npi", "city").collect())) == sorted(f"Row(npi={n!r}, city={c!r})" for n, (_, c) in expected.items())


def test_reconciled_records_stay_in_the_parts_that_ranked_them(spark, monkeypatch):
    monkeypatch.setattr(registry, "PART_ROWS", 10, raising=False)
    dates = {c: F.lit("1/2/2017").alias(c) for c in ("last_update_date", *LIFECYCLE_DATES)}
    providers = spark.range(300).select(F.col("id").cast("string").alias("npi"), *dates.values())
    reconciled = reconciled_records(providers, spark.range(150).selectExpr("string(id) npi", "'1/3/2017' deactivation_date"))
    assert reconciled.select(F.spark_partition_id()).distinct().count() > 8
    assert reconciled.where("corrected").count() == 150
