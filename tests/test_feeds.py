"""Text feeds: nothing is lost on the way out and back, and damaged records are set aside. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions.columns import parse_timestamp
from tessera.sources.feeds import column_figures, import_feed, write_feed
from tessera.sources.tables import SCHEMAS, SchemaMismatch, read_table
from tests.oracle import duck

TEXTS = ["plain", "", None, " padded\t", "a,b", 'say "hi"', '"', '""', ",", "two\nlines", "\r\nwindows\r\n", "old\rmac", "\n", "#no comment",
         "é é 🙂", "back\\slash", '\\"', "null", "NaN", "'", " ", "x" * 100_000, " ", '"quoted"', 'ends with "', "﻿text"]
SCHEMA = "id int, text string, x double, n bigint, ts timestamp_ntz, ok boolean, last string"


@pytest.fixture(scope="module")
def table(spark):
    stamps = [None, dt.datetime(2021, 2, 3, 4, 5, 6, 789012), dt.datetime(2018, 11, 4, 0, 30), dt.datetime(1, 1, 1), dt.datetime(9999, 12, 31, 23, 59, 59, 999999)]
    numbers = [0.1 + 0.2, -0.0, 1e-300, 1.7976931348623157e308, float("inf"), None, 5e-324]
    rows = [(i, t, numbers[i % 7], [2**63 - 1, None, -(2**63)][i % 3], stamps[i % 5], [True, False, None][i % 3], TEXTS[-i]) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows * 2 + [(None,) * 7], SCHEMA)


def comparable(df):
    return sorted(map(repr, df.collect()))


def test_every_value_comes_back(spark, table, tmp_path):
    write_feed(table.repartition(3), f"{tmp_path}/feed", rows_per_file=7)
    read, damaged = import_feed(spark, f"{tmp_path}/feed", table.schema, f"{tmp_path}/table")
    assert read.schema.simpleString() == table.schema.simpleString()
    assert comparable(read) == comparable(table)
    assert damaged.count() == 0


def test_empty_table_and_one_column(spark, table, tmp_path):
    write_feed(table.filter("false"), f"{tmp_path}/none")
    read, damaged = import_feed(spark, f"{tmp_path}/none", table.schema, f"{tmp_path}/table")
    assert (read.count(), damaged.count()) == (0, 0)


def test_null_is_an_empty_field_and_an_empty_text_a_pair_of_quotes(spark, tmp_path):
    write_feed(spark.createDataFrame([(None, "", 'a "b", c')], "a string, b string, c string").coalesce(1), f"{tmp_path}/feed")
    [file] = tmp_path.glob("feed/*.csv")
    assert file.read_text() == 'a,b,c\n,"","a ""b"", c"\n'


def test_damaged_records_are_set_aside(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(
        "extra,n,name,ts\n"
        "x,1,good,2021-01-01 10:00:00\n"
        "x,one,bad number,2021-01-01 10:00:00\n"
        "x,2,bad time and number,soon\n"
        "x,3\n"
        'x,4,"spans\ntwo lines",2021-01-01 10:00:00.123456\n'
        "x,5,too,many,2021-01-01 10:00:00\n"
        "x,99999999999,too large,\n"
        "x,,,\n")
    schema = spark.createDataFrame([], "name string, n int, ts timestamp_ntz").schema
    read, damaged = import_feed(spark, f"{tmp_path}/feed.csv", schema, f"{tmp_path}/table")
    assert sorted(map(tuple, read.na.fill({"n": -1, "name": "-"}).collect())) == [
        ("-", -1, None), ("good", 1, dt.datetime(2021, 1, 1, 10)), ("spans\ntwo lines", 4, dt.datetime(2021, 1, 1, 10, 0, 0, 123456))]
    found = sorted((r["damage"], r["record"] or r["texts"]["name"]) for r in damaged.collect())
    assert found == [("fields", "x,3"), ("fields", "x,5,too,many,2021-01-01 10:00:00"), ("n", "bad number"), ("n", "too large"), ("ts", "bad time and number")]


def test_missing_column_and_files_that_differ(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "a.csv").write_text("a,b\n1,2\n")
    schema = lambda names: spark.createDataFrame([], names).schema
    with pytest.raises(SchemaMismatch, match="missing: c"):
        import_feed(spark, f"{tmp_path}/feed", schema("a int, c int"), f"{tmp_path}/one")
    (tmp_path / "feed" / "b.csv").write_text("b,a\n3,4\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        import_feed(spark, f"{tmp_path}/feed", schema("a int, b int"), f"{tmp_path}/two")


def test_reviews_come_back_identical(spark, odd, tmp_path):
    reviews = read_table(spark, odd, "order_reviews")
    write_feed(reviews, f"{tmp_path}/feed")
    read, _ = import_feed(spark, f"{tmp_path}/feed", SCHEMAS["order_reviews"], f"{tmp_path}/table")
    assert read.exceptAll(reviews).count() == reviews.exceptAll(read).count() == 0


def test_column_figures_equal_sql(spark, odd):
    got = {r["column_name"]: tuple(r)[2:] for r in column_figures(read_table(spark, odd, "order_reviews"), "order_reviews").collect()}
    for f in SCHEMAS["order_reviews"]:
        text = f"coalesce(sum(length({f.name})), 0)" if f.dataType.simpleString() == "string" else "NULL"
        assert got[f.name] == duck(odd).execute(
            f"SELECT count(*), count(*) - count({f.name}), count(DISTINCT {f.name}), {text} FROM order_reviews").fetchone()


def test_timestamps_keep_their_clock_time_in_any_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")  # no clock there showed 2018-11-04 00:30
    try:
        rows = spark.createDataFrame([("2018-11-04 00:30:00", "04/11/2018 00:30"), ("soon", "31/31/2018 00:30"), (None, None)], "a string, b string")
        got = rows.select(parse_timestamp("a"), parse_timestamp("b", "dd/MM/yyyy HH:mm")).collect()
        assert list(map(tuple, got)) == [(dt.datetime(2018, 11, 4, 0, 30),) * 2, (None, None), (None, None)]
        with pytest.raises(Exception, match="soon"):
            rows.select(parse_timestamp(F.col("a"), strict=True)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
