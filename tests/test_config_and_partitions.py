"""Argument parsing, partition lists and time partitions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeq.config import EtlConfig, parse_bool, parse_partition_list, run_suffix, table_name_for
from lakeq.functions.timeparts import check_partition_columns, time_part, with_time_partitions

AT = dt.datetime(2024, 1, 25, 13, 45, 30, 778549, tzinfo=dt.timezone.utc)


def arguments(**changes):
    args = {
        "input_database": "db", "input_table_prefix": "raw_", "output_bucket": "/lake/",
        "output_path": "processed/", "output_format": "Parquet", "enable_quality_checks": "TRUE",
        "quality_report_path": "quality-reports/", "bad_data_path": "bad-data/", "filter_bad_data": "yes",
        "enable_partitioning": "true", "partition_columns": " Year,MONTH , hour",
    }
    args.update(changes)
    return args


def test_argument_parsing():
    config = EtlConfig.from_arguments(arguments(), run_id="jr_0123456789abcdefXYZ")
    assert config.output_format == "parquet"
    assert config.enable_quality_checks is True
    assert config.filter_bad_data is False
    assert config.partition_columns == ("year", "month", "hour")
    assert config.output_dir("raw_sales") == "/lake/processed/raw_sales"
    assert config.report_dir("raw_sales") == "/lake/quality-reports/raw_sales_0123456789abcdefXYZ.json"


def test_bad_format_rejected_before_reading():
    with pytest.raises(ValueError):
        EtlConfig.from_arguments(arguments(output_format="avro"))


def test_partitioning_off_gives_no_keys():
    assert EtlConfig.from_arguments(arguments(enable_partitioning="false")).partition_columns == ()


def test_small_parsers():
    assert parse_bool("tRuE") and not parse_bool("1") and not parse_bool(None)
    assert parse_partition_list("a, ,B") == ("a", "b")
    assert run_suffix("jr_0123456789abcdefXYZ") == "0123456789abcdefXYZ"
    assert run_suffix("plainid") == "plainid"
    assert table_name_for("Store Visits") == "raw_store_visits"
    assert table_name_for("Sales-Data") == "raw_sales_data"


def test_bookmark_mode_validated():
    with pytest.raises(ValueError):
        EtlConfig(bookmark="sometimes")


def test_time_parts_of_pinned_instant(spark):
    row = spark.range(1).select(*[time_part(p, AT).alias(p) for p in ("year", "month", "day", "hour", "minute")]).collect()[0]
    assert tuple(row) == (2024, 1, 25, 13, 45)


def test_time_partition_replaces_any_case_in_place(spark):
    df = spark.createDataFrame([(1, 1999)], "id int, Year int")
    out = with_time_partitions(df, ["year", "month"], AT)
    assert out.columns == ["id", "year", "month"]
    assert tuple(out.collect()[0]) == (1, 2024, 1)


def test_partition_list_checks(spark):
    df = spark.createDataFrame([(1, "x")], "id int, region string")
    check_partition_columns(df, ["year", "region"])
    with pytest.raises(ValueError):
        check_partition_columns(df, ["year", "week"])
    with pytest.raises(ValueError):
        check_partition_columns(df, ["year", "Year"])


def test_instant_may_be_a_column(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 5, 1, 0, tzinfo=dt.timezone.utc),)], "ts timestamp")
    out = with_time_partitions(df, ["day"], F.col("ts")).collect()[0]
    assert out.day == 5


def test_type_widening():
    from pyspark.sql import types as T

    from lakeq.sources.crawler import widen_schema, widen_type
    assert widen_type(T.IntegerType(), T.LongType()) == T.LongType()
    assert widen_type(T.LongType(), T.DoubleType()) == T.DoubleType()
    assert widen_type(T.DateType(), T.TimestampType()) == T.TimestampType()
    assert widen_type(T.LongType(), T.StringType()) == T.StringType()
    assert widen_type(T.NullType(), T.DateType()) == T.DateType()
    a = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("x", T.StringType())])
    b = T.StructType([T.StructField("id", T.LongType()), T.StructField("y", T.DoubleType())])
    assert widen_schema(a, b).simpleString() == "struct<id:bigint,x:string,y:double>"
