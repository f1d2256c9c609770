"""Tests for column expressions. The malformed log lines are synthetic."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tallyard.functions import lines, messages, numbers, paths
from tallyard.functions.line_sets import (
    count_distinct_lines,
    line_word_index,
    sum_over_distinct_lines,
)
from tests.builders import make_df


def check(spark, column, cases: dict, data_type: str = "string"):
    rows = (
        make_df(spark, [(case,) for case in cases], f"value {data_type}")
        .select(column)
        .collect()
    )
    assert dict(zip(cases, (row[0] for row in rows))) == cases


def test_log_level_extracts_leftmost_match(spark):
    cases = {
        "24/03/01 09:00:00 WARN a: retry after ERROR": "WARN",
        "24/03/01 09:00:05 INFO a: no ERROR": "INFO",
        "a WARN stands for INFO here": "WARN",
        "INFO then ERROR": "INFO",
        "DEBUG then INFO": "DEBUG",
        "-Dmode=INFORMAL": "INFO",
        "FATAL TRACE info": "",
        "": "",
    }
    check(spark, lines.log_level(), cases)


def test_log_level_accepts_custom_levels(spark):
    cases = {"FATAL INFO": "FATAL", "INFO FATAL": "INFO", "WARN": ""}
    check(spark, lines.log_level(levels=["INFO", "FATAL"]), cases)
    check(spark, lines.log_level(levels=["WARN"]), {"INFO WARN": "WARN", "INFO": ""})


def test_level_tokens_and_count_occurrences_include_all_matches(spark):
    check(
        spark,
        lines.level_tokens(),
        {"WARN ERRORERROR": ["WARN", "ERROR", "ERROR"], "x": []},
    )
    check(spark, lines.count_occurrences("ERROR"), {"é ERRORERROR 日": 2, "error": 0})


def test_component_is_untrimmed_and_requires_colon(spark):
    cases = {
        "24/03/01 09:00:00 INFO a.B: x: y": "a.B",
        "INFO  a.B : x": "a.B ",
        "INFORMAL WARN c: x": "c",
        "INFO no colon": "",
    }
    check(spark, lines.component(), cases)


@pytest.fixture(params=["UTC", "America/New_York"])
def session_zone(spark, request):
    original_zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield
    spark.conf.set("spark.sql.session.timeZone", original_zone)


def test_timestamp_must_be_valid_and_at_line_start(spark, session_zone):
    def to_epoch_seconds(*parts: int) -> float:
        return datetime(*parts, tzinfo=timezone.utc).timestamp()

    valid = {
        "24/02/29 23:59:59 INFO": to_epoch_seconds(2024, 2, 29, 23, 59, 59),
        "24/03/10 02:30:00": to_epoch_seconds(2024, 3, 10, 2, 30),
        "99/01/02 03:04:05": to_epoch_seconds(2099, 1, 2, 3, 4, 5),
        "00/02/29 00:00:001": to_epoch_seconds(2000, 2, 29),
    }
    out_of_range = [
        "23/02/29 10:00:00",
        "24/01/01 24:00:00",
        "24/01/01 10:00:60",
        "00/00/00 00:00:00",
    ]
    malformed = [
        " 24/01/01 10:00:00",
        "24-01-01 10:00:00",
        "24/1/1 10:00:00  ",
        "24/01/01",
        "",
    ]
    cases = {**valid, **dict.fromkeys(out_of_range + malformed)}
    check(spark, F.unix_seconds(lines.log_timestamp()), cases)
    check(
        spark,
        lines.timestamp_text(),
        {"23/02/29 10:00:00 x": "23/02/29 10:00:00", "x": ""},
    )


def test_masking_replaces_runs_of_ascii_digits_only(spark):
    check(
        spark,
        lines.mask_numbers("value"),
        {"12a-3.45 ٣ $1\n6": "#a-#.# ٣ $#\n#", "x": "x"},
    )


def test_ids_are_strings_and_empty_when_missing(spark):
    application_id = paths.application_id("value")
    container_id = paths.container_id("value")
    ids = F.array(
        paths.cluster_id(application_id),
        paths.app_number(application_id),
        paths.attempt(container_id),
        paths.container_role(container_id),
    )
    cases = {
        "/application_017_0085/container_017_0085_02_000001.log": [
            "017",
            "0085",
            "02",
            "master",
        ],
        "/application_1_2/application_3_4/container_1_2_1_1": [
            "1",
            "2",
            "1",
            "executor",
        ],
        "/application_x/stdout": ["", "", "", None],
    }
    check(spark, ids, cases)


def test_field_extracts_complete_number_from_leftmost_match(spark):
    prefix = "Started reading broadcast variable "
    cases = {
        f"x {prefix}007 {prefix}8": 7,
        f"{prefix}1234567890": None,
        f"{prefix}1234567890 {prefix}8": 8,
        f"{prefix}x": None,
        "something else": None,
    }
    check(spark, messages.BROADCAST_START.field("variable"), cases)


def test_parses_any_number_of_parent_stages(spark):
    parent_ids = list(range(20_000))
    prefix = "Submitting stage 1 with parents "
    cases = {
        f"{prefix}[]": [],
        f"{prefix}{parent_ids}": parent_ids,
        f"{prefix}[1,2]": None,
    }
    check(spark, messages.STAGE_SUBMIT.field("parents"), cases)


def test_sizes_use_powers_of_1024(spark):
    cases = {
        "0.5 B": 0.5,
        "1.5 KB": 1536.0,
        "2 TB": 2.0 * 1024**4,
        "1 PB": None,
        "": None,
    }
    check(spark, numbers.size_in_bytes("value"), cases)


def test_formatting_rounds_half_to_even(spark):
    cases = {
        0.125: "0.12",
        0.135: "0.14",
        2.675: "2.68",
        0.1250000000001: "0.12",
        -1.005: "-1.00",
        1234567.0: "1234567.00",
        1e30: "1" + "0" * 30 + ".00",
        None: "nan",
    }
    check(spark, numbers.format_fixed_point("value", 2), cases, "double")
    ratio = numbers.format_ratio(F.lit(203), "value", 2)
    check(spark, ratio, {200: "1.02", 8: "25.38", 0: "0.00"}, "long")


def test_line_set_aggregates_ignore_duplicates(spark):
    amounts = {-65: 1, -1: 2, 0: 0, 63: 2**31 - 1, 62: 2**31 - 1, 64: 5, 2**62: 7}
    df = make_df(spark, list(amounts.items()) * 3, "line_no long, amount int")
    subtotals_df = df.groupBy(line_word_index()).agg(
        count_distinct_lines().alias("lines"),
        count_distinct_lines(F.col("amount") > 2).alias("large"),
        sum_over_distinct_lines("amount").alias("amount"),
    )
    totals = subtotals_df.groupBy().sum("lines", "large", "amount").first()
    assert tuple(totals) == (7, 4, sum(amounts.values()))
