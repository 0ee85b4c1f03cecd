"""Tests for column expressions. The mojibake in this file is synthetic test data."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sitecat.errors import MissingInputError
from sitecat.functions import columns, geo, numbers, text, times
from tests import brute_force
from tests.support import INF, NAN, assert_rows, records, parse_utc


def evaluate_expression(spark, expression, values, data_type="string") -> list:
    input_df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    )
    return [
        row["result"]
        for row in records(input_df.select(expression(F.col("value")).alias("result")))
    ]


def assert_evaluates_to(spark, expression, expected: dict, data_type="string") -> None:
    assert evaluate_expression(spark, expression, expected, data_type) == list(
        expected.values()
    )


def test_mojibake_repair_examples(spark):
    unchanged = [None, "", "España", "Ñandú", "Ã", "Ã± ☀", "Ã\x81â‚¬", "Å¡"]
    repaired = {
        "EspaÃ±a\n": "España\n",
        "donâ€™t": "don’t",
        "Ã‘": "Ñ",
        "Ã\x81": "Á",
        "ÃƒÂ±": "Ã±",
    }
    assert_evaluates_to(
        spark, text.repair_text, {value: value for value in unchanged} | repaired
    )


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.text() | st.text("ÃâÂÑñ±€™‘\x81\x91\xa0a\n"), min_size=30, max_size=60)
)
def test_mojibake_repair_matches_python_codecs(spark, texts):
    encoded = [f"ñ{value}".encode() for value in texts]
    mojibake = [
        raw.decode(codec, errors="ignore")
        for raw in encoded
        for codec in ("latin-1", "cp1252")
    ]
    assert_evaluates_to(
        spark,
        text.repair_text,
        {value: brute_force.repair_mojibake(value) for value in texts + mojibake},
    )


def test_lists_are_split_and_stripped(spark):
    assert_evaluates_to(
        spark,
        text.split_list,
        {
            None: [],
            " ,\t,": [],
            "\xa0a b\u3000,,a b,\u200bc": ["a b", "a b", "\u200bc"],
        },
    )


def test_fold_normalizes_case_accents_and_punctuation(spark):
    assert_evaluates_to(
        spark, text.fold, {None: "", "Clínica  L'AVÍ-2": "clinicalavi2", "âß": ""}
    )


def test_truncation_counts_code_points(spark):
    assert_evaluates_to(
        spark,
        lambda value: text.truncate_text(value, 2, "..."),
        {None: None, "🩺🩺": "🩺🩺", "🩺🩺a": "🩺🩺..."},
    )


def test_id_text_strips_float_suffix(spark):
    assert_evaluates_to(
        spark,
        text.id_text,
        {None: "", "32.0": "32", "32.0.0": "32.0", "32.0\n": "32.0\n", "007": "007"},
    )
    assert_evaluates_to(
        spark,
        text.id_text,
        {12345678.0: "12345678", 1.5: "1.5", None: "", NAN: ""},
        "double",
    )
    assert_evaluates_to(spark, text.id_text, {2**63 - 1: str(2**63 - 1)}, "bigint")


def test_missing_value_tokens_require_exact_match(spark):
    assert_evaluates_to(
        spark,
        text.null_if_missing,
        {"": None, "N/A": None, " N/A": " N/A", "none": "none"},
    )


def test_keywords_match_literally_and_preserve_order(spark):
    expected = {"A.B Health": ["health", "a.b"], "axb": [], None: []}
    assert_evaluates_to(
        spark,
        lambda value: text.find_keywords(value, ["health", "a.b", "health"]),
        expected,
    )
    assert_evaluates_to(
        spark, lambda value: text.find_keywords(value, []), {"anything": []}
    )


def test_clock_text_disambiguates_repeated_dst_hour(spark):
    expected = {
        None: "N/A",
        parse_utc("2024-03-31T00:59:59"): "31 Mar 2024, 01:59 (CET)",
        parse_utc("2024-03-31T01:00"): "31 Mar 2024, 03:00 (CEST)",
        parse_utc("2024-10-27T00:30"): "27 Oct 2024, 02:30 (CEST)",
        parse_utc("2024-10-27T01:30"): "27 Oct 2024, 02:30 (CET)",
        parse_utc("2024-09-05T22:00"): "06 Sep 2024, 00:00 (CEST)",
    }
    assert_evaluates_to(spark, times.clock_text, expected, "timestamp")


def test_clock_text_uses_zone_abbreviation_when_jvm_formats_offset(spark, monkeypatch):
    # This pattern always formats the zone as an offset, simulating a JVM with missing time zone names.
    monkeypatch.setattr(times, "_CLOCK_FORMAT", "HH:mm (OOOO)")
    expected_by_zone = {
        "Europe/Madrid": ("13:00 (CET)", "14:00 (CEST)"),
        "Atlantic/Canary": ("12:00 (WET)", "13:00 (WEST)"),
        "America/St_Johns": ("08:30 (NST)", "09:30 (NDT)"),
        "+01:00": ("13:00 (GMT+01:00)", "13:00 (GMT+01:00)"),
    }
    for zone, (winter, summer) in expected_by_zone.items():
        expected = {
            parse_utc("2025-01-25T12:00"): winter,
            parse_utc("2025-07-25T12:00"): summer,
            None: "N/A",
        }
        assert_evaluates_to(
            spark,
            lambda timestamp, zone=zone: times.clock_text(timestamp, zone),
            expected,
            "timestamp",
        )


def test_days_and_weeks_are_in_utc(spark):
    sunday_night = parse_utc("2025-03-02T23:59:59.999999")
    before_1970 = parse_utc("1969-12-31T23:59")
    assert_evaluates_to(
        spark,
        times.utc_day,
        {sunday_night: date(2025, 3, 2), before_1970: date(1969, 12, 31)},
        "timestamp",
    )
    assert_evaluates_to(
        spark, times.utc_monday, {sunday_night: date(2025, 2, 24)}, "timestamp"
    )


def test_floor_division_is_exact_across_bigint_range(spark):
    values = [-(2**63), -8, -7, -1, 0, 6, 7, 2**63 - 1]
    assert_evaluates_to(
        spark,
        lambda value: numbers.floor_div(value, 7),
        {value: value // 7 for value in values},
        "bigint",
    )


def test_great_circle_distances(spark):
    def distance_from_madrid(latitude):
        return geo.distance_m(F.lit(40.0), F.lit(-3.0), latitude, F.lit(177.0))

    expected = {
        lat: brute_force.great_circle_metres((40, -3), (lat, 177))
        for lat in (90.0, 0.0, -39.0)
    }
    assert_evaluates_to(
        spark,
        distance_from_madrid,
        expected | {-40.0: 20_015_087, None: None, NAN: None, INF: None},
        "double",
    )


def test_bounding_box_rejects_inverted_bounds():
    with pytest.raises(ValueError):
        geo.BoundingBox(44, 35, -10, 5)


def test_column_aliases_are_coalesced(spark):
    raw_df = spark.createDataFrame(
        [(1, None, "b"), (2, "a", "b")],
        "` ID ` int, `Name` string, `Public Name` string",
    )
    merged_df = columns.coalesce_column_aliases(
        columns.normalize_column_names(raw_df), {"label": ("name", "public_name")}
    )
    assert merged_df.columns == ["id", "label"]
    assert_rows(merged_df, [(1, "b"), (2, "a")])
    with pytest.raises(MissingInputError, match="city"):
        columns.require_columns(merged_df, ["id", "city"], "sites")
