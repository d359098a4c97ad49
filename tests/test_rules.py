"""Edge-case tests for the reporting rules."""

from datetime import datetime

import pytest

from landtally.functions import projection, rules, years


def evaluate_expression(spark, expression: str, schema: str, cases: dict) -> dict:
    """Evaluate a SQL expression with each key of ``cases`` as an input row and return the results by key."""
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    return dict(
        zip(
            cases,
            (
                row[0]
                for row in spark.createDataFrame(rows, schema)
                .selectExpr(expression)
                .collect()
            ),
        )
    )


def test_report_year_ends_at_start_of_last_day(spark):
    cases = {
        datetime(2024, 8, 31): 2024,
        datetime(2024, 8, 31, 0, 0, 0, 1): None,
        datetime(2024, 8, 31, 23, 59, 59): None,
        datetime(2024, 9, 1): 2025,
        datetime(2025, 8, 31): 2025,
        datetime(2025, 8, 31, 10): None,
        None: None,
    }
    assert (
        evaluate_expression(spark, years.report_year("t"), "t timestamp_ntz", cases)
        == cases
    )
    in_year_flags = evaluate_expression(
        spark, f"{years.in_year('t', 2025)} IS TRUE", "t timestamp_ntz", cases
    )
    assert in_year_flags == {
        timestamp: year == 2025 for timestamp, year in cases.items()
    }
    assert evaluate_expression(
        spark, years.in_year("t", 2025, include_last_day=True), "t timestamp_ntz", cases
    )[datetime(2025, 8, 31, 10)]


def test_permit_is_amended_only_after_grace_period(spark):
    issued_at = datetime(2025, 3, 5, 12)
    cases = {
        (datetime(2025, 3, 10, 12), issued_at): "New",
        (datetime(2025, 3, 10, 12, 0, 1), issued_at): "Amended",
        (None, issued_at): "New",
        (issued_at, None): "New",
    }
    assert (
        evaluate_expression(
            spark,
            rules.classify_permit("a", "b"),
            "a timestamp_ntz, b timestamp_ntz",
            cases,
        )
        == cases
    )


def test_road_is_new_only_after_grace_period_from_change_time_truncated_to_seconds(
    spark,
):
    changed_at = datetime(2025, 3, 5, 12, 0, 0, 900_000)
    cases = {
        (datetime(2025, 3, 10, 12), changed_at): "Amended",
        (datetime(2025, 3, 10, 12, 0, 0, 1), changed_at): "New",
        (None, changed_at): "Amended",
        (changed_at, None): "Amended",
    }
    assert (
        evaluate_expression(
            spark,
            rules.classify_road("a", "b"),
            "a timestamp_ntz, b timestamp_ntz",
            cases,
        )
        == cases
    )


def test_tenure_length_counts_calendar_years(spark):
    start = datetime(2020, 12, 31)
    cases = {
        (start, datetime(2020, 12, 31)): "1",
        (start, datetime(2022, 1, 1)): "2",
        (start, datetime(2017, 6, 1)): "-3",
        (start, None): "N/A",
    }
    assert (
        evaluate_expression(
            spark,
            rules.format_tenure("a", "b"),
            "a timestamp_ntz, b timestamp_ntz",
            cases,
        )
        == cases
    )


def test_datafix_accounts_match_only_in_upper_or_lower_case(spark):
    cases = {
        "DATAFIX": False,
        "svc_datafix_07": False,
        "DataFix_desk": True,
        "": True,
        None: None,
    }
    assert (
        evaluate_expression(spark, rules.EDITED_BY_STAFF, "update_userid string", cases)
        == cases
    )


def test_label_keeps_separator_when_id_is_null(spark):
    cases = {
        ("A1", "2"): "A1 2",
        ("A1", None): "A1 ",
        (None, "2"): " 2",
        (None, None): " ",
    }
    assert (
        evaluate_expression(spark, rules.label("a", "b"), "a string, b string", cases)
        == cases
    )


def test_harvest_area_ids_are_truncated_toward_zero(spark):
    cases = {
        "7": 7,
        "007": 7,
        " 21 ": 21,
        "12.7": 12,
        "-12.7": -12,
        "+3.": 3,
        ".9": 0,
        "1.25e2": 125,
        "1250E-2": 12,
        "0.99999999999999999999999999999999999999999": 0,
        "9223372036854775807": 9223372036854775807,
        "-9223372036854775808": -9223372036854775808,
        "9223372036854775808": 0,
        "1e999999999999": 0,
    } | dict.fromkeys(
        [None, "", ".", "NaN", "Infinity", "SA-9", "5d", "0x1A", "1 2"], 0
    )
    assert (
        evaluate_expression(spark, rules.harvest_area_id("text"), "text string", cases)
        == cases
    )


@pytest.mark.parametrize(
    ("expression", "text"),
    [
        (rules.format_harvest_areas("array(10L, 9L, 10L)"), "9; 10"),
        (rules.format_harvest_areas("array(12L, 0L)"), "0; 12"),
        (rules.format_harvest_areas("array(0L)"), None),
        (rules.format_nations("array('b', NULL, 'B', 'b')"), "B & b"),
        (rules.format_nations("array(string(NULL))"), None),
        (
            rules.format_road_units(
                "array(struct('b' AS name, 1 AS times), struct('a' AS name, 3 AS times))"
            ),
            "a, a, a, b",
        ),
    ],
    ids=[
        "numeric order",
        "zero beside an id",
        "zero alone",
        "code point order",
        "no names",
        "repeats",
    ],
)
def test_tags_are_formatted_in_ascending_order(spark, expression, text):
    assert spark.sql(f"SELECT {expression}").first()[0] == text


def test_projection_origin_reprojects_to_known_coordinates(spark):
    origin_df = spark.sql("SELECT named_struct('x', 1000000D, 'y', 0D) AS p")
    wgs84, web_mercator = origin_df.selectExpr(
        projection.position("p", 4326), projection.position("p", 3857)
    ).first()
    assert wgs84 == pytest.approx([-126, 45], abs=1e-11)
    assert web_mercator == pytest.approx([-14026255.840, 5621521.486], abs=1e-3)
    with pytest.raises(ValueError, match="EPSG:27700"):
        projection.position("p", 27700)
