"""Unit tests for the column expressions."""

import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelmill.functions import critics, dates, durations, numbers, text
from reelmill.functions.rows import fingerprint, null_count
from reelmill.session import setting
from tests.building import feed_time, make_df

DAY = datetime.date
CASES = {
    numbers.decimal_number: {
        **{
            "7": 7.0,
            " 7.5\t": 7.5,
            "\r\n-1": -1.0,
            "+.5": 0.5,
            "5.": 5.0,
            "1e2": 100.0,
            "1" + "0" * 20: 1e20,
        },
        **dict.fromkeys(
            ["", "N/A", "7/10", "6,5", "NaN", "Infinity", "1e999", "9" * 400]
        ),
        **dict.fromkeys(["7d", "0x1p3", "\u0667", "7\xa0", "."]),
    },
    numbers.whole_number: {
        **{
            "4": 4,
            "3.5": 3,
            "-1.5": -1,
            " +7\n": 7,
            "007": 7,
            "9223372036854775807.9": 2**63 - 1,
        },
        **dict.fromkeys(["3/5", "B+", "", ".5", "1e2", "9223372036854775808", "4\x85"]),
    },
    dates.written_date: {
        **{
            "7 March 2019": DAY(2019, 3, 7),
            " 07 mARCH 2019\n": DAY(2019, 3, 7),
            "29 February 2020": DAY(2020, 2, 29),
        },
        **dict.fromkeys(["29 February 1500", "31 April 2019", "0 May 2019"]),
        **dict.fromkeys(["7 Mar 2019", "March 2016", "7 March 19", ""]),
    },
    dates.iso_date: {
        **{"1994-10-14": DAY(1994, 10, 14), "\t1994-1-2 ": DAY(1994, 1, 2)},
        **dict.fromkeys(
            [
                "1994",
                "1994-10",
                "2011-02-30",
                "0000-01-01",
                "1994-10-14 10:00",
                "+1994-10-14",
            ]
        ),
    },
    dates.release_year: {
        **dict.fromkeys(
            [
                "1994",
                "1994-10",
                " 1994-1-2 ",
                "1994-10-14 10:00:00",
                "1994-10-14T10:00",
            ],
            1994,
        ),
        **dict.fromkeys(
            ["", "94", "19940", "1994-13", "2011-02-30", "14/10/1998", "1994-10 10:00"]
        ),
        **dict.fromkeys(["1994-10-14T23:59:59.5Z", "1994-10-14 8:05+02:00"], 1994),
        **dict.fromkeys(
            [
                "1994-10-14 (USA)",
                "1994-10-14TBA",
                "1994-10-14 or 1995",
                "1994-10-14 25:00",
                "1994-10-14T",
            ]
        ),
    },
    durations.strict_minutes: {
        **{
            "2h 22min": 142.0,
            "2h 22": 142.0,
            "1.5h 0min": 90.0,
            "2hours 5minutes": 125.0,
        },
        **dict.fromkeys(
            [
                "2h",
                "45min",
                "2h22min",
                " 2h 22min",
                "2H 22MIN",
                "2h  22min",
                "97 min",
                "",
            ]
        ),
    },
    durations.lenient_minutes: {
        **{"2h 22min": 142, "2H22MIN": 142, "2h": 120, "97 min": 97, "\t0h": 0},
        **dict.fromkeys(["", " ", "90", "22min2h", "1.5h", "12345min", "h", "N/A"]),
    },
    critics.unit_score: {
        **{"3.5/5": 0.7, " 3 / 4 ": 0.75, "0/5": 0.0, "F": 0.0, "b+": 0.75, "A+": 1.0},
        **dict.fromkeys(["4", "3/0", "0/0", "35/4", "F+", "F,D-", "1/2/3", ""]),
    },
    critics.score_kind: {
        **{
            "5/5": "fraction",
            "c-": "grade",
            "3.5": "number",
            " ": "missing",
            None: "missing",
        },
        **dict.fromkeys(["3/0", "35/4", "-1.5", "4 stars", "3."], "unreadable"),
    },
    text.words: {
        "It's 2x GOOD,good": ["it", "s", "x", "good", "good"],
        "Кино 映画 e\u0301a": ["кино", "映画", "e", "a"],
        "İz ΟΔΟΣ.Α": ["i\u0307z", "οδος", "α"],
        "12 ...": [],
        None: None,
    },
    text.comma_list: {
        "Drama, War,,Drama ,drama": ["Drama", "War", "drama"],
        " ": [],
        None: None,
    },
}


def evaluate(spark, function, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values]).coalesce(
        1
    )
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_function_returns_expected_values(spark, function, ansi):
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        assert (
            dict(zip(CASES[function], evaluate(spark, function, CASES[function])))
            == CASES[function]
        )


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text("0123456789 .-+/ehminMay\t", max_size=24) | st.text(),
        min_size=50,
        max_size=100,
    )
)
def test_functions_do_not_raise_on_arbitrary_text(spark, texts):
    evaluate(spark, lambda col: F.struct(*(function(col) for function in CASES)), texts)


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(st.dates(DAY(1000, 1, 1)), min_size=20, max_size=50))
def test_written_dates_round_trip(spark, expected_dates):
    date_strings = [f"{date.day} {date:%B} {date.year}" for date in expected_dates]
    assert evaluate(spark, dates.written_date, date_strings) == expected_dates


def test_ceil_to_multiple_rounds_up(spark):
    minutes = range(-20, 200)
    buckets = evaluate(
        spark, lambda col: numbers.ceil_to_multiple(col, 15), minutes, "int"
    )
    assert all(
        bucket % 15 == 0 and 0 <= bucket - value < 15
        for value, bucket in zip(minutes, buckets)
    )
    assert evaluate(
        spark, lambda col: numbers.ceil_to_multiple(col, 15), [1e300], "double"
    ) == [None]


def test_word_pairs_overlap(spark):
    pairs = evaluate(
        spark, text.word_pairs, [["a", "a", "a", "b"], ["a"], []], "array<string>"
    )
    assert pairs == [["a a", "a a", "a b"], [], []]


def test_timestamps_are_formatted_in_utc_regardless_of_session_time_zone(spark):
    def format_timestamp(col):
        return F.array(
            dates.format_utc(col, "yyyy-MM-dd HH:mm"),
            dates.window_json(F.struct(col.alias("start"))),
        )

    timestamp = feed_time(90).replace(tzinfo=datetime.timezone.utc)
    with setting(spark, "spark.sql.session.timeZone", "Asia/Kathmandu"):
        formatted = evaluate(spark, format_timestamp, [timestamp], "timestamp")
    assert formatted == [["2024-01-01 00:01", '{"start":"2024-01-01T00:01:30.000Z"}']]


def test_null_count_ignores_empty_strings_and_nan(spark):
    df = make_df(spark, "a string, b double", [("", float("nan")), (None, None)])
    assert [row[0] for row in df.select(null_count(df.columns)).collect()] == [0, 2]


def test_fingerprint_distinguishes_similar_rows(spark):
    similar_rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a:1:b", None),
        ("a", "b"),
        ("ab", ""),
        (None, None),
    ]
    df = make_df(spark, "a string, b string", similar_rows * 2)
    assert df.select(fingerprint(df.columns)).distinct().count() == len(similar_rows)
