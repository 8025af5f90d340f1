"""Boundary-value tests for the column expressions."""

import random
from datetime import UTC, datetime
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from reelpulse.functions import csv_text, display, numbers, text, times
from reelpulse.functions.json_text import parse_json_object
from tests.support import evaluate_expression


def check(spark, column_fn, data_type, cases):
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(spark, column_fn(F.col("value")), data_type, cases),
            )
        )
        == cases
    )


@pytest.mark.parametrize("places", [0, 1, 2])
def test_round_exact_matches_decimal_half_even(spark, places):
    rng = random.Random(places)
    values = [number / 1000 for number in range(-3000, 30_000, 5)] + [
        rng.random() * 10**exponent for exponent in range(22)
    ] * 3
    expected = [
        float(Decimal(value).quantize(Decimal(10) ** -places, ROUND_HALF_EVEN))
        for value in values
    ]
    assert (
        evaluate_expression(
            spark, numbers.round_exact(F.col("value"), places), "DOUBLE", values
        )
        == expected
    )


def test_digits_to_count_accepts_only_ascii_digits(spark):
    cases = {
        "007": 7,
        "9" * 18: 10**18 - 1,
        "9" * 19: 0,
        "1,204": 0,
        "-1": 0,
        "12\n": 0,
        "٣": 0,
        "": 0,
        None: 0,
    }
    check(spark, numbers.digits_to_count, "STRING", cases)


def test_text_to_count_truncates_without_precision_loss(spark):
    cases = {
        "12.9": 12,
        "-12.9": -12,
        " 1.5e3 ": 1500,
        "+.5": 0,
        "5.": 5,
        "1e-999999999": 0,
        "0" * 30 + "4": 4,
    }
    cases |= {
        "999999999999999999.9": 10**18 - 1,
        "12.9999999999999999999": 12,
        "9007199254740993.0": 2**53 + 1,
    }
    cases |= dict.fromkeys(
        ["1e18", "-1e18", "1e999999999", "NaN", "inf", "1d", "1.2K", ".", "", None]
    )
    check(spark, numbers.text_to_count, "STRING", cases)


def test_extract_words(spark):
    cases = {
        "Bot-4 beats THE bot, bot4 and snake_case AI": ["bot", "beats", "bot"],
        "café cafe\u0301 speed² İstanbul 𐀀abc 🤖robot": ["cafe", "stanbul", "robot"],
        "": [],
        None: None,
    }
    check(spark, text.extract_words, "STRING", cases)
    check(
        spark,
        lambda title: text.extract_words(title, ()),
        "STRING",
        {"the end": ["the", "end"]},
    )


def test_tutorial_markers_match_substrings(spark):
    check(
        spark,
        text.is_tutorial,
        "STRING",
        {"DubSTEP": True, "How To x": True, "how-to": False, None: False},
    )


def test_strip_and_truncate_handle_unicode(spark):
    check(spark, text.strip, "STRING", {" \t a b\u3000\n": "a b", " ": ""})
    check(
        spark,
        lambda title: text.truncate_text(title, 4),
        "STRING",
        {"abc def": "abc …", "🤖🤖🤖🤖": "🤖🤖🤖🤖"},
    )
    check(
        spark,
        lambda title: text.truncate_text(title, 4, tidy=True),
        "STRING",
        {"abc def": "abc…", "abc ": "abc "},
    )


def test_display_formatting(spark):
    count_cases = {
        999: "999",
        1500: "2K",
        2500: "2K",
        999_999: "1000K",
        1_250_000: "1.2M",
        2 * 10**9: "2000.0M",
        -5000: "-5000",
    }
    check(spark, display.format_compact_count, "BIGINT", count_cases)
    check(
        spark,
        display.rate_label,
        "DOUBLE",
        {0.05: "0.1%", 0.25: "0.2%", 0.35: "0.3%", 5.0: "5.0%"},
    )
    check(
        spark,
        display.rate_text,
        "DOUBLE",
        {0.0: "0.0%", 2.67: "2.67%", 1e7: "10000000.0%", 0.0002: "0.0002%"},
    )
    check(
        spark,
        display.age_label,
        "DOUBLE",
        {
            -3.0: "today",
            0.9: "today",
            1.9: "yesterday",
            29.9: "29d ago",
            30.0: "4w ago",
        },
    )


def test_timestamp_functions_ignore_session_time_zone(spark):
    noon = datetime(2025, 3, 9, 12, tzinfo=UTC)
    cases = dict.fromkeys(
        ["2025-03-09T12:00:00Z", "2025-03-09T12:00:00", "2025-03-09T17:30:00+05:30"],
        noon,
    )
    cases["2025-03-09T12:00:00.1234569Z"] = noon.replace(microsecond=123456)
    cases |= dict.fromkeys(
        [
            "2025-03-09",
            "2025-02-30T00:00:00Z",
            "2025-03-09T12:00:60Z",
            "2025-03-09T12:00:00+0530",
            "",
        ]
    )
    check(spark, times.parse_timestamp, "STRING", cases)
    check(
        spark,
        lambda ts: times.to_local_timestamp(ts, "America/Los_Angeles"),
        "TIMESTAMP",
        {noon: datetime(2025, 3, 9, 5)},
    )


def test_parse_json_object_requires_single_complete_object(spark):
    # The malformed JSON inputs are synthetic.
    cases = {
        ' {"items": [{"id": "a"}], "other": [1]}\n': {"items": [{"id": "a"}]},
        '{"items": [7, {"id": "a"}, null]}': {"items": [None, {"id": "a"}, None]},
        '{"other": 1, "other": 2}': {"items": None},
        '{"items": "none"}': {"items": None},
        '{"items":[{"id":"a"},7],"k":1,"k":2}': {"items": [{"id": "a"}, None]},
        '{"items":"[1]","k":1,"k":2}': {"items": None},
    }
    cases |= dict.fromkeys(
        [
            '{"items": [{"id": "a"}',
            "{} x",
            "{},{}",
            '{},"a":1',
            "[{}]",
            "{'a': 1}",
            '{"a": NaN}',
        ]
    )
    cases |= dict.fromkeys(['{"a": 1,}', "null", "7", "", None])
    cases |= dict.fromkeys(
        [
            '{"items":[{"id":"a"}]}],"x":[1',
            '{}],"closed":true}',
            "{}]}",
            '{"k":1,"k":2,"items":[7]',
        ]
    )
    check(
        spark,
        lambda _: parse_json_object("value", "items ARRAY<STRUCT<id STRING>>"),
        "STRING",
        cases,
    )


def test_csv_records_and_fields(spark):
    check(
        spark,
        csv_text.split_records,
        "STRING",
        {'\na,"b\r\n\nc"\r\n\r\n \n,\nd\re': ['a,"b\r\n\nc"', " ", ",", "d\re"]},
    )
    check(
        spark,
        csv_text.parse_fields,
        "STRING",
        {
            '"a,""b""",,"", x ,c"d"",\\,"$1"': [
                'a,"b"',
                None,
                None,
                " x ",
                'c"d""',
                "\\",
                "$1",
            ]
        },
    )
    validation_cases = {
        "a,b\n": True,
        "a,b,": False,
        'a,"b': False,
        'a,"b""': False,
        'a,b"': True,
        '"a,b,c"': True,
    }
    check(
        spark,
        lambda content: csv_text.is_well_formed(content, 2),
        "STRING",
        validation_cases,
    )


def test_validates_and_splits_very_large_csv_text(spark):
    content = 'a,"' + 'x""' * 200_000 + '"\n' + "b,c\r\n" * 200_000
    result_expr = F.array(
        csv_text.is_well_formed(F.col("value"), 2).cast("int"),
        F.size(csv_text.split_records(F.col("value"))),
    )
    assert evaluate_expression(spark, result_expr, "STRING", [content]) == [
        [1, 200_001]
    ]
