"""Edge-case tests for column expressions. All addresses and numbers are synthetic."""

import datetime
import math

import pytest
from pyspark.sql.functions import col, lit, parse_json, size

from tamis.functions import contacts, dates, geo, json, numbers, text
from tamis.functions.hashing import null_safe_hash
from tests.support import evaluate_expression, settings

CASES = {
    "to_number": (
        numbers.to_number,
        {
            " -1.5 ": -1.5,
            "+3": 3.0,
            "1e3": None,
            "nan": None,
            ".5": None,
            "4\n": None,
            "٣": None,
        },
    ),
    "to_count": (
        numbers.to_count,
        {"1.5": 1, "-0.9": 0, " 12 ": 12, "9" * 30: None, "-": None},
    ),
    "spaced_count": (
        numbers.spaced_count,
        {"2 525\xa0337": 2525337, "nc": None, "-4": None},
    ),
    "quantity": (
        lambda x: numbers.quantity(x, "cl"),
        {"33cl": 33, "75 cl": 75, "1L": None},
    ),
    "dollars": (numbers.dollars, {"$1,200.00": 1200.0, " $5 ": 5.0, "$": None}),
    "euros": (numbers.euros, {"€ 2,29": 2.29, "3.10€": 3.1, "€ 1,2,3": None}),
    "money_in": (
        lambda x: numbers.money_in(x, {"$": 1.0, "€": 2.0}),
        {"$55.18": 55.18, "€ 32,5": 65.0, "£1": None, "$1,204.50": None, "": None},
    ),
    "words": (
        lambda x: text.split_non_empty(x, text.WORD_DELIMITER_PATTERN),
        {
            "l'eau, c’est\fbien-être!": ["l", "eau", "c’est", "bien-être"],
            "": [],
            "a\xa0b": ["a\xa0b"],
        },
    ),
    "terms": (
        text.terms,
        {"Métro l'été 25m² a_b": ["métro", "l", "été", "25m", "a_b"]},
    ),
    "ends_match": (
        text.ends_match,
        {"aba": True, "aa": True, "x": False, "Aba": False, "😀😀": True},
    ),
    "clean_label": (
        text.clean_label,
        {" 03- Nord ": "Nord", "A 1- B": "A B", "3-Nord": "3-Nord"},
    ),
    "before_footnote": (text.before_footnote, {"Lyon [a][b]": "Lyon", "[a]": ""}),
    "content_words": (
        lambda x: text.content_words(x, ["may", "and"]),
        {"May: Mayonnaise,\tegg AND egg": ["egg", "mayonnaise"]},
    ),
    "tag_list": (
        text.tag_list,
        {'{TV,"Hot water",,a|b,TV}': ["TV", "Hot water", "ab", "TV"], "{}": []},
    ),
    "canonical_email": (
        contacts.canonical_email,
        {
            " Ann.B+shop@mail.example ": "Ann.B@mail.example",
            "a+b+c@mail.example": "b@mail.example",
            "zoé@mail.example": None,
            "ann@localhost": None,
            "x" * 100_000: None,
        },
    ),
    "is_phone": (
        contacts.is_phone,
        {"01990099": True, "0199009": False, "01990099\n": False},
    ),
    "is_mobile": (
        contacts.is_mobile,
        {"0639980000": True, "0700": True, "0199000607": False},
    ),
    "ipv4_number": (
        contacts.ipv4_number,
        {
            " 10.0.0.001 ": 167772161,
            "255.255.255.255": 2**32 - 1,
            "10.0.0.256": None,
            "1.2.3": None,
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_expression(spark, name):
    expression, expected = CASES[name]
    assert evaluate_expression(spark, expression(col("x")), expected) == list(
        expected.values()
    )


def test_finite_or_null_returns_null_for_nan_and_infinity(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate_expression(
        spark, numbers.finite_or_null("x"), values, "double"
    ) == [1.5, None, None, None, None]


def test_bucket_upper_bounds_are_inclusive(spark):
    actual = evaluate_expression(
        spark, numbers.bucket(col("x"), [1, 2.5]), [1.0, 1.1, 2.5, 9.0, None], "double"
    )
    assert actual == [0, 1, 1, 2, None]


def test_date_parsing_ignores_session_time_zone(spark):
    # Midnight on 2018-11-04 does not exist in this time zone because of a DST transition.
    with settings(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        date_strings = ["2018/11/04", "2018/02/30", "0000/01/01", "2018/1/1"]
        actual = evaluate_expression(
            spark, dates.parse_slash_date(col("x")), date_strings
        )
        assert actual == [datetime.datetime(2018, 11, 4), None, None, None]
        epoch_seconds = ["86401", "99999999999", "-5", "1" * 12]
        assert evaluate_expression(
            spark, dates.parse_epoch_seconds(col("x")), epoch_seconds
        ) == [
            datetime.datetime(1970, 1, 2, 0, 0, 1),
            datetime.datetime(5138, 11, 16, 9, 46, 39),
            None,
            None,
        ]


def test_distance_along_the_equator(spark):
    zero = lit(0.0)
    actual = evaluate_expression(
        spark, geo.distance_km(zero, zero, zero, col("x")), [0.0, 180.0, None], "double"
    )
    assert actual == [0.0, pytest.approx(math.pi * 6371), None]


def test_null_safe_hash_depends_on_null_position(spark):
    null_col = lit(None).cast("string")
    assert evaluate_expression(
        spark, null_safe_hash(["x", null_col]) == null_safe_hash([null_col, "x"]), ["a"]
    ) == [False]


def test_parse_json_returns_null_for_invalid_input(spark):
    # Deliberately malformed responses.
    malformed = [
        '[{"a": 1}, {"a"',
        "[1] x",
        "[1]]",
        "[1],[2]",
        "[1]}",
        "['a']",
        "[NaN, 1]",
        "[1,]",
        "",
    ]
    size_col = size(json.parse_json("x", "array<variant>"))
    invalid_inputs = [*malformed, '{"a": 1}', "null", None]
    assert evaluate_expression(
        spark, size_col, [' [1, "b", null] ', *invalid_inputs]
    ) == [3] + [None] * len(invalid_inputs)


def test_json_accessors_do_not_coerce_types(spark):
    values = ["1.5", '"1.5"', "true", "null", '{"a": 1}', '"{}"', "2e2"]
    variant_col = parse_json("x")
    assert evaluate_expression(spark, json.json_number(variant_col), values) == [
        1.5,
        *[None] * 5,
        200.0,
    ]
    assert evaluate_expression(spark, json.json_string(variant_col), values) == [
        None,
        "1.5",
        *[None] * 3,
        "{}",
        None,
    ]
    assert evaluate_expression(spark, json.is_json_object(variant_col), values) == [
        *[False] * 4,
        True,
        False,
        False,
    ]
