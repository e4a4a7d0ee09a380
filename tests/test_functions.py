"""Tests for the column expression helpers."""

import hashlib
from datetime import date

from pyspark.sql import functions as F

from tallyhouse.functions.json_values import (
    get_json_type,
    parse_fields,
    parse_object,
    parse_struct,
)
from tallyhouse.functions.keys import NULL_MARKER, surrogate_key
from tallyhouse.functions.money import percentage, ratio
from tallyhouse.functions.text import email_address, strip
from tallyhouse.functions.times import parse_utc_timestamp, to_utc_date
from tallyhouse.session import create_small_df
from tallyhouse.staging.contacts import normalize_channel

# Synthetic inputs that are not a single valid JSON object.
INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "[]",
    '[{"a": 1}]',
    '"a"',
    '{"a": 1',
    '{"a": 1} x',
    '{"a": 1}}',
    '{"a": 1}{"a": 2}',
    '{"a": 1},{"a": 2}',
    '{"a":1},"b":2',
    '{"a":1}}] junk',
    '{"a":1}] junk',
    '{"a":1}]} junk',
    '{"a":1}}]} junk',
    '{"data":[{"id":"a"}]},"has_more":true',
    "{'a': 1}",
    "{a: 1}",
    '{"a": NaN}',
    '{"a": 1,}',
    '{"b": [1,, 2]}',
    '{"b": "\t"}',
]


def assert_expression_results(spark, expression, cases, input_type="string"):
    """Assert that ``expression`` maps each key of ``cases`` to its value."""
    input_df = create_small_df(spark, [(value,) for value in cases], f"x {input_type}")
    assert dict(input_df.select("x", expression(F.col("x"))).collect()) == cases


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    padded = "\N{NO-BREAK SPACE}\t a b\r\n\N{IDEOGRAPHIC SPACE}"
    assert_expression_results(
        spark,
        strip,
        {
            padded: "a b",
            "\N{ZERO WIDTH SPACE}": "\N{ZERO WIDTH SPACE}",
            " ": "",
            None: None,
        },
    )


def test_email_addresses_are_normalized_and_blanks_become_null(spark):
    assert_expression_results(
        spark,
        email_address,
        {" Åsa@X.example\n": "åsa@x.example", "\t": None, "": None},
    )


def test_parse_utc_timestamp_accepts_only_strict_utc_format(spark):
    valid = {
        "1970-01-01T00:00:01Z": 1_000_000,
        "1970-01-01T00:00:00.5Z": 500_000,
        "1970-01-01T00:00:00.999999999Z": 999_999,
    }
    invalid = [
        None,
        "",
        "1970-01-01",
        "1970-01-01T00:00:00",
        "1970-01-01T00:00:00+02:00",
        "2025-02-30T00:00:00Z",
        "1970-01-01T24:00:00Z",
        "1970-01-01T00:00:00.Z",
        "1970-01-01T00:00:00.0123456789Z",
        "1970-01-01T00:00:00Z\n",
    ]
    assert_expression_results(
        spark,
        lambda text: F.unix_micros(parse_utc_timestamp(text)),
        valid | dict.fromkeys(invalid),
    )


def test_date_rolls_over_at_utc_midnight(spark):
    cases = {
        -1: date(1969, 12, 31),
        0: date(1970, 1, 1),
        86_399: date(1970, 1, 1),
        86_400: date(1970, 1, 2),
    }
    assert_expression_results(
        spark,
        lambda seconds: to_utc_date(F.timestamp_seconds(seconds)),
        cases,
        "bigint",
    )


def test_channels_are_mapped_from_crm_codes_only(spark):
    known_codes = {
        "SOCIAL": "social_media",
        "Paid_Search": "paid_search",
        "referrals": "referral",
    }
    assert_expression_results(
        spark,
        normalize_channel,
        known_codes | dict.fromkeys(["social_media", " referrals", "", None], "other"),
    )


def test_surrogate_key_distinguishes_null_positions_and_empty_strings(spark):
    pairs_df = create_small_df(
        spark, [("é", None), (None, "é"), ("é", "")], "a string, b string"
    )
    keys = [key for (key,) in pairs_df.select(surrogate_key("a", "b")).collect()]
    assert keys == [
        hashlib.md5(text.encode()).hexdigest()
        for text in (f"é-{NULL_MARKER}", f"{NULL_MARKER}-é", "é-")
    ]


def test_division_by_zero_does_not_fail(spark):
    assert_expression_results(
        spark,
        lambda denominator: ratio(F.lit(1), denominator),
        {4: 0.25, 0: None},
        "int",
    )
    assert_expression_results(
        spark,
        lambda denominator: percentage(F.lit(1), denominator),
        {4: 25.0, 0: 0.0},
        "int",
    )


def test_json_parsers_accept_only_valid_objects(spark):
    valid_objects = ["{}", ' {"a": 1}\n', '{"a": "x"}', '{"a": 1, "a": 2}']
    cases = dict.fromkeys(valid_objects, True) | dict.fromkeys(
        INVALID_JSON_OBJECTS, False
    )
    assert_expression_results(spark, lambda text: parse_object(text).isNotNull(), cases)
    assert_expression_results(
        spark, lambda text: parse_struct(text, "a bigint").isNotNull(), cases
    )


def test_parse_struct_preserves_other_values_on_type_mismatch(spark):
    cases = {
        '{"list": [{"n": 1}, {"n": {"x": []}}, 7, null, {"N": 2}, {"n": 3}]}': [
            1,
            None,
            None,
            None,
            None,
            3,
        ]
    }
    assert_expression_results(
        spark,
        lambda text: parse_struct(text, "list array<struct<n bigint>>")["list"]["n"],
        cases,
    )


def test_get_json_type_classifies_values(spark):
    expected_types = {
        "1": "integer",
        "1.0": "number",
        "1e2": "number",
        str(2**63): "number",
        '"1"': "string",
        "true": "boolean",
        "[]": "array",
        "{}": "object",
        "null": "null",
    }
    cases = {
        f'{{"a": {value}}}': json_type for value, json_type in expected_types.items()
    } | {'{"A": 1}': None}
    assert_expression_results(
        spark, lambda text: get_json_type(parse_fields(text)["a"]), cases
    )
