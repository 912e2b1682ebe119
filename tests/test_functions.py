"""Tests for column expressions. The email addresses and malformed JSON are synthetic."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from solerow import SchemaError
from solerow.functions.hashing import multiset_digest, key_hash, row_fingerprint
from solerow.functions.json_text import canonical_json
from solerow.functions.text import phone_key, text_key
from solerow.functions.times import epoch_micros, hour_start
from solerow.plans.roles import CHANGE_LINE_SCHEMA
from solerow.sources.json_lines import BLANK, LineSchema, parse_and_validate_lines
from tests.awkward_tables import BAD_LINES


@pytest.fixture
def apply(table):
    def apply_to_values(column_fn, inputs, data_type="STRING"):
        df = table([(value,) for value in inputs], f"x {data_type}")
        return [row[0] for row in df.select(column_fn(col("x"))).collect()]

    return apply_to_values


def test_text_key_ignores_case_surrounding_spaces_and_unicode_form(apply):
    variants = [
        " RENÉ@a.example",
        "rené@A.example ",
        "Rene@a.example",
        "\tx",
        " ",
        None,
    ]
    expected = ["rené@a.example", "rené@a.example", "rene@a.example", "\tx", None, None]
    assert apply(text_key, variants) == expected


def test_phone_key_keeps_only_ascii_digits(apply):
    assert apply(phone_key, ["+1 (555) 0100", "n/a", "٣", None]) == [
        "15550100",
        None,
        None,
        None,
    ]


def test_time_functions_are_independent_of_session_time_zone(apply):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(9999, 12, 31, 23, 0, 0, 1),
    ]
    expected_hours = [
        ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    ]
    expected_micros = [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in timestamps
    ]
    assert apply(hour_start, timestamps, "TIMESTAMP_NTZ") == expected_hours
    assert apply(epoch_micros, timestamps, "TIMESTAMP_NTZ") == expected_micros


def test_key_hash_distinguishes_null_positions(table):
    df = table([("a", None), (None, "a"), (None, None)], "x STRING, y STRING")
    assert df.select(key_hash(["x", "y"])).distinct().count() == 3


def test_row_fingerprints_match_iff_rows_are_equal(table):
    texts = [None, "", "null", "a", "1:a", "a,1:a"]
    arrays = [
        None,
        [],
        [None],
        [[]],
        [[0.0]],
        [[-0.0]],
        [[math.nan]],
        [[-math.nan]],
        [[], []],
    ]
    df = table(
        [(x, y, z) for x in texts for y in texts for z in arrays],
        "x STRING, y STRING, z ARRAY<ARRAY<DOUBLE>>",
    )
    fingerprinted_df = df.withColumn("fingerprint", row_fingerprint(df, df.columns))
    n_distinct = len(texts) ** 2 * (len(arrays) - 2)
    assert (
        fingerprinted_df.distinct().count()
        == fingerprinted_df.select("fingerprint").distinct().count()
        == n_distinct
    )


def test_multiset_digest_ignores_order_but_not_duplicates(table):
    multisets = ["ab", "ba", "aab", "abb", "aabb", "ccdd"]
    df = table(
        [(multiset, item) for multiset in multisets for item in multiset],
        "bag STRING, item STRING",
    )
    digests = dict(
        df.groupBy("bag").agg(multiset_digest(row_fingerprint(df, ["item"]))).collect()
    )
    assert digests["ab"] == digests["ba"]
    assert len(set(digests.values())) == len(multisets) - 1


def test_canonical_json_normalizes_flat_objects(apply):
    variants = ['{"a":"é/","b":null}', ' {"b" : null,\n"\\u0061":"\\u00e9\\/"} ']
    assert apply(canonical_json, variants) == [variants[0]] * 2


def test_canonical_json_leaves_unsupported_input_unchanged(apply):
    unsupported = [
        '{"a": 1}',
        '{"a": "x", "a": "x"}',
        '{"a": "x"} !',
        '{"a": "\\ud83d"}',
        "{ ",
        None,
    ]
    assert apply(canonical_json, unsupported) == unsupported


def test_canonical_json_does_not_truncate_large_objects(apply):
    members = [f'"{i:06}":"{"x" * 5}\\n"' for i in range(20_000)]
    spaced = "{" + " , ".join(reversed(members)) + "}"
    compact = "{" + ",".join(members) + "}"
    assert apply(canonical_json, [spaced]) == [compact]


@pytest.mark.parametrize(
    ("line", "problem"),
    [
        ('{"record_key":"\\u00e9","change_id":-0,"ver":null,"other":[1.5]} ', None),
        ('{"record_key":"\\ud83d\\udce6 \\\\ud83d","change_id":1}', None),
        ("  ", BLANK),
        ('{"change_id":1,"record_key":"a"}]', "not one strict JSON object"),
        ('{"change_id":1,"record_key":"a",}', "not one strict JSON object"),
        ('{"change_id":1,"record_key":"a","other":NaN}', "not one strict JSON object"),
        ('{"change_id":1,"record_key":"a","cents":2.0}', "cents is not of type BIGINT"),
        ('{"change_id":1,"record_key":true}', "record_key is not of type STRING"),
        ('{"change_id":1,"record_key":null}', "record_key is missing"),
    ],
)
def test_line_validation_reports_error_reason(table, line, problem):
    assert (
        parse_and_validate_lines(
            table([(line,)], "raw_line STRING"), CHANGE_LINE_SCHEMA
        )
        .first()
        .problem
        == problem
    )


def test_all_invalid_lines_fail_validation(table):
    lines_df = table([(line,) for line in BAD_LINES], "raw_line STRING")
    assert (
        parse_and_validate_lines(lines_df, CHANGE_LINE_SCHEMA)
        .filter("problem IS NULL")
        .isEmpty()
    )


def test_invalid_line_schema_raises():
    with pytest.raises(SchemaError):
        LineSchema({"a": "DOUBLE"})
    with pytest.raises(SchemaError):
        LineSchema({"a": "STRING"}, required=["b"])


@pytest.mark.parametrize("language", ["en", "tr", "lt"])
def test_text_key_is_independent_of_locale(spark, table, language):
    locale_class = getattr(spark._jvm, "java.util.Locale")
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class(language))
    try:
        texts_df = table([("İx",), ("Ix",), ("ÉI",), ("Ì",)], "text STRING")
        keys_df = texts_df.select(text_key(col("text")).alias("key"))
        assert [row.key for row in keys_df.collect()] == ["i\u0307x", "ix", "éi", "ì"]
        assert keys_df.dtypes == [("key", "string")]
    finally:
        locale_class.setDefault(original_locale)
