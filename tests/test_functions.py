"""Tests for column expressions on synthetic edge-case inputs."""

import csv
import random
from datetime import UTC, date, datetime

import pytest

from tests import brute_force
from tests.made_up import EDGE_CASE_STRINGS
from tidemark.functions import documents, stats, text, times
from tidemark.functions.sql import literal, literal_rows, quote_identifier


def evaluate(spark, expression: str, values: list, data_type: str = "STRING") -> list:
    """Evaluate a SQL expression for each value, supplied as column `x`."""
    df = literal_rows(spark, ({"x": value} for value in values), f"x {data_type}")
    return [row[0] for row in df.selectExpr(expression).collect()]


def test_literals_and_identifiers_round_trip_through_sql_parser(spark):
    values = [*EDGE_CASE_STRINGS, "${env:HOME}", "\\u0041\\%\n\0"]
    values += [None, True, -(2**63), 0.1 + 0.2, -1e-310, date(2025, 3, 1)]
    name = "a.b `c`-d"
    row = (
        spark.range(1)
        .selectExpr(
            *(f"{literal(value)} AS {quote_identifier(name)}" for value in values)
        )
        .first()
    )
    assert list(row) == values and row.__fields__[0] == name


def test_csv_fields_match_csv_module_with_malformed_quoting(spark):
    rng = random.Random(0)
    lines = [
        "".join(rng.choices('ab ,,""\\', k=rng.randint(1, 9))) for _ in range(3000)
    ]
    lines += ['"' + '""x' * 50_000 + '",b']
    assert evaluate(spark, text.csv_fields("x"), lines) == [
        next(csv.reader([line])) for line in lines
    ]


def test_missing_tokens_are_matched_before_stripping(spark):
    fields = ["NA", " NA", "na", "", " ", "?", "\t a b \u3000"]
    assert evaluate(spark, text.clean_field("x"), fields) == [
        None,
        "NA",
        "na",
        None,
        "",
        "?",
        "a b",
    ]
    assert evaluate(spark, text.clean_label("x"), [" >50K.", "1.0", ". a ."]) == [
        ">50K",
        "10",
        " a ",
    ]


def test_only_one_complete_json_value_is_accepted(spark):
    valid = ['{"a": 1}', ' {"a": 1, "b": [2]}\n', '{"a": 0, "a": 1}']
    # Synthetic, deliberately malformed documents.
    invalid = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1}, "seal": 0}',
        '[{"a": 1}]',
        "{'a': 1}",
        '{"a": 1,}',
    ]
    invalid += [
        "",
        None,
        '{"a": 1}, "more": 2',
        '{"a": 1}, "document": {"a": 1}',
        '{"a": 1}, "0": null}}',
    ]
    invalid += ['{"a": 1, "b": NaN}']
    actual = evaluate(
        spark, documents.parse_strict_json("x", "STRUCT<a INT>") + ".a", valid + invalid
    )
    assert actual == [1] * len(valid) + [None] * len(invalid)


def test_strict_json_rejects_sentinel_key_injection(spark):
    valid = [
        '{"a": 1, "#": null}',
        '{"a": 1, "b": "C#"}',
        r'{"a": 1, "\u0023": "\u0023"}',
    ]
    # Synthetic documents that try to close the wrapper object by injecting its trailing sentinel key.
    invalid = [
        '{"a": 1}, "#": null}}',
        r'{"a": 1}, "\u0023": null}}',
        '{"a": 1}, "#": null',
        '{"a": 1}, "#',
    ]
    invalid += [
        '{"a": 1}, "#": null}, "other": {"b": 1',
        '{"a": 1}}, "members": {"document": {"a": 1}, "#": null}}',
    ]
    actual = evaluate(
        spark, documents.parse_strict_json("x", "STRUCT<a INT>") + ".a", valid + invalid
    )
    assert actual == [1] * len(valid) + [None] * len(invalid)


def test_typical_documents_use_constant_sentinel_key(spark):
    parse_expr = documents.parse_strict_json("x", "STRUCT<a INT>").replace(
        "xxhash64(x)", "raise_error(x)"
    )
    texts = ['{"a": 1}', r'{"a": 2, "b": "caf\u00e9 #1"}', "", None]
    assert evaluate(spark, parse_expr + ".a", texts) == [1, 2, None, None]


def test_parse_bigint(spark):
    cases = {
        "37": 37,
        "-37.00": -37,
        "3.7e1": 37,
        "1.0E10": 10**10,
        str(2**63 - 1): 2**63 - 1,
    }
    cases |= {
        "370e-1": 37,
        "-0.0e7": 0,
        "0.05E+3": 50,
        "-9.223372036854775808e18": -(2**63),
    }
    cases |= dict.fromkeys(
        ["9.223372036854775808e18", "1e999999999", "3.70000000000000000000000001e1"]
    )
    cases |= dict.fromkeys(["37.5", "3.75e1", "1e-1", "1e99", str(2**63)])
    cases |= dict.fromkeys(["", " 37", "37\n", "+37", "0x1", "true", None])
    assert evaluate(spark, documents.parse_bigint("x"), list(cases)) == list(
        cases.values()
    )


def test_days_and_weeks_are_utc_in_any_session_time_zone(spark, far_time_zone):
    timestamps = [
        datetime(2025, 3, 9, 23, 59, 59, 999999),
        datetime(2025, 3, 10),
        datetime(1969, 12, 28, 23, 59, 59, 5),
    ]
    day_week_expr = f"array({times.utc_day('x')}, {times.utc_week('x')})"
    assert evaluate(
        spark,
        day_week_expr,
        [ts.replace(tzinfo=UTC).isoformat() for ts in timestamps],
        "TIMESTAMP",
    ) == [
        [date(2025, 3, 9), date(2025, 3, 3)],
        [date(2025, 3, 10), date(2025, 3, 10)],
        [date(1969, 12, 28), date(1969, 12, 22)],
    ]


def test_percentages_round_half_up_at_any_magnitude(spark):
    cases = [
        ([963, 48842], 1.972),
        ([274, 48842], 0.561),
        ([1, 200_000], 0.001),
        ([1, 200_001], 0),
        ([0, 0], None),
    ]
    cases += [([10_001, 200_000], 5.001), ([10**15, 3 * 10**15], 33.333)]
    counts, expected = zip(*cases)
    assert evaluate(
        spark, stats.percent("x[0]", "x[1]"), counts, "ARRAY<BIGINT>"
    ) == list(expected)


def test_truncated_kolmogorov_series_matches_reference(spark):
    scaled_ks_stats = [0, 0.199, 0.2, 0.5, 1.3581, 4.9, 5.1, 18, 500]
    expected = [
        brute_force.asymptotic_ks_p_value(ks_stat, 2, 2) for ks_stat in scaled_ks_stats
    ]
    assert evaluate(
        spark, stats.kolmogorov_tail("x"), scaled_ks_stats, "DOUBLE"
    ) == pytest.approx(expected, rel=1e-12, abs=0)
