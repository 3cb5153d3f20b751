"""Test that the Bloom filter cascade is exact and that URL filtering matches brute-force rule evaluation."""

import itertools
import random

import pytest

from tests.llm import corpora
from tests.llm.corpora import as_counter, make_df
from tests.support import assert_same_rows, rows_by_key, run_sql
from tidemark.errors import ConfigurationError
from tidemark.llm import queries
from tidemark.llm.bloom_cascade import BloomCascade
from tidemark.llm.queries_sql import URL_VERDICTS
from tidemark.llm.url_filter import RULE_SCHEMA, apply_url_rules

PAGES_SCHEMA = "page_id BIGINT, url STRING"
RULES = [tuple(rule.values()) for rule in queries.URL_RULES]


def test_sample_pages_match_sql_reference_without_join_or_shuffle(
    spark, sample_dir, capsys
):
    result_df = queries.url_filter(spark, sample_dir)
    assert_same_rows(result_df, run_sql(URL_VERDICTS, sample_dir))
    result_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Exchange" not in plan and "html" not in plan


def test_later_cascade_levels_eliminate_false_positives(spark):
    universe_df = spark.range(60_000).selectExpr("id", "string(id) AS key")
    cascade = BloomCascade(universe_df.where("id % 12 = 0"), universe_df)
    assert len(cascade.levels) > 2
    assert universe_df.where(cascade.levels[0].passes("key")).count() > 6000
    assert (
        universe_df.where(f"({cascade.contains('key')}) != (id % 12 = 0)").count() == 0
    )


@pytest.mark.parametrize("keys_per_cascade", [1000, 40])
def test_overlapping_rules_resolve_to_longest_match(spark, keys_per_cascade):
    rng = random.Random(0)
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3, 4)
        for labels in itertools.product(["a", "b", "ab"], repeat=n)
    ]
    paths = ["", "/", "/x", "/x/", "/x/y", "/xy", "/é/"]
    rules = [
        (rng.choice(["allow", "block"]), rng.choice(hosts[2:40]), rng.choice(paths))
        for _ in range(70)
    ]
    host_path_pairs = list(itertools.product(hosts, paths))
    pages_df = make_df(
        spark,
        enumerate(f"http://{host}{path}" for host, path in host_path_pairs),
        PAGES_SCHEMA,
    )
    actual = rows_by_key(
        apply_url_rules(
            pages_df, make_df(spark, rules, RULE_SCHEMA), [], keys_per_cascade
        ),
        "page_id",
    )
    for page_id, (host, path) in enumerate(host_path_pairs):
        matching_rules = [
            (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
            for verdict, suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        assert (actual[page_id]["verdict"], actual[page_id]["rule"]) == max(
            matching_rules, default=(0, 0, "allow", None)
        )[2:]


def test_handles_edge_case_urls(spark):
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "x.net/a": ("", "", None, "allow"),
        "http://x.net": ("x.net", "", None, "allow"),
        "http://x.net?q=/": ("x.net", "", None, "allow"),
        "HTTP://É.Example.NET/en/A#/b": (
            "É.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://x.net:80/": ("x.net:80", "/", None, "allow"),
        "://net//a://org/fr/\n": ("net", "//a://org/fr/\n", "net/", "block"),
        "http://big-casino.example.com/": (
            "big-casino.example.com",
            "/",
            None,
            "block",
        ),
        "http://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", "allow"),
        "http://roads.example.com/casino": (
            "roads.example.com",
            "/casino",
            None,
            "allow",
        ),
        f"http://{'a.' * 5000}net/{'p' * 90_000}": (
            f"{'a.' * 5000}net",
            f"/{'p' * 90_000}",
            "net/",
            "block",
        ),
    }
    rules_df = make_df(
        spark, [*RULES, *RULES, (None, "com", "/"), ("block", None, None)], RULE_SCHEMA
    )
    result_df = apply_url_rules(
        make_df(spark, enumerate(cases), PAGES_SCHEMA), rules_df
    )
    assert {
        row[0]: row[1:]
        for row in result_df.select("url", "host", "path", "rule", "verdict").collect()
    } == cases


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    pages_df = corpora.with_conflicting_columns(
        make_df(spark, [(None, "a://net/"), (1, None), (1, None)], PAGES_SCHEMA)
    )
    result_df = apply_url_rules(pages_df, make_df(spark, RULES, RULE_SCHEMA))
    assert as_counter(result_df, "page_id", "verdict") == {
        (None, "block"): 1,
        (1, "allow"): 2,
    }
    corpora.assert_columns_preserved(result_df, "host", "rule", "verdict")


def test_handles_empty_inputs_and_rejects_unknown_verdict(spark):
    pages_df = make_df(spark, [(1, "a://net/")], PAGES_SCHEMA)
    assert (
        apply_url_rules(
            make_df(spark, [], PAGES_SCHEMA), make_df(spark, RULES, RULE_SCHEMA)
        ).collect()
        == []
    )
    assert (
        apply_url_rules(pages_df, make_df(spark, [], RULE_SCHEMA), []).first().verdict
        == "allow"
    )
    with pytest.raises(ConfigurationError):
        apply_url_rules(pages_df, make_df(spark, [("deny", "net", "/")], RULE_SCHEMA))
