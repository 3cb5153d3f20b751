"""Operator unit tests: reference values, invariants, and parity between the small-data and large-data plans."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.support import rows_by_key, collect_rows
from tidemark.functions.sql import literal_rows
from tidemark.operators import metrics, preprocess, profile, rules
from tidemark.operators.lookups import Lookup
from tidemark.operators.running import running_maxima, running_sums
from tidemark.plans.features import fit_and_save_preprocessor
from tidemark.session import BROADCAST_BYTES, TASK_ROWS, WINDOW_ROWS, stage
from tidemark.sources.folders import Folder
from tidemark.spec import INCOME


def max_partition_share(df) -> float:
    sizes = Counter(
        row["task"]
        for row in collect_rows(df.selectExpr("*", "spark_partition_id() AS task"))
    )
    return max(sizes.values()) / sizes.total()


@pytest.fixture
def fixed_tasks(configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.mark.parametrize("window_rows", [10_000, 50, 1])
def test_running_totals(spark, configure, window_rows):
    configure({WINDOW_ROWS: window_rows})
    rng = random.Random(0)
    rows = [
        {
            "g": rng.choice(["hot", "hot", None, f"g{i}"]),
            "x": i / 7,
            "n": rng.randint(-5, 9),
        }
        for i in range(300)
    ]
    df = stage(
        literal_rows(
            spark, rng.sample(rows, len(rows)), "g STRING, x DOUBLE, n LONG"
        ).repartition(3)
    )
    sums, maxima = (
        rows_by_key(operator(df, ["g"], ["x"], ["n"]), "x")
        for operator in (running_sums, running_maxima)
    )
    assert len(sums) == len(maxima) == len(rows)
    for i, row in enumerate(rows):
        preceding, group = (
            [other["n"] for other in part if other["g"] == row["g"]]
            for part in (rows[:i], rows)
        )
        assert sums[row["x"]] == row | {
            "n_before": sum(preceding),
            "n_total": sum(group),
        }
        assert maxima[row["x"]] == row | {"n_before": max(preceding, default=None)}


def test_running_totals_avoid_skew_for_single_group_with_ties(
    spark, configure, fixed_tasks
):
    configure({WINDOW_ROWS: 1000})
    df = stage(
        spark.range(20_000).selectExpr(
            "'only' AS g", "if(id % 3 = 0, id, 0) AS x", "id", "1 AS n"
        )
    )
    assert max_partition_share(running_sums(df, ["g"], ["x", "id"], ["n"])) < 0.25


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
def test_lookup_join_is_null_safe_and_avoids_hot_key_skew(
    spark, configure, fixed_tasks, broadcast_bytes
):
    configure({BROADCAST_BYTES: broadcast_bytes})
    key_expr = "CASE WHEN id = 0 THEN 'unknown' WHEN id > 1 THEN 'hot' END AS k"
    df = spark.range(0, 4000, 1, 8).selectExpr("id", key_expr)
    lookup_rows = [
        {"k": "hot", "fact": 1},
        {"k": None, "fact": 2},
        {"k": "unused", "fact": 3},
    ]
    joined_df = Lookup(
        literal_rows(spark, lookup_rows, "k STRING, fact INT"), ["k"]
    ).attach(df, "left")
    assert [row["fact"] for _, row in sorted(rows_by_key(joined_df, "id").items())] == [
        None,
        2,
    ] + [1] * 3998
    assert max_partition_share(joined_df) < 0.25


@pytest.mark.parametrize(
    ("cells", "rates"),
    [
        (
            (5951, 1480, 395, 1943),
            (
                0.8080663322755656,
                0.5676307332749051,
                0.8310521813515825,
                0.6745356708904704,
            ),
        ),
        (
            (29723, 7432, 1791, 9896),
            (
                0.8111666188935752,
                0.5710987996306556,
                0.8467528022589201,
                0.6821299327933827,
            ),
        ),
        ((4, 0, 0, 0), (1, 0, 0, 0)),
    ],
)
def test_rates_of_known_confusion_matrices(spark, cells, rates):
    confusion_df = literal_rows(
        spark,
        [dict(zip(metrics.CONFUSION_COLUMNS, cells))],
        "tn LONG, fp LONG, fn LONG, tp LONG",
    )
    actual = metrics.with_rates(confusion_df).select(metrics.STANDARD_RATES).first()
    assert tuple(actual) == pytest.approx(rates, rel=1e-15)


def test_balance_of_known_class_counts(spark):
    counts = [{"income": "<=50K", "n": 37155}, {"income": ">50K", "n": 11687}]
    balance = rules.compute_class_balance(
        literal_rows(spark, counts, "income STRING, n LONG"), INCOME
    ).first()
    assert balance.imbalance_ratio == pytest.approx(3.1791734405749983, rel=1e-13)
    assert balance.entropy == pytest.approx(0.5502506190603338, rel=1e-13)
    assert balance.classes_as_expected


@pytest.mark.parametrize(
    ("changes", "score", "passed"),
    [
        ({}, 100, True),
        ({"max_null_pct": 20}, 95, True),
        ({"max_null_pct": 20.001}, 75, False),
        (
            {
                "max_null_pct": 99,
                "min_share": 0.149,
                "row_mismatch": True,
                "classes_as_expected": None,
            },
            30,
            False,
        ),
    ],
)
def test_rule_thresholds_are_exclusive(spark, changes, score, passed):
    stats = {
        "max_null_pct": 5,
        "min_share": 0.15,
        "row_mismatch": False,
        "classes_as_expected": True,
    } | changes
    schema = "max_null_pct DOUBLE, min_share DOUBLE, row_mismatch BOOLEAN, classes_as_expected BOOLEAN"
    verdict = rules.apply_rules(literal_rows(spark, [stats], schema)).first()
    assert (verdict.score, verdict.passed) == (score, passed)


def test_score_equal_to_threshold_is_classified_negative(spark):
    scores = [
        np.nextafter(pct / 100, towards)
        for pct in range(101)
        for towards in (0, pct / 100, 1)
    ]
    df = literal_rows(
        spark,
        ({"score": p, "positive": True} for p in scores),
        "score DOUBLE, positive BOOLEAN",
    )
    actual = {
        pct: row["tp"]
        for pct, row in rows_by_key(
            metrics.compute_metrics_by_threshold(df), "threshold_pct"
        ).items()
    }
    assert actual == {
        pct: sum(score > pct / 100 for score in scores) for pct in range(1, 100)
    }


@pytest.fixture
def foreign_table(spark):
    schema = "`Unnamed: 0` LONG, `size.cm` INT, price DECIMAL(5, 2), `home-town` STRING, flag BOOLEAN, constant FLOAT"
    values = [
        (0, 1, 0.5, "b", True, 0.1),
        (1, 2, 1.5, "a", None, 0.1),
        (2, 3, None, None, None, None),
        (3, 6, 1, "c"),
    ]
    columns = literal_rows(spark, [], schema).columns
    return literal_rows(spark, (dict(zip(columns, row)) for row in values), schema)


def test_profiling_supports_arbitrary_column_names_and_types(foreign_table):
    stats = rows_by_key(profile.profile_columns(foreign_table), "feature")
    assert (
        stats["size.cm"]["q1"],
        stats["size.cm"]["q3"],
        stats["size.cm"]["outliers"],
    ) == (1.75, 3.75, 0)
    assert (stats["price"]["mean"], stats["home-town"]["cardinality"]) == (1, 3)
    assert (stats["flag"]["kind"], stats["flag"]["n_null"]) == ("other", 3)


def test_preprocessing_supports_arbitrary_schemas(spark, foreign_table, output):
    fitted = fit_and_save_preprocessor(
        foreign_table, Folder(spark, output), preprocess.OWN_CATEGORY
    )
    names = [
        row["encoded_name"]
        for _, row in sorted(rows_by_key(fitted.slots(), "position").items())
    ]
    assert names == [
        "size.cm",
        "price",
        "constant",
        "home-town_a",
        "home-town_b",
        "home-town_c",
        "home-town_None",
    ]
    assert (fitted.scalings["size.cm"].median, fitted.codings["home-town"].mode) == (
        2.5,
        "a",
    )
    metadata = Folder(spark, output).read_json("feature_engineering_metadata.json")
    assert (metadata["n_rows"], metadata["n_final_features_after_encoding"]) == (4, 7)

    scaled = np.array(
        [row["numeric_values"] for row in collect_rows(fitted.assemble(foreign_table))]
    )
    assert scaled.mean(axis=0) == pytest.approx([0, 0, 0]) and scaled.std(
        axis=0
    ) == pytest.approx([1, 1, 0])
    new_df = literal_rows(
        spark, [{"home-town": "z"}, {"home-town": None}], foreign_table.schema
    )
    assert [
        (row.hot_positions, row.n_unseen) for row in fitted.assemble(new_df).collect()
    ] == [([], 1), ([6], 0)]


def test_categories_rare_or_unseen_in_training_map_to_rare_bucket(spark):
    train_df = literal_rows(
        spark, [{"x": "a"}] * 197 + [{"x": "b"}] * 2 + [{"x": "c"}], "x STRING"
    )
    new_df = literal_rows(
        spark, ({"x": value} for value in ("a", "b", "c", "new", None)), "x STRING"
    )
    result_df = preprocess.fold_rare_categories(
        new_df, ["x"], preprocess.find_common_categories(train_df, ["x"])
    )
    assert [row.x for row in result_df.collect()] == [
        "a",
        "b",
        "__rare__",
        "__rare__",
        None,
    ]


@pytest.mark.parametrize("n_rows", [600, 1800])
def test_partition_count_scales_with_input_and_roc_auc_stays_exact(
    spark, configure, capsys, n_rows
):
    configure({WINDOW_ROWS: 200, TASK_ROWS: 50})
    score_expr = (
        "if(id % 3 = 0 OR id % 5 = 0, 0.5D, pmod(hash(id), 300) / 300) AS score"
    )
    positive_expr = "pmod(hash(-id), 9) < 7 * score AS positive"
    scores_df = spark.range(0, n_rows, 1, 4).selectExpr(
        "id % 3 AS model", score_expr, positive_expr
    )
    metrics_df = metrics.compute_score_metrics(scores_df, ["model"])
    metrics_df.explain()
    partition_counts = re.findall(
        r"hashpartitioning\(_range.*, (\d+)\), REPARTITION_BY_NUM",
        capsys.readouterr().out,
    )
    assert partition_counts and int(partition_counts[0]) >= n_rows / 50

    results = rows_by_key(metrics_df, "model")
    rows = [
        row | {"income": INCOME.classes[row["positive"]]}
        for row in collect_rows(scores_df)
    ]
    for model in range(3):
        model_rows = [row for row in rows if row["model"] == model]
        expected_auc = brute_force.roc_auc(
            model_rows, [row["score"] for row in model_rows]
        )
        assert results[model]["roc_auc"] == pytest.approx(expected_auc, abs=1e-12)
        assert results[model]["tp"] == sum(
            row["positive"] and row["score"] > 0.5 for row in model_rows
        )
