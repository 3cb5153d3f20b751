"""Check that approximate jobs stay within their error bounds, using enough rows to make the sketches lossy."""

import random
from collections import Counter

import numpy as np
import pytest

from tests import made_up
from tests.brute_force import non_null_values
from tests.support import rows_by_key, collect_rows, run_sql
from tidemark.plans import estimates
from tidemark.plans.common_sql import LOGGED_REQUESTS
from tidemark.plans.evaluation_sql import WEEKLY_ROC_AUC
from tidemark.plans.monitoring_sql import DRIFT_BY_WEEK
from tidemark.spec import INCOME


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Nine days of predictions with long-tailed occupations and scores that differ by less than 1e-9."""
    rng, log, outcomes = random.Random(1), [], []
    for i in range(30_000):
        occupation = f"tail {i}" if i % 2 else f"head {int(rng.expovariate(0.05))}"
        positive_prob = rng.random()
        inputs = made_up.person(i, occupation=occupation, hours_per_week=i // 300)
        log.append(
            made_up.make_log_record(
                i,
                i % 216,
                inputs,
                prediction=made_up.HIGH,
                probability=0.7 + positive_prob * 1e-9,
            )
        )
        outcomes.append(
            made_up.make_outcome(
                i, 300, made_up.HIGH if rng.random() < positive_prob else made_up.LOW
            )
        )
    tables = {
        "prediction_log": log + log[:3000],
        "outcomes": outcomes,
        **made_up.make_labelled_tables(12_000),
    }
    return made_up.write_tables(tmp_path_factory.mktemp("crowded"), **tables)


@pytest.fixture(params=["crowded_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def requests(data_dir):
    return collect_rows(run_sql(f"FROM {LOGGED_REQUESTS}", data_dir))


def test_quantiles(spark, data_dir, requests):
    actual = rows_by_key(
        estimates.approx_numeric_profile(spark, data_dir), "week_start", "feature"
    )
    for week in {row["week_start"] for row in requests}:
        for feature in INCOME.numeric:
            if values := non_null_values(
                [row for row in requests if row["week_start"] == week], feature
            ):
                row, n = actual.pop((week, feature)), len(values)
                assert (row["n"], row["min_value"], row["max_value"]) == (
                    n,
                    min(values),
                    max(values),
                )
                for column, q in estimates.QUANTILES.items():
                    assert np.less(values, row[column]).sum() <= (q + 0.005) * n + 1
                    assert (
                        np.less_equal(values, row[column]).sum() >= (q - 0.005) * n - 1
                    )
    assert not actual


def test_distinct_counts(spark, data_dir, requests):
    actual = rows_by_key(
        estimates.approx_cardinality(spark, data_dir), "day", "feature"
    )
    cumulative_values = {feature: set() for feature in INCOME.features}
    for day in sorted({row["day"] for row in requests}):
        rows = [row for row in requests if row["day"] == day]
        for feature in INCOME.features:
            row, values = actual.pop((day, feature)), set(
                non_null_values(rows, feature)
            )
            cumulative_values[feature] |= values
            assert row["distinct_day"] == pytest.approx(len(values), rel=0.05)
            assert row["distinct_so_far"] == pytest.approx(
                len(cumulative_values[feature]), rel=0.05
            )
    assert not actual


def test_frequent_values(spark, data_dir, requests):
    actual = rows_by_key(
        estimates.approx_frequent_values(spark, data_dir), "feature", "value"
    )
    for feature in INCOME.text:
        counts = Counter(non_null_values(requests, feature))
        total = counts.total()
        for value, count in counts.items():
            if row := actual.pop((feature, value), None):
                assert row["n_values"] == total and count >= 0.005 * total
                assert abs(row["estimate"] - count) <= 0.005 * total
            else:
                assert count < 0.01 * total
    assert not actual


def test_drift_screening(spark, data_dir):
    exact = rows_by_key(run_sql(DRIFT_BY_WEEK, data_dir), "week_start", "feature")
    actual = rows_by_key(
        estimates.approx_drift(spark, data_dir), "week_start", "feature"
    )
    assert actual.keys() == exact.keys()
    for key, row in actual.items():
        assert (row["n1"], row["n2"]) == (exact[key]["n1"], exact[key]["n2"])
        assert row["ks_estimate"] == pytest.approx(exact[key]["ks_stat"], abs=0.003)
        assert row["verdict"] in ("unsure", exact[key]["status"])


def test_roc_auc(spark, data_dir):
    exact = rows_by_key(run_sql(WEEKLY_ROC_AUC, data_dir), "week_start")
    actual = rows_by_key(estimates.approx_roc_auc(spark, data_dir), "week_start")
    assert actual.keys() == exact.keys()
    for week, row in actual.items():
        assert (row["n_positive"], row["n_negative"]) == (
            exact[week]["n_positive"],
            exact[week]["n_negative"],
        )
        assert row["auc_estimate"] == pytest.approx(exact[week]["roc_auc"], abs=0.003)


@pytest.mark.parametrize(
    ("job", "period"),
    [
        (estimates.approx_numeric_profile, "week_start"),
        (estimates.approx_cardinality, "day"),
    ],
)
def test_incremental_run_matches_full_recompute(spark, job, period, tmp_path, output):
    log = [made_up.make_log_record(i, i, made_up.person(i)) for i in range(96)]
    expected = rows_by_key(
        job(spark, made_up.write_tables(tmp_path / "all", prediction_log=log)),
        period,
        "feature",
    )
    job(spark, made_up.write_tables(tmp_path / "old", prediction_log=log[:60]), output)
    recent_dir = made_up.write_tables(tmp_path / "recent", prediction_log=log[40:])
    assert (
        rows_by_key(
            job(spark, recent_dir, output, since="2025-03-05"), period, "feature"
        )
        == expected
    )
