"""Tests for drift logic with no SQL equivalent, and for properties of the Kolmogorov-Smirnov (KS) statistic."""

import itertools
import json
import random
from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction

import pytest

from tests import brute_force, made_up
from tests.brute_force import non_null_values
from tests.support import (
    assert_same_rows,
    rows_by_key,
    collect_rows,
    run_sql,
    read_result_table,
)
from tests.test_jobs_against_sql import REFERENCE_SQL
from tidemark.functions.exact_ks import share_reaching_gap
from tidemark.functions.sql import literal_rows
from tidemark.operators import drift
from tidemark.operators.profile import value_counts
from tidemark.plans import ingestion, monitoring
from tidemark.session import TASK_ROWS, WINDOW_ROWS, stage
from tidemark.spec import INCOME, hyphenated

TABLES = made_up.make_edge_case_tables()
REQUESTS = brute_force.deduplicate_requests(TABLES["prediction_log"])


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def make_value_counts(spark, values):
    return value_counts(
        literal_rows(spark, ({"x": x} for x in values), "x DOUBLE"), ["x"]
    )


@pytest.mark.parametrize(("n1", "n2"), [(1, 1), (1, 6), (4, 4), (7, 3), (5, 6)])
def test_exact_p_value_matches_permutation_test(n1, n2):
    ranks = set(range(n1 + n2))
    ks_stats = [
        brute_force.ks_stat(sample, list(ranks - set(sample)))
        for sample in itertools.combinations(ranks, n1)
    ]
    for ks_stat in {0, *ks_stats}:
        assert share_reaching_gap(float(ks_stat), n1, n2) == pytest.approx(
            sum(d >= ks_stat for d in ks_stats) / len(ks_stats)
        )


@pytest.mark.parametrize(
    "gap", [Fraction(1, 50), Fraction(1, 10), Fraction(1, 2), Fraction(1)]
)
def test_exact_p_value_preserves_precision_in_extreme_tail(gap):
    expected = brute_force.exact_ks_p_value(gap, 450, 300)
    assert share_reaching_gap(float(gap), 450, 300) == pytest.approx(
        expected, rel=1e-9, abs=0
    )


def test_drift_by_country(spark, awkward_dir, large_data_plans):
    grouped_tables = [
        group_rows(rows, lambda row: row.get("native_country"))
        for rows in (TABLES["person_features"], REQUESTS)
    ]
    actual = rows_by_key(
        monitoring.segment_drift_exact(spark, awkward_dir), "native_country", "feature"
    )
    for country, feature in itertools.product(
        set(grouped_tables[0]) - {None}, INCOME.numeric
    ):
        baseline, sample = (
            non_null_values(groups[country], feature) for groups in grouped_tables
        )
        if baseline and sample:
            row, ks_stat = actual.pop((country, feature)), brute_force.ks_stat(
                baseline, sample
            )
            p_value = brute_force.exact_ks_p_value(ks_stat, len(baseline), len(sample))
            assert (row["n1"], row["n2"], row["method"]) == (
                len(baseline),
                len(sample),
                "exact",
            )
            assert (row["ks_stat"], row["p_value"]) == pytest.approx(
                (float(ks_stat), p_value), rel=1e-9, abs=0
            )
            assert row["drifted"] == (p_value < 0.05)
    assert not actual


def test_uses_asymptotic_method_above_ten_thousand_values(spark):
    ks_rows = [
        {"n1": n1, "n2": 20, "ks_stat": 0.3 if n1 else None}
        for n1 in (0, 10_000, 10_001)
    ]
    actual = rows_by_key(
        drift.with_drift_status(
            literal_rows(spark, ks_rows, "n1 LONG, n2 LONG, ks_stat DOUBLE"), exact=True
        ),
        "n1",
    )
    assert (
        actual[0]["status"],
        actual[10_000]["method"],
        actual[10_001]["method"],
    ) == ("no_data", "exact", "asymptotic")
    assert actual[10_000]["p_value"] == pytest.approx(
        brute_force.exact_ks_p_value(Fraction(3, 10), 10_000, 20)
    )
    assert actual[10_001]["p_value"] == pytest.approx(
        brute_force.asymptotic_ks_p_value(0.3, 10_001, 20)
    )


def test_significant_ks_stat_below_min_effect_size_is_not_drift(spark):
    ks_df = literal_rows(
        spark,
        [{"n1": 10**12, "n2": 10**12, "ks_stat": 1e-4}],
        "n1 LONG, n2 LONG, ks_stat DOUBLE",
    )
    assert [
        drift.with_drift_status(ks_df, min_gap=threshold).first().status
        for threshold in (0.0, 0.01)
    ] == ["drift", "ok"]


def test_ks_stat_is_symmetric_and_ranges_from_zero_to_one(spark):
    def run_ks_test(first, second):
        row = drift.with_drift_status(
            drift.compute_ks_stats(
                make_value_counts(spark, first), make_value_counts(spark, second)
            )
        ).first()
        return row.ks_stat, row.p_value

    assert run_ks_test([1, 2, 2, 3], [3, 2, 1, 2]) == (0, 1)
    assert run_ks_test([0.0], [-0.0]) == (0, 1)
    assert run_ks_test([1, 2], [3])[0] == 1
    assert run_ks_test([1, 2, 2, 5, 9], [2, 6, 7]) == run_ks_test(
        [2, 6, 7], [1, 2, 2, 5, 9]
    )


def test_pruning_to_candidate_peaks_preserves_ks_stats(spark):
    rng = random.Random(0)
    baseline_values = [
        rng.choice([0, rng.randint(-9000, 9000), rng.randint(-9000, 9000)])
        for _ in range(9000)
    ]
    groups = [
        rng.sample(baseline_values, rng.choice([1, 2, 50, 800])) for _ in range(40)
    ]
    groups += [
        [x + 1 for x in baseline_values[:500]],
        [-(2**63)],
        [2**63 - 1, 0],
        sorted(baseline_values)[::9],
    ]
    rows = [
        {"g": g or None, "x": x, "y": x}
        for g, values in enumerate(groups)
        for x in values
    ]
    baseline = stage(
        value_counts(
            literal_rows(spark, ({"x": x} for x in baseline_values), "x LONG, y LONG"),
            ["x", "y"],
        )
    )
    samples = stage(
        value_counts(
            literal_rows(spark, rows, "g INT, x LONG, y LONG"), ["x", "y"], ["g"]
        )
    )
    peaks = stage(drift.possible_peaks(baseline, samples.rows, ["g"]))
    pruned_ks_df, full_ks_df = (
        drift.compute_ks_against_baseline(baseline.rows, counts.rows, ["g"])
        for counts in (peaks, samples)
    )
    assert rows_by_key(pruned_ks_df, "g", "feature") == rows_by_key(
        full_ks_df, "g", "feature"
    )
    assert peaks.size < samples.size / 5


def test_caller_drift_with_skew_duplicates_and_nulls(spark, tmp_path, configure):
    configure({WINDOW_ROWS: 300, TASK_ROWS: 600})
    log = [
        made_up.make_log_record(
            i,
            0,
            made_up.make_edge_case_person(i),
            caller_id=[1, None, 2 + i % 7][i % 3],
        )
        for i in range(360)
    ]
    log += [
        made_up.make_log_record(400, 0, None, caller_id=20),
        made_up.make_log_record(401, 0, made_up.person(age=None), caller_id=21),
    ]
    baseline = made_up.make_labelled_tables(
        60, lambda seed: made_up.person(seed, capital_loss=None)
    )
    data_dir = made_up.write_tables(
        tmp_path, **baseline, prediction_log=log + log[::4] + log[-1:] * 80
    )
    job = monitoring.caller_drift
    assert_same_rows(job(spark, data_dir), run_sql(REFERENCE_SQL[job], data_dir))


@pytest.mark.parametrize("nulls", [False, True])
def test_sort_based_value_counts_match_default(spark, nulls):
    df = spark.range(200).selectExpr(
        "nullif(id % 3, 0) AS g", "nullif(id % 7, 2) AS x", "bigint(NULL) AS y"
    )
    for input_df in (df, df.limit(0)):
        sort_based_df = value_counts(
            input_df, ["x", "y"], ["g"], nulls, by_sorting=True
        )
        assert_same_rows(
            sort_based_df, value_counts(input_df, ["x", "y"], ["g"], nulls)
        )


def test_caller_drift_deduplicates_by_request_id_inputs_and_caller(
    spark, tmp_path, configure
):
    configure({TASK_ROWS: 60})
    requests = [
        (1, 30, 5),
        (1, 30, 5),
        (1, 31, 5),
        (1, 30, 6),
        (None, 30, 6),
        (None, 30, 6),
    ]
    log = [
        made_up.make_log_record(1, 0, made_up.person(age=age), caller_id=caller)
        | {"request_id": i}
        for i, age, caller in requests
    ]
    data_dir = made_up.write_tables(
        tmp_path, **made_up.make_labelled_tables(20), prediction_log=log
    )
    assert {
        (row.caller_id, row.n2)
        for row in monitoring.caller_drift(spark, data_dir).collect()
    } == {(5, 2), (6, 2)}


def test_load_drift_with_multiple_passes(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(drift, "PERIODS_PER_PASS", 3)
    job = monitoring.load_drift
    assert_same_rows(job(spark, awkward_dir), run_sql(REFERENCE_SQL[job], awkward_dir))


def test_spark_job_count_does_not_grow_with_date_range(spark, tmp_path):
    def count_spark_jobs(n_days):
        log = [
            made_up.make_log_record(i, hours, made_up.person(i))
            for i, hours in enumerate([0, 1, 24 * (n_days - 1)])
        ]
        data_dir = made_up.write_tables(
            tmp_path / str(n_days),
            **made_up.make_labelled_tables(20),
            prediction_log=log,
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", data_dir)
        drift_df = monitoring.daily_drift(spark, data_dir)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert drift_df.count() == 6 * n_days
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(data_dir))

    assert count_spark_jobs(200) == count_spark_jobs(40)


def test_raw_and_imported_json_logs_give_exact_p_values(spark, tmp_path, output):
    baseline = made_up.make_labelled_tables(80)
    inputs = [made_up.person(i % 25, age=80, capital_loss=None) for i in range(30)]
    log = json.dumps(
        [
            {"input": {hyphenated(name): value for name, value in row.items()}}
            for row in inputs
        ]
    )
    # The second file is deliberately truncated.
    files = [{"file_id": 1, "json_text": log}, {"file_id": 2, "json_text": log[:-1]}]
    data_dir = made_up.write_tables(tmp_path, **baseline, log_files=files)
    actual = rows_by_key(
        monitoring.monitor_json_logs(spark, data_dir, output), "feature"
    )
    assert list(actual.pop("capital_loss").values())[1:] == [
        80,
        0,
        None,
        None,
        None,
        "no_data",
        True,
    ]
    assert [
        row.file_id
        for row in read_result_table(spark, output / "quarantined_log_files").collect()
    ] == [2]
    assert read_result_table(spark, output / "json_log_drift_history").count() == 6

    ingestion.import_json_logs(spark, data_dir, output)
    imported = rows_by_key(
        monitoring.monitor_drift(spark, data_dir, log_dir=output, exact=True), "feature"
    )
    for name, row in actual.items():
        ks_stat = brute_force.ks_stat(
            non_null_values(baseline["person_features"], name),
            non_null_values(inputs, name),
        )
        assert (row["n2"], row["method"], row["status"]) == (
            30,
            "exact",
            "drift" if name == "age" else "ok",
        )
        assert [row["p_value"], imported[name]["p_value"]] == pytest.approx(
            [brute_force.exact_ks_p_value(ks_stat, 80, 30)] * 2
        )


def test_rolling_baseline_resumes_after_last_completed_day(spark, tmp_path, output):
    baseline, baseline_day, expected = TABLES["person_features"], None, {}
    for day, rows in sorted(
        group_rows(REQUESTS, lambda row: row["predicted_at"].date()).items()
    ):
        samples = {
            name: (non_null_values(baseline, name), non_null_values(rows, name))
            for name in INCOME.numeric
        }
        ks_stats = {
            name: float(brute_force.ks_stat(*pair))
            for name, pair in samples.items()
            if all(pair)
        }
        drifted = [
            name
            for name in ks_stats
            if brute_force.asymptotic_ks_p_value(
                ks_stats[name], *map(len, samples[name])
            )
            < 0.05
        ]
        max_ks_stat = pytest.approx(max(ks_stats.values(), default=None))
        expected[day] = [
            day,
            baseline_day,
            len(ks_stats),
            max_ks_stat,
            drifted,
            bool(drifted),
        ]
        if drifted:
            baseline, baseline_day = rows, day
    assert 1 < sum(result[-1] for result in expected.values()) < len(expected)

    first_batch = [
        row
        for row in TABLES["prediction_log"]
        if row["predicted_at"] < made_up.timestamp_after(24 * 6)
    ]
    second_batch = [
        row
        for row in TABLES["prediction_log"]
        if row["predicted_at"] >= made_up.timestamp_after(24 * 6)
    ]
    data_dir = made_up.write_tables(
        tmp_path, person_features=TABLES["person_features"], prediction_log=first_batch
    )
    assert monitoring.rolling_baseline_drift(spark, data_dir, output).count() == 5
    made_up.write_tables(tmp_path, prediction_log=second_batch)
    actual = rows_by_key(
        monitoring.rolling_baseline_drift(spark, data_dir, output), "day"
    )
    assert {day: list(row.values()) for day, row in actual.items()} == expected


def test_missing_log_reports_no_data(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path, **made_up.make_labelled_tables(10))
    jobs = monitoring.monitor_drift, monitoring.monitor_json_logs
    for job, log_dir in itertools.product(jobs, (None, tmp_path / "nothing served")):
        results = collect_rows(job(spark, data_dir, log_dir=log_dir))
        assert [(row["n1"], row["status"], row["retrain"]) for row in results] == [
            (10, "no_data", False)
        ] * 6
    assert monitoring.rolling_baseline_drift(spark, data_dir).count() == 0


def test_new_baseline_preserves_previous_snapshots(spark, tmp_path, output):
    for n in (10, 25):
        data_dir = made_up.write_tables(
            tmp_path / str(n), **made_up.make_labelled_tables(n)
        )
        monitoring.snapshot_baseline(spark, data_dir, output)
    assert [
        read_result_table(spark, output / "baselines" / f"run-{i}" / "features").count()
        for i in (1, 2)
    ] == [10, 25]


@pytest.mark.parametrize("window_rows", [100, 10_000])
def test_sliding_window_ks_is_exact_without_exploding_daily_counts(
    spark, configure, capsys, window_rows
):
    configure({WINDOW_ROWS: window_rows})
    features = ["spread", "tied", "absent"]
    window_starts = [date(2025, 3, 1) + timedelta(i) for i in range(-2, 9)]
    baseline_df = spark.range(200).selectExpr(
        "hash(id) % 90 AS spread", "int(id % 7 = 0) AS tied", "1 AS absent"
    )
    served_df = spark.range(400).selectExpr(
        "date_add(DATE'2025-03-01', int(id % 9)) AS day",
        "hash(-id) % 70 + 6 * int(id % 9 - 4) AS spread",
        "nullif(int(id % 4), 3) AS tied",
        "int(NULL) AS absent",
    )
    daily_counts_df = drift.zero_null_counts(
        value_counts(served_df, features, ["day"], nulls=True)
    )
    ks_df = drift.compute_ks_by_window(
        value_counts(baseline_df, features), daily_counts_df, window_starts, 3
    )
    ks_df.explain()
    assert "Generate" not in capsys.readouterr().out

    actual = rows_by_key(ks_df, "window_start", "feature")
    baseline_rows = collect_rows(baseline_df)
    served_rows = collect_rows(served_df)
    assert set(actual) == set(itertools.product(window_starts, features))
    for (start, feature), result in actual.items():
        baseline_values = non_null_values(baseline_rows, feature)
        window_values = non_null_values(
            [row for row in served_rows if 0 <= (row["day"] - start).days < 3], feature
        )
        assert (result["n1"], result["n2"]) == (
            len(baseline_values),
            len(window_values),
        )
        assert result["ks_stat"] == (
            pytest.approx(float(brute_force.ks_stat(baseline_values, window_values)))
            if window_values
            else None
        )
