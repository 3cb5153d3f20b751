"""Tests for the physical plan properties that keep jobs efficient on large tables."""

import re
from collections import Counter
from datetime import date
from unittest.mock import patch

import pytest

from tests import made_up
from tidemark.operators import deliveries, drift, logs, requests, runs
from tidemark.operators.scoring import load_latest_model
from tidemark.plans import labelling, monitoring, profiling, registry, validation
from tidemark.session import TASK_ROWS, stage
from tidemark.sources.catalog import read_table
from tidemark.sources.folders import Folder
from tidemark.sources.tables import Table
from tidemark.spec import INCOME


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.debug.maxToStringFields": 1000})

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def table(spark, sample_dir):
    return lambda name: read_table(spark, sample_dir, name)


def count_operators(plan: str) -> Counter:
    return Counter(re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE))


def test_log_scan_pushes_down_date_filter_and_prunes_columns(plan_of, table):
    plan = plan_of(
        logs.deduplicate_requests(
            logs.filter_date_range(table("prediction_log"), date(2025, 3, 10)), "age"
        )
    )
    assert (
        "ReadSchema: struct<request_id:bigint,predicted_at:timestamp,inputs:struct<age:bigint>>"
        in plan
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(predicted_at", plan)
    assert (
        count_operators(plan)["HashAggregate"],
        count_operators(plan)["Exchange"],
    ) == (2, 1)


def test_scoring_is_projection_only(plan_of, table):
    plan = plan_of(
        load_latest_model(table("model_terms"), INCOME).score(table("person_features"))
    )
    assert (
        set(count_operators(plan)) == {"Scan", "ColumnarToRow", "Project"}
        and "from_json" not in plan
    )


def test_filters_do_not_duplicate_parsing_expressions(plan_of, table):
    valid_df = deliveries.select_valid_rows(
        deliveries.parse_feature_lines(table("feature_lines"), INCOME)
    )
    assert plan_of(valid_df).count("split(") == 1
    accepted_df = requests.select_accepted_rows(
        requests.validate_requests(table("api_requests"), INCOME), INCOME
    )
    assert plan_of(accepted_df).count("from_json(") == 2


@pytest.mark.parametrize("job", [profiling.null_profile, registry.registry_missing])
def test_job_uses_one_scan_and_one_shuffle(spark, sample_dir, plan_of, job):
    plan = plan_of(job(spark, sample_dir))
    assert (count_operators(plan)["Scan"], count_operators(plan)["Exchange"]) == (1, 1)


def test_small_batch_prefilters_stored_ids_before_shuffle(spark, plan_of, output):
    history = Table(Folder(spark, output), ["day"]).overwrite(
        spark.range(5000).selectExpr("id", "id % 5 AS day")
    )
    plan = plan_of(
        history.not_stored(
            spark.range(4999, 5001).selectExpr("id", "id % 5 AS day"), ["id"]
        )
    )
    assert re.search(
        r"BroadcastHashJoin LeftSemi BuildRight.*\n(.*(Project|Filter).*\n)*.*Scan parquet",
        plan,
    )
    assert re.search(r"PartitionFilters: \[.*day", plan)


def test_small_callers_are_counted_and_sorted_after_one_shuffle(
    spark, sample_dir, plan_of, configure
):
    configure({TASK_ROWS: 20_000})
    with patch.object(drift, "stage", side_effect=stage) as stage_spy:
        monitoring.caller_drift(spark, sample_dir)
    steps_df = stage_spy.call_args.args[0].where("side = 0")
    n_steps, n_tests = steps_df.selectExpr(
        "count(*)", "count(DISTINCT caller_id, feature)"
    ).first()
    assert n_steps < 2 * n_tests
    plan = plan_of(steps_df.where("n_total IS NOT NULL"))
    shuffle_keys = [
        re.findall(r"(\w+)#", key)
        for key in re.findall(r"hashpartitioning\((.*?)\)", plan)
    ]
    assert [
        key for key in shuffle_keys if "caller_id" in key and "request_id" not in key
    ] == [["caller_id"]]
    assert "native_country" not in "".join(re.findall("ReadSchema.*", plan))


def test_small_callers_are_deduplicated_and_grouped_in_one_shuffle(
    spark, sample_dir, plan_of, configure
):
    configure({TASK_ROWS: 20_000})
    with patch.object(
        drift, "possible_peaks", side_effect=drift.possible_peaks
    ) as peaks_spy:
        monitoring.caller_drift(spark, sample_dir)
    plan = plan_of(drift.possible_peaks(*peaks_spy.call_args.args))
    shuffle_keys = [
        re.findall(r"(\w+)#", key)
        for key in re.findall(r"hashpartitioning\((.*?)\)", plan)
    ]
    assert shuffle_keys == [["caller_id"]] and count_operators(plan)["Sort"] == 1


def test_serving_runs_are_limited_to_two_per_model_before_shuffle(plan_of, table):
    assert "row_number(), 2, Partial" in plan_of(
        runs.select_serving_runs(table("run_artifacts"))
    )


@pytest.mark.parametrize(
    "job",
    [
        profiling.target_balance,
        labelling.stored_labelled_rows,
        labelling.align_features_targets,
        labelling.duplicate_groups,
        validation.load_quality_gate,
    ],
)
def test_features_and_targets_are_never_broadcast(spark, tmp_path, plan_of, job):
    dataframe_cls = type(spark.range(0))
    joined_dfs = []
    original_join = dataframe_cls.join

    def join_spy(left, right, on=None, how=None):
        df = original_join(left, right, on, how)
        if isinstance(on, str) and on == "row_id":
            joined_dfs.append(df)
        return df

    with patch.object(dataframe_cls, "join", join_spy):
        job(spark, made_up.write_tables(tmp_path, **made_up.make_labelled_tables(20)))
    assert joined_dfs and not any(
        "Broadcast" in plan_of(df).split("Join")[0] for df in joined_dfs
    )
