"""The chain from CSV deliveries to a registered model."""

import math

import numpy as np
import pytest

from tests import made_up
from tests.brute_force import DenseModel
from tests.support import rows_by_key, collect_rows, run_sql, read_result_table
from tidemark.operators.runs import REQUIRED_ARTIFACTS
from tidemark.plans.ingestion_sql import INGESTED_ROWS
from tidemark.plans.lifecycle import Run, run_lifecycle
from tidemark.sources.catalog import read_table
from tidemark.sources.folders import Folder
from tidemark.sources.models import ModelStore

STAGES = [
    "ingest",
    "validate",
    "fit_features",
    "split",
    "train",
    "evaluate",
    "register",
]


class Stopped(Exception):
    pass


@pytest.fixture
def deliveries_dir(tmp_path):
    """Deliveries 1 and 2 pass. 3 has too many nulls, 4 a short targets file, 5 a stray class and 6 no targets."""
    files = {
        i: made_up.make_delivery(i, 80, **({"sex": "NA"} if i == 3 else {}))
        for i in range(1, 7)
    }
    files[2]["target_lines"][5]["line_text"] = "0,"
    files[2]["feature_lines"][6]["line_text"] = "too,short"
    files[4]["target_lines"].pop()
    files[5]["target_lines"][5]["line_text"] = "0,refused"
    files[6]["target_lines"].clear()
    for tables in files.values():
        made_up.write_tables(tmp_path, **tables)
    return str(tmp_path)


def test_a_run_stopped_in_every_stage_resumes_without_redoing_any(
    spark, deliveries_dir, output, monkeypatch
):
    started = []

    def stopping_once(stage):
        def wrapper(run):
            started.append(stage.__name__)
            if started.count(stage.__name__) == 1:
                raise Stopped
            stage(run)

        wrapper.__name__ = stage.__name__
        return wrapper

    for name in STAGES:
        monkeypatch.setattr(Run, name, stopping_once(getattr(Run, name)))
    store = ModelStore(Folder(spark, output))
    while "register" not in started:
        with pytest.raises(Stopped):
            run_lifecycle(spark, deliveries_dir, output)
        assert store.current() is None
    scores = rows_by_key(
        run_lifecycle(spark, deliveries_dir, output), "delivery_id", "line_no"
    )
    assert sorted(started) == sorted(STAGES * 2)

    pooled = [
        row
        for row in collect_rows(run_sql(INGESTED_ROWS, deliveries_dir))
        if row["delivery_id"] <= 2
    ]
    rows = [
        row | scores[row["delivery_id"], row["line_no"]]
        for row in pooled
        if row["income"]
    ]
    train = [row for row in rows if row["split"] == "train"]
    assert (len(pooled), len(scores), len(rows) - len(train)) == (
        159,
        158,
        math.ceil(158 / 5),
    )
    assert (
        np.abs(
            DenseModel(pooled, train).predict(rows) - [row["p_high"] for row in rows]
        ).max()
        < 1e-3
    )

    assert (
        store.current().model_id == 1
        and store.current().baseline.read().count() == len(pooled)
    )
    registered = rows_by_key(read_result_table(spark, output / "registry"), "artifact")
    assert set(registered) == {
        *REQUIRED_ARTIFACTS,
        "evaluation_metrics",
        "run_metadata",
    }
    verdicts = rows_by_key(
        read_result_table(spark, output / "delivery_verdicts"), "delivery_id"
    )
    assert [verdicts[i]["errors"] for i in range(2, 7)] == [
        [],
        ["nulls_over_20"],
        ["row_mismatch"],
        ["unexpected_classes"],
        ["row_mismatch", "unexpected_classes"],
    ]
    assert (
        rows_by_key(
            run_lifecycle(spark, deliveries_dir, output, run_id=1),
            "delivery_id",
            "line_no",
        )
        == scores
    )
    assert [
        read_table(spark, output, name).count()
        for name in ("person_features", "person_targets")
    ] == [159, 159]


def test_without_a_passing_delivery_nothing_is_trained_and_the_next_run_starts_afresh(
    spark, tmp_path, output
):
    data_dir = made_up.write_tables(tmp_path, **made_up.make_delivery(1, 30, sex="NA"))
    assert run_lifecycle(spark, data_dir, output).count() == 0
    assert ModelStore(Folder(spark, output)).current() is None

    made_up.write_tables(tmp_path, **made_up.make_delivery(2, 50))
    assert run_lifecycle(spark, data_dir, output).count() == 50
    assert ModelStore(Folder(spark, output)).current().model_id == 2
