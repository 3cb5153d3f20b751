"""Builders for small test tables. All people, requests and deliberately corrupted texts are synthetic."""

import csv
import io
import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.operators.runs import REQUIRED_ARTIFACTS
from tidemark.sources.catalog import SCHEMAS
from tidemark.sources.files import CSV_FILES
from tidemark.spec import INCOME, hyphenated

LOW, HIGH = INCOME.classes
BASE_TIME = datetime(2025, 3, 3, tzinfo=UTC)
FIRST_LOAD_DATE = date(2024, 7, 8)
HEADER = "," + ",".join(map(hyphenated, INCOME.features))
NAN, INFINITY = float("nan"), float("inf")

ALL_SCHEMAS = SCHEMAS | {
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, event_type STRING, value DOUBLE",
    "lineitem": (
        "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, l_quantity DOUBLE, "
        "l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, l_returnflag STRING, l_linestatus STRING, "
        "l_shipdate TIMESTAMP_NTZ"
    ),
}

# Strings easily mistaken for nulls, other strings or syntax. The last two sort differently in UTF-16.
EDGE_CASE_STRINGS = [
    "",
    "?",
    "None",
    " a",
    "A",
    "é",
    "e\u0301",
    "it's \\ ${x} `y`",
    'say "a", b',
    "x" * 2500,
    "Ｖ",
    "𝕍",
]


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table. Files are added atomically, as running streams require."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(ALL_SCHEMAS[name]))
        )
        pq.write_table(table, data_dir / "arriving")
        (data_dir / "arriving").rename(
            table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        )
    return str(data_dir)


def write_csv_files(delivery_dir: Path, tables: dict[str, list[dict]]) -> None:
    """Recreate a delivery's source CSV files from its line records."""
    delivery_dir.mkdir(parents=True)
    for name, lines in tables.items():
        (delivery_dir / CSV_FILES[name]).write_text(
            "".join(line["line_text"] + "\n" for line in lines)
        )


def person(seed: int = 0, **changes) -> dict:
    """Generate plausible features for one person, deterministically for a given seed."""
    rng = random.Random(seed)
    numeric_features = {
        "age": rng.randint(17, 70),
        "fnlwgt": rng.randint(10_000, 900_000),
        "education_num": rng.randint(1, 16),
        "capital_gain": rng.choice([0] * 9 + [rng.randint(1, 9000)]),
        "capital_loss": rng.choice([0] * 9 + [rng.randint(1, 900)]),
        "hours_per_week": rng.choice([40, 40, rng.randint(1, 99)]),
    }
    return {
        name: numeric_features.get(name, rng.choice("aaabbc"))
        for name in INCOME.features
    } | changes


def make_edge_case_person(seed: int, **changes) -> dict:
    """Generate person features with randomly injected nulls and edge-case strings."""
    rng = random.Random(-seed)
    text_overrides = {
        name: rng.choice(EDGE_CASE_STRINGS)
        for name in INCOME.text
        if rng.random() < 0.08
    }
    null_overrides = {name: None for name in INCOME.features if rng.random() < 0.05}
    return person(seed, **text_overrides | null_overrides | changes)


def make_income_label(features: dict, seed: int) -> str:
    """Derive an income label from the features, with added Gaussian noise."""
    score = (
        (features["education_num"] or 8)
        + 4 * (features["workclass"] == "b")
        + random.Random(seed).gauss(0, 3)
    )
    return HIGH if score > 12 else LOW


def make_labelled_tables(
    n: int, make_features=person, n_loads: int = 5
) -> dict[str, list[dict]]:
    features = [
        {
            "row_id": i,
            "load_date": FIRST_LOAD_DATE + timedelta(14 * (i % n_loads)),
            **make_features(i),
        }
        for i in range(n)
    ]
    targets = [
        {"row_id": i, "income": make_income_label(row, i + 7)}
        for i, row in enumerate(features)
    ]
    return {"person_features": features, "person_targets": targets}


def make_csv_line(*fields) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def make_feature_line(seed: int = 0, **changes) -> str:
    return make_csv_line(seed, *person(seed, **changes).values())


def make_file_lines(delivery_id: int, lines: list[str]) -> list[dict]:
    return [
        {"delivery_id": delivery_id, "line_no": i, "line_text": line}
        for i, line in enumerate(lines)
    ]


def make_delivery(delivery_id: int, n: int, **changes) -> dict[str, list[dict]]:
    """Build the feature and target file lines for a delivery with ``n`` records."""
    seeds = range(1000 * delivery_id, 1000 * delivery_id + n)
    return {
        "feature_lines": make_file_lines(
            delivery_id,
            [HEADER, *(make_feature_line(seed, **changes) for seed in seeds)],
        ),
        "target_lines": make_file_lines(
            delivery_id,
            [",income", *(f"0, {make_income_label(person(s), s + 7)}." for s in seeds)],
        ),
    }


def make_request(
    request_id: int, body: str | None, hours: float = 0, caller_id: int | None = 1
) -> dict:
    return {
        "request_id": request_id,
        "caller_id": caller_id,
        "received_at": timestamp_after(hours),
        "body": body,
    }


def make_valid_request(request_id: int, hours: float = 0) -> dict:
    return make_request(request_id, json.dumps(person(request_id)), hours)


def timestamp_after(hours: float) -> datetime:
    return BASE_TIME + timedelta(hours=hours)


def make_log_record(
    request_id: int,
    hours: float,
    inputs: dict | None,
    delay_hours: float = 0,
    **changes,
) -> dict:
    rng = random.Random(request_id)
    return {
        "request_id": request_id,
        "caller_id": rng.choice([1, 1, 1, None, rng.randint(2, 30)]),
        "predicted_at": timestamp_after(hours),
        "logged_at": timestamp_after(hours + delay_hours),
        "inputs": inputs,
        "prediction": rng.choice([LOW, LOW, HIGH]),
        "probability": rng.choice(
            [0.5, 0.75, 1.0, rng.uniform(0.5, 1), rng.uniform(0.5, 1)]
        ),
    } | changes


def make_outcome(request_id: int, hours: float, income: str | None) -> dict:
    return {
        "request_id": request_id,
        "reported_at": timestamp_after(hours),
        "income": income,
    }


def model(model_id: int) -> list[dict]:
    """Build model terms covering a zero scale, an uncentred category, a null category and a feature without terms."""
    rng = random.Random(model_id)
    categories = ["a", "b", *EDGE_CASE_STRINGS[model_id:]]

    def make_term(
        feature: str,
        category: str | None,
        fill: float,
        center: float = 0,
        scale: float = 1,
    ) -> dict:
        values = (model_id, feature, category, fill, center, scale, rng.uniform(-1, 1))
        return dict(
            zip(
                (
                    "model_id",
                    "feature",
                    "category",
                    "fill",
                    "center",
                    "scale",
                    "weight",
                ),
                values,
            )
        )

    return [
        make_term("intercept", None, 1),
        make_term("age", None, 40, 42, 12),
        make_term("fnlwgt", None, 4e5, 4e5, 2e5),
        make_term("education_num", None, 9, 9, 0),
        make_term("capital_gain", None, 0, 400, 3000),
        make_term("hours_per_week", None, 40, 40, 10),
        *(
            make_term(name, value, value == "a")
            for name in INCOME.text[1:]
            for value in categories
        ),
        make_term("race", "c", 0, 0.25, 2),
        make_term("sex", None, 1),
    ]


def artifact(
    model_name: str, run_id: int, name: str, payload: str | None, hours: float = 0
) -> dict:
    run_key = {"run_id": run_id, "model_name": model_name}
    return run_key | {
        "artifact": name,
        "written_at": timestamp_after(hours),
        "payload": payload,
    }


def make_training_run(
    model_name: str, run_id: int, without: str = "", **payloads: str | None
) -> list[dict]:
    accuracy = random.Random(run_id).choice([0.7, 0.8, 0.9])
    default_payloads = {
        "preprocessor": "opaque\n",
        "training_metrics": json.dumps(
            {"accuracy": accuracy, "recall": 1, "confusion_matrix": [[5, 1], [2, 7]]}
        ),
    }
    report = json.dumps({"status": "success", "rows": run_id, "nested": {"rows": 1}})
    return [
        artifact(
            model_name, run_id, name, (default_payloads | payloads).get(name, report)
        )
        for name in REQUIRED_ARTIFACTS
        if name != without
    ]


def _make_edge_case_deliveries() -> dict[str, list[dict]]:
    changes = [
        {
            "age": "\u2003 41\t",
            "workclass": "\u00a0a\u3000",
            "occupation": 'Fitter "B", senior',
        },
        *(
            {"age": token, "race": token}
            for token in (
                "",
                "NA",
                "N/A",
                "NaN",
                "None",
                "NULL",
                "null",
                " NA",
                " ",
                "?",
            )
        ),
        *(
            {"fnlwgt": number}
            for number in (
                "-5",
                "+5",
                "007",
                "7",
                "1.0",
                "1e3",
                "9" * 18,
                "9" * 19,
                "٣",
                "1 2",
            )
        ),
        {"capital_gain": "x", "hours_per_week": "y"},
        {"native_country": ""},
        {},
        {},
    ]
    # Synthetic test data: deliberately malformed lines, labels and headers.
    lines = [make_feature_line(**change) for change in changes] + [
        "",
        " ",
        "1,2",
        make_feature_line() + ",",
        "," * 14,
    ]
    labels = [
        f"0,{LOW}",
        f"0, {HIGH}.",
        f'0,"{HIGH}"',
        "0,1.0",
        "0,NA",
        "0, NA",
        "0",
        "",
        "0,> 50K",
        "0, . ",
        "0,a,b",
    ]
    headers = [
        ",income",
        "Unnamed: 0,pay",
        ",pay,by",
        "income",
        ",income,income",
        "Unnamed: 0,",
        ", income,x",
    ]
    short_file = [
        HEADER,
        make_feature_line(1),
        make_feature_line(2, age="2.5", sex="NA"),
    ]
    return {
        "feature_lines": [
            *(line for i in (1, 2) for line in make_file_lines(i, [HEADER, *lines])),
            *(line for i in range(3, 10) for line in make_file_lines(i, short_file)),
            *make_file_lines(10, ["Unnamed: 0" + HEADER]),
            *make_file_lines(11, short_file)[1:],
        ],
        "target_lines": [
            *(
                line
                for i, header in enumerate(headers, 1)
                for line in make_file_lines(i, [header, *labels])
            ),
            *make_file_lines(8, [",income", *labels])[1:],
            *(line for i in (10, 11, 12) for line in make_file_lines(i, [",income"])),
        ],
    }


def _make_edge_case_requests() -> list[dict]:
    valid_body = json.dumps(person())
    changes = [
        *(
            {"age": age}
            for age in (
                16,
                17,
                90,
                91,
                "37",
                37.0,
                37.5,
                "forty",
                "",
                None,
                True,
                [40],
                {"value": 40},
            )
        ),
        *({"education_num": number} for number in (0, 1, 16, 17)),
        *(
            {"capital_gain": number}
            for number in (-3, 2**63 - 1, 2**63, -(2**63), "-12")
        ),
        *(
            {"occupation": text}
            for text in (
                *EDGE_CASE_STRINGS,
                "5",
                "true",
                "[1]",
                5,
                -1.5,
                False,
                None,
                ["a"],
                {},
            )
        ),
        {"age": None, "sex": 1, "education_num": 99},
        {"extra": {"age": "ignored"}},
    ]
    bodies = [
        json.dumps(person(i, **change), ensure_ascii=i % 2 == 0)
        for i, change in enumerate(changes)
    ]
    # Synthetic test data: deliberately corrupted request bodies.
    bodies += [
        None,
        "",
        "null",
        "{}",
        "7",
        '"text"',
        "age=41",
        valid_body[:-1],
        valid_body[:40],
        f"[{valid_body}]",
        valid_body + " x",
    ]
    bodies += [
        valid_body + valid_body,
        valid_body + "}",
        f" \n{valid_body}\t",
        valid_body.replace('"', "'"),
        valid_body[:-1] + ',"seal":1}',
    ]
    bodies += [
        valid_body.replace("age", "Age"),
        valid_body.replace("education_num", "education-num"),
        valid_body,
        valid_body,
    ]
    requests = [
        make_request(i, body, hours=7 * i, caller_id=[1, 2, None][i % 3])
        for i, body in enumerate(bodies)
    ]
    return requests + requests[::4] + requests[-1:] * 40


def _make_edge_case_log() -> list[dict]:
    hours = [hour for hour in range(0, 24 * 17, 2) if hour // 24 != 4] + [
        24 * 29,
        24 * 30,
    ]

    def make_inputs(i: int, hour: int) -> dict | None:
        drifted_age = {"age": 80 + i % 9} if hour >= 24 * 10 else {}
        null_capital_loss = {"capital_loss": None} if hour // 24 == 2 else {}
        return (
            None
            if i % 50 == 3 or hour == 24 * 30
            else make_edge_case_person(5000 + i, **drifted_age, **null_capital_loss)
        )

    log = [
        make_log_record(i, hour, make_inputs(i, hour), [0, 0, 1, 1.001, 100][i % 5])
        for i, hour in enumerate(hours)
    ]
    log += [
        make_log_record(900 + i, 5, person(i), probability=p)
        for i, p in enumerate([0.0, -0.1, 1.5, NAN, INFINITY])
    ]
    log += [
        make_log_record(
            910, 6, person(capital_gain=5 * 10**9, sex="new"), prediction="unsure"
        )
    ]
    log += [
        make_log_record(
            911, 24 - 1 / 3.6e9, person(capital_gain=-(10**12), sex="new"), 0.01
        )
    ]
    return log + log[::9] + log[:1] * 100


def _make_edge_case_outcomes() -> list[dict]:
    rng = random.Random(3)
    outcomes = [
        make_outcome(
            i,
            2 * i + rng.choice([-30, 5, 5, 100, 400]),
            rng.choice([LOW, LOW, HIGH, HIGH, None, "pending"]),
        )
        for i in (rng.randrange(230) for _ in range(260))
    ]
    outcomes += [make_outcome(0, hours, LOW) for hours in (0, 24 * 14, 24 * 14 + 0.001)]
    outcomes += [
        make_outcome(i, 9, income) for i in range(900, 912) for income in (HIGH, LOW)
    ]
    return outcomes + outcomes[::7]


def _make_edge_case_log_files() -> list[dict]:
    def make_record(
        timestamp: str = "2025-02-03T04:05:06.123456+00:00",
        probability: object = 0.75,
        **changes,
    ) -> dict:
        inputs = {hyphenated(name): value for name, value in person(**changes).items()}
        return {
            "input": inputs,
            "output": {
                "prediction": LOW,
                "probability": probability,
                "timestamp_utc": timestamp,
            },
        }

    records = [
        make_record(),
        make_record(),
        make_record("2025-02-04T00:30:00+02:00", 1, occupation='é "q" \\', age=37.0),
        make_record("yesterday", "high", age="forty", fnlwgt=2**70, sex=None),
        {"input": {"Age": 3, "education_num": 4}, "more": [1]},
        {},
    ]
    records_json = json.dumps(records, indent=2)
    mixed_types_json = json.dumps(
        [5, None, records[0], {"input": [1], "output": 2}, "x"]
    )
    # Synthetic test data: deliberately corrupted JSON documents.
    texts = [
        records_json,
        mixed_types_json,
        None,
        "",
        "[]",
        records_json[:-40],
        records_json + "]",
        json.dumps(records[0]),
    ]
    return [{"file_id": i, "json_text": text} for i, text in enumerate(texts)]


def _make_edge_case_runs() -> list[dict]:
    # Synthetic test data: deliberately corrupted reports.
    metrics = [
        None,
        '{"accuracy": 0.5',
        '[{"accuracy": 0.5}]',
        '{"accuracy": "0.5", "precision": true, "recall": null, "f1_score": 1e-3}',
        *(
            json.dumps({"confusion_matrix": m})
            for m in (4, [[1, 2], [3]], [[1, 2], [3, "4"]], [[1, 2, 0], [3, 4, 0]])
        ),
    ]
    rows = [row for i in range(30) for row in make_training_run("busy", i)]
    rows += [
        row
        for i, text in enumerate(metrics)
        for row in make_training_run("busy", 40 + i, training_metrics=text)
    ]
    rows += [
        row
        for i, name in enumerate(REQUIRED_ARTIFACTS)
        for row in make_training_run("gaps/ä", i, without=name)
    ]
    rows += make_training_run("once", 1) + make_training_run(
        "once", 2, validation_report='{"status": "failed"}'
    )
    rows += make_training_run("once", 3, validation_report='{"status": "success"')
    rows += [
        artifact("busy", 47, "preprocessor", "refitted", hours=1),
        artifact("busy", 5, "training_metrics", None, hours=1),
        artifact("busy", 6, "training_metrics", None, hours=-1),
        artifact("busy", 7, "ingestion_report", "{", hours=1),
        artifact("stray", 1, "notes", '{"pages": 2}'),
    ]
    return rows + rows[::5]


def _make_edge_case_people() -> dict[str, list[dict]]:
    def make_features(i: int) -> dict:
        constant_and_null = {"capital_loss": 7, "fnlwgt": None, "relationship": None}
        mostly_null = {"occupation": None, "age": None} if i % 7 == 1 and i % 5 else {}
        return make_edge_case_person(
            0 if i % 3 == 0 else i, **constant_and_null, **mostly_null
        )

    tables = make_labelled_tables(420, make_features, n_loads=7)
    tables["person_features"].append({"row_id": 500, "load_date": date(2025, 1, 1)})
    edge_case_targets = [(2, None), (9, "other"), (500, LOW), (600, HIGH), (601, None)]
    targets = [
        row for row in tables["person_targets"] if row["row_id"] not in (2, 3, 9)
    ]
    return tables | {
        "person_targets": targets
        + [{"row_id": i, "income": income} for i, income in edge_case_targets]
    }


def _make_edge_case_external_tables() -> dict[str, list[dict]]:
    rng = random.Random(5)

    def sample_float() -> float | None:
        return rng.choice(
            [
                None,
                NAN,
                INFINITY,
                -INFINITY,
                -0.0,
                0.0,
                1e9,
                *(rng.gauss(0, 1) for _ in range(9)),
            ]
        )

    timestamps = [
        None,
        datetime(2024, 1, 20, 23, 59),
        datetime(2024, 1, 21),
        datetime(2024, 2, 1),
    ]
    events = [
        {
            "event_id": i % 50,
            "ts": rng.choice(timestamps),
            "event_type": rng.choice([None, "a", "A"]),
            "value": sample_float(),
        }
        for i in range(200)
    ]
    events += [
        {"event_id": 0, "ts": timestamps[1], "event_type": "gone", "value": value}
        for value in (1.0, None)
    ]
    line_items = [
        {
            "l_orderkey": i // 3,
            "l_linenumber": i % 4,
            "l_quantity": sample_float(),
            "l_tax": NAN,
            "l_shipdate": timestamps[i % 4],
        }
        | {"l_returnflag": "rare" if i == 0 else rng.choice([None, "", "R"])}
        for i in range(200)
    ]
    return {"events": events, "lineitem": line_items}


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all input tables with nulls, duplicates, skewed keys, ties, time gaps and malformed text."""
    return {
        **_make_edge_case_deliveries(),
        **_make_edge_case_people(),
        **_make_edge_case_external_tables(),
        "api_requests": _make_edge_case_requests(),
        "prediction_log": _make_edge_case_log(),
        "outcomes": _make_edge_case_outcomes(),
        "log_files": _make_edge_case_log_files(),
        "model_terms": model(1) + model(4),
        "run_artifacts": _make_edge_case_runs(),
    }
