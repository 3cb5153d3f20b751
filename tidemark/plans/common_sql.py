"""DuckDB SQL fragments shared by the ``*_sql`` modules. They are simple, slow, and share no logic with the jobs."""

from collections.abc import Sequence

from tidemark.spec import INCOME

FEATURES = ", ".join(INCOME.features)
HAS_VALID_LABEL = "income IN ('<=50K', '>50K')"
NULL_PCT = "((200000 * n_null + n_rows) // nullif(2 * n_rows, 0)) / 1000"


def each(template: str, names: Sequence[str], separator: str = ", ") -> str:
    """Format the template for each name and join the results; ``{0}`` is the name and ``{1}`` is its index."""
    return separator.join(
        template.format(name, position) for position, name in enumerate(names)
    )


def utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column})) AS {column}"


def feature_names_table(names: Sequence[str]) -> str:
    """Return a subquery of feature names and their positions, with columns (feature, place)."""
    return (
        "(" + each("SELECT '{0}' AS feature, {1} AS place", names, " UNION ALL ") + ")"
    )


def unpivot(table: str, columns: Sequence[str], id_columns: str = "") -> str:
    """Return a subquery that unpivots ``columns`` to (``id_columns``..., feature, value), including nulls."""
    select = f"SELECT {id_columns + ',' if id_columns else ''} '{{0}}' AS feature, {{0}} AS value FROM {table}"
    return "(" + each(select, columns, " UNION ALL ") + ")"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


ACCURACY = f"{ratio_or_zero('tn + tp', 'tn + fp + fn + tp')} AS accuracy"
PRECISION = f'{ratio_or_zero("tp", "tp + fp")} AS "precision"'
RECALL = f"{ratio_or_zero('tp', 'tp + fn')} AS recall"
F1_SCORE = f"{ratio_or_zero('2 * tp', '2 * tp + fp + fn')} AS f1_score"

LABELLED_ROWS = f"(SELECT * FROM person_features JOIN person_targets USING (row_id) WHERE {HAS_VALID_LABEL})"

LOGGED_REQUESTS = f"""(
    SELECT *, predicted_at::DATE AS day, date_trunc('week', predicted_at)::DATE AS week_start,
           logged_at > predicted_at + INTERVAL 1 HOUR AS late,
           CASE WHEN probability BETWEEN 0 AND 1 THEN if(prediction = '>50K', probability, 1 - probability) END AS score
    FROM (SELECT request_id, caller_id, {utc("predicted_at")}, {utc("logged_at")}, inputs IS NOT NULL AS has_inputs,
                 {each("inputs.{0}", INCOME.features)}, prediction, probability,
                 count(*) OVER (PARTITION BY request_id) AS copies
          FROM prediction_log QUALIFY row_number() OVER (PARTITION BY request_id) = 1))"""

OUTCOME_REPORTS = f"(SELECT DISTINCT request_id, {utc('reported_at')}, income FROM outcomes WHERE {HAS_VALID_LABEL})"

LATEST_LABELS = f"""(
    SELECT * FROM {OUTCOME_REPORTS}
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY reported_at DESC, income = '>50K' DESC) = 1)"""

LATEST_MODEL_TERMS = "(SELECT * FROM model_terms WHERE model_id = (SELECT max(model_id) FROM model_terms))"

CONTRIBUTION = f"""
    weight * (coalesce(CASE feature {each("WHEN '{0}' THEN {0}::DOUBLE", INCOME.numeric, " ")}
        {each("WHEN '{0}' THEN if({0} IS NULL, NULL, ({0} IS NOT DISTINCT FROM category)::INT)", INCOME.text, " ")}
    END, fill) - center) / if(scale = 0, 1, scale)"""


def with_predictions(table: str, key: str, terms: str = LATEST_MODEL_TERMS) -> str:
    """Return a subquery that adds model_id, the positive-class probability p, new_prediction and new_probability."""
    return f"""(
        SELECT *, if(p > 0.5, '>50K', '<=50K') AS new_prediction, greatest(p, 1 - p) AS new_probability
        FROM {table} JOIN (
            SELECT {key}, model_id, 1 / (1 + exp(least(-sum({CONTRIBUTION} ORDER BY feature, category), 709))) AS p
            FROM {table}, {terms} GROUP BY ALL) USING ({key}))"""


def with_outlier_fences(table: str, group_by: str) -> str:
    """Return a subquery that adds per-group quartiles and outlier fences to each row of a long-format table."""
    return f"""(
        SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
               value < lower_fence OR value > upper_fence AS is_outlier
        FROM (SELECT *, quantile_cont(value::DOUBLE, 0.25) OVER w AS q1, quantile_cont(value::DOUBLE, 0.5) OVER w AS q2,
                     quantile_cont(value::DOUBLE, 0.75) OVER w AS q3
              FROM {table} WINDOW w AS (PARTITION BY {group_by})))"""


def value_shares(table: str) -> str:
    """Return a subquery of non-null value frequencies (feature, value, n, share) for a long-format table."""
    return f"""(
        SELECT feature, value, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
        FROM {table} WHERE value IS NOT NULL GROUP BY feature, value)"""


NUMERIC_VALUES = unpivot(
    "person_features", INCOME.numeric, "row_id, load_date, native_country"
)
TEXT_VALUES = unpivot("person_features", INCOME.text, "row_id")


def ks_tests(sample1: str, sample2: str, key: str) -> str:
    """Return a subquery that runs a two-sample Kolmogorov-Smirnov test per ``key``.

    Both tables need the key and a value column. The result has the key, n1, n2, ks_stat, p_value, drifted and status.
    """
    return f"""(
        WITH pooled AS (
            SELECT {key}, value, count(value) FILTER (side = 1) AS a, count(value) FILTER (side = 2) AS b
            FROM (SELECT {key}, value, 1 AS side FROM {sample1} UNION ALL SELECT {key}, value, 2 FROM {sample2})
            GROUP BY ALL),
        gaps AS (
            SELECT *, abs(sum(a) OVER so_far / nullif(sum(a) OVER whole, 0)
                          - sum(b) OVER so_far / nullif(sum(b) OVER whole, 0)) AS gap
            FROM pooled WINDOW whole AS (PARTITION BY {key}), so_far AS (PARTITION BY {key} ORDER BY value)),
        largest AS (
            SELECT {key}, sum(a)::BIGINT AS n1, sum(b)::BIGINT AS n2, max(gap) AS ks_stat FROM gaps GROUP BY ALL),
        scaled AS (SELECT *, ks_stat * sqrt(n1 * n2 / nullif(n1 + n2, 0)) AS x FROM largest),
        tails AS (SELECT *, 2 * list_sum([(-1) ** (k - 1) * exp(-2 * k * k * x * x) FOR k IN range(1, 101)]) AS tail
                  FROM scaled)
        SELECT {key}, n1, n2, ks_stat, CASE WHEN x < 0.2 THEN 1 WHEN tail < 1e-300 THEN 0 ELSE tail END AS p_value,
               coalesce(p_value < 0.05, false) AS drifted,
               CASE WHEN ks_stat IS NULL THEN 'no_data' WHEN drifted THEN 'drift' ELSE 'ok' END AS status
        FROM tails)"""
