"""DuckDB reference queries for the output of the validation jobs."""

from tidemark.plans.common_sql import (
    FEATURES,
    NULL_PCT,
    each,
    feature_names_table,
    unpivot,
    value_shares,
)
from tidemark.plans.ingestion_sql import INGESTED_ROWS
from tidemark.plans.profiling_sql import NUMERIC_PROFILE, VALUE_SHARES
from tidemark.spec import INCOME


def _unpivot_metrics_sql(table: str, *metrics: str) -> str:
    return each(
        f"""SELECT subject, '{{0}}' AS metric, "{{0}}"::DOUBLE AS value FROM {table}""",
        metrics,
        " UNION ALL ",
    )


VALIDATION_METRICS = f"""
    WITH null_rates AS (
        SELECT feature AS subject, count(row_id) AS n_rows, count(row_id) - count(value) AS n_null,
               {NULL_PCT} AS null_pct
        FROM {feature_names_table(INCOME.features)}
        LEFT JOIN {unpivot("person_features", INCOME.features, "row_id")} USING (feature) GROUP BY feature),
    numbers AS (
        SELECT feature AS subject, min_value AS min, max_value AS max, mean, n_below + n_above AS outliers
        FROM ({NUMERIC_PROFILE})),
    texts AS (
        SELECT feature AS subject, count(value) AS cardinality, count(*) FILTER (share < 0.01) AS rare
        FROM {feature_names_table(INCOME.text)} LEFT JOIN ({VALUE_SHARES}) USING (feature) GROUP BY feature),
    classes AS (
        SELECT 'income' AS subject, max(share) / min(share) AS imbalance_ratio, -sum(share * ln(share)) AS entropy,
               min(share) AS smallest, list(value ORDER BY value) AS names
        FROM {value_shares(unpivot("person_targets", ["income"]))}),
    checks AS (
        SELECT 'table' AS subject, count(*) AS "rows", count(*) - count(DISTINCT ({FEATURES})) AS duplicates,
               (EXISTS (FROM null_rates WHERE null_pct > 5))::INT
                   + (EXISTS (FROM classes WHERE smallest < 0.15))::INT AS warnings,
               (count(*) != (SELECT count(*) FROM person_targets))::INT
                   + (EXISTS (FROM null_rates WHERE null_pct > 20))::INT
                   + (NOT EXISTS (FROM classes WHERE names = ['<=50K', '>50K']))::INT AS errors
        FROM person_features),
    verdict AS (SELECT *, greatest(0, 100 - 5 * warnings - 20 * errors) AS score, errors = 0 AS passed FROM checks)
    {_unpivot_metrics_sql("null_rates", "null_pct")}
    UNION ALL {_unpivot_metrics_sql("numbers", "min", "max", "mean", "outliers")}
    UNION ALL {_unpivot_metrics_sql("texts", "cardinality", "rare")}
    UNION ALL {_unpivot_metrics_sql("classes", "imbalance_ratio", "entropy")}
    UNION ALL {_unpivot_metrics_sql("verdict", "rows", "duplicates", "warnings", "errors", "score", "passed")}"""


def _validation_results_sql(batch_key: str, mismatches_sql: str, rows_sql: str) -> str:
    """Build the per-batch validation query from a (``batch_key``, unpaired) query and a query of labelled rows."""
    return f"""
        WITH batch_rows AS ({rows_sql}),
        null_rates AS (
            SELECT {batch_key}, max(n_rows) AS size, max({NULL_PCT}) AS worst
            FROM (SELECT {batch_key}, count(*) AS n_rows, count(*) - count(value) AS n_null
                  FROM {unpivot("batch_rows", INCOME.features, batch_key)} GROUP BY {batch_key}, feature)
            GROUP BY ALL),
        classes AS (
            SELECT {batch_key}, min(n) / sum(n) AS smallest, list(income ORDER BY income) AS names
            FROM (SELECT {batch_key}, income, count(*) AS n FROM batch_rows WHERE income IS NOT NULL GROUP BY ALL)
            GROUP BY ALL)
        SELECT {batch_key}, coalesce(size, 0) AS n_rows,
               if(worst > 5, ['nulls_over_5'], []) || if(smallest < 0.15, ['strong_imbalance'], []) AS warnings,
               if(unpaired, ['row_mismatch'], []) || if(worst > 20, ['nulls_over_20'], [])
                   || if(names = ['<=50K', '>50K'], [], ['unexpected_classes']) AS errors,
               greatest(0, 100 - 5 * len(warnings) - 20 * len(errors))::INT AS score, len(errors) = 0 AS passed
        FROM ({mismatches_sql}) LEFT JOIN null_rates USING ({batch_key}) LEFT JOIN classes USING ({batch_key})"""


LOAD_VALIDATION_RESULTS = _validation_results_sql(
    "load_date",
    """SELECT load_date, bool_or(row_id NOT IN (SELECT row_id FROM person_targets)) AS unpaired
       FROM person_features GROUP BY load_date""",
    "FROM person_features LEFT JOIN person_targets USING (row_id)",
)

DELIVERY_VALIDATION_RESULTS = _validation_results_sql(
    "delivery_id",
    """SELECT delivery_id, sum(side) != 0 AS unpaired
       FROM (SELECT delivery_id, 1 AS side FROM feature_lines UNION ALL SELECT delivery_id, -1 FROM target_lines)
       GROUP BY delivery_id""",
    INGESTED_ROWS,
)
