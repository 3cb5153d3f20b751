"""DuckDB reference queries for the expected output of the profiling jobs."""

from tidemark.plans.common_sql import (
    NULL_PCT,
    NUMERIC_VALUES,
    TEXT_VALUES,
    feature_names_table,
    unpivot,
    value_shares,
    with_outlier_fences,
)
from tidemark.spec import INCOME

NULLS_BY_LOAD = f"""
    SELECT load_date, feature, count(*) AS n_rows, count(*) - count(value) AS n_null, {NULL_PCT} AS null_pct,
           null_pct > 5 AS warning, null_pct > 20 AS error
    FROM {unpivot("person_features", INCOME.features, "load_date")} GROUP BY load_date, feature HAVING n_null > 0"""

NUMERIC_PROFILE = f"""
    SELECT feature, count(value) AS n, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean,
           max(q1) AS q1, max(q2) AS median, max(q3) AS q3,
           max(lower_fence) AS lower_fence, max(upper_fence) AS upper_fence,
           count(*) FILTER (value < lower_fence) AS n_below, count(*) FILTER (value > upper_fence) AS n_above
    FROM {feature_names_table(INCOME.numeric)} LEFT JOIN {with_outlier_fences(NUMERIC_VALUES, "feature")} USING (feature) GROUP BY feature"""

OUTLIERS = f"""
    SELECT row_id, feature, value, if(value < lower_fence, 'low', 'high') AS side,
           if(value < lower_fence, lower_fence, upper_fence) AS fence
    FROM {with_outlier_fences(NUMERIC_VALUES, "feature")} WHERE is_outlier"""

VALUE_SHARES = f"""
    SELECT *, share < 0.01 AS rare, row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) AS frequency_rank,
           count(*) OVER (PARTITION BY feature) AS cardinality
    FROM {value_shares(TEXT_VALUES)}"""

CLASS_BALANCE_BY_LOAD = """
    SELECT load_date, income, n, ((20000 * n + total) // (2 * total)) / 10000 AS share,
           max(n) OVER w / min(n) OVER w AS imbalance_ratio, sum(n / total * ln(total / n)) OVER w AS entropy,
           min(n / total) OVER w < 0.15 AS strong_imbalance
    FROM (SELECT load_date, income, count(*) AS n, sum(count(*)) OVER (PARTITION BY load_date) AS total
          FROM person_features JOIN person_targets USING (row_id) WHERE income IS NOT NULL GROUP BY load_date, income)
    WINDOW w AS (PARTITION BY load_date)"""

PROFILE_BY_COUNTRY = f"""
    SELECT native_country, feature, count(value) AS n, count(*) - count(value) AS n_null, avg(value) AS mean,
           max(q1) AS q1, max(q2) AS median, max(q3) AS q3, count(*) FILTER (is_outlier) AS outliers
    FROM {with_outlier_fences(NUMERIC_VALUES, "native_country, feature")} GROUP BY ALL"""

CUMULATIVE_PROFILE_BY_LOAD = f"""
    SELECT loads.load_date, feature, count(value) AS n, count(*) - count(value) AS n_null, min(value) AS min_value,
           max(value) AS max_value, avg(value) AS mean, stddev_pop(value) AS stddev
    FROM (SELECT DISTINCT load_date FROM person_features) loads
    JOIN {NUMERIC_VALUES} numbers ON numbers.load_date <= loads.load_date GROUP BY ALL"""

_LINEITEM_NUMERIC_COLUMNS = "l_orderkey l_partkey l_suppkey l_linenumber l_quantity l_extendedprice l_discount l_tax".split()
_LINEITEM_TEXT_COLUMNS = ["l_returnflag", "l_linestatus"]
_FINITE_VALUES = f"(SELECT * FROM {unpivot('lineitem', _LINEITEM_NUMERIC_COLUMNS)} WHERE isfinite(value))"

LINEITEM_PROFILE = f"""
    SELECT feature AS column_name, 'numeric' AS kind, (SELECT count(*) FROM lineitem) - count(value) AS n_missing,
           min(value) AS min_value, max(value) AS max_value, avg(value) AS mean, max(q1) AS q1, max(q3) AS q3,
           count(*) FILTER (is_outlier) AS outliers
    FROM {feature_names_table(_LINEITEM_NUMERIC_COLUMNS)} LEFT JOIN {with_outlier_fences(_FINITE_VALUES, "feature")} USING (feature) GROUP BY feature
    UNION ALL BY NAME
    SELECT feature AS column_name, 'text' AS kind,
           (SELECT count(*) FROM lineitem) - coalesce(sum(n), 0)::BIGINT AS n_missing,
           count(value) AS cardinality, count(*) FILTER (share < 0.01) AS rare
    FROM {feature_names_table(_LINEITEM_TEXT_COLUMNS)} LEFT JOIN {value_shares(unpivot("lineitem", _LINEITEM_TEXT_COLUMNS))} USING (feature) GROUP BY feature
    UNION ALL BY NAME
    SELECT 'l_shipdate' AS column_name, 'other' AS kind, count(*) - count(l_shipdate) AS n_missing FROM lineitem"""
