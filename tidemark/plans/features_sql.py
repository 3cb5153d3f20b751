"""DuckDB reference queries for the feature engineering jobs."""

from tidemark.plans.common_sql import (
    LOGGED_REQUESTS,
    NUMERIC_VALUES,
    TEXT_VALUES,
    each,
    feature_names_table,
    unpivot,
    value_shares,
    with_outlier_fences,
)
from tidemark.spec import INCOME

_PREPROCESSOR_CTES = f"""
    WITH scalings AS (
        SELECT feature, place, max(q2) AS median, avg(coalesce(value, q2)) AS mean,
               coalesce(nullif(stddev_pop(coalesce(value, q2)), 0), 1) AS scale
        FROM {with_outlier_fences(NUMERIC_VALUES, "feature")} JOIN {feature_names_table(INCOME.numeric)} USING (feature)
        GROUP BY ALL HAVING count(value) > 0),
    categories AS (
        SELECT feature, value, row_number() OVER (ORDER BY place, value)::INT - 1 AS slot,
               row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) = 1 AS is_mode
        FROM {value_shares(TEXT_VALUES)} JOIN {feature_names_table(INCOME.text)} USING (feature))"""

_N_SCALED = "(SELECT count(*)::INT FROM scalings)"
_SCALED = "(SELECT (coalesce({0}, median) - mean) / scale FROM scalings WHERE feature = '{0}')"
_FILL_VALUES = {
    name: f"(SELECT median FROM scalings WHERE feature = '{name}')"
    for name in INCOME.numeric
} | {
    name: f"(SELECT value FROM categories WHERE feature = '{name}' AND is_mode)"
    for name in INCOME.text
}


def _onehot_indices(categorical_values: str, key: str) -> str:
    return f"""(
        SELECT {key}, list(slot ORDER BY slot) AS slots
        FROM {categorical_values} texts JOIN categories
          ON texts.feature = categories.feature AND coalesce(texts.value = categories.value, is_mode)
        GROUP BY ALL)"""


ENCODED_COLUMNS = f"""{_PREPROCESSOR_CTES}
    SELECT row_number() OVER (ORDER BY place)::INT - 1 AS position, feature AS encoded_name, feature,
           NULL::VARCHAR AS category, median, mean, scale, NULL::BOOLEAN AS is_mode
    FROM scalings
    UNION ALL
    SELECT slot + {_N_SCALED}, feature || '_' || value, feature, value, NULL, NULL, NULL, is_mode FROM categories"""

IMPUTED_ROWS = f"""{_PREPROCESSOR_CTES}
    SELECT row_id, {", ".join(f"coalesce({name}, {_FILL_VALUES[name]}) AS {name}" for name in INCOME.features)},
           {" + ".join(f"(f.{name} IS NULL AND {fill} IS NOT NULL)::INT" for name, fill in _FILL_VALUES.items())} AS n_filled
    FROM person_features f"""

SCALED_ROWS = f"{_PREPROCESSOR_CTES} SELECT row_id, {each(_SCALED + ' AS {0}', INCOME.numeric)} FROM person_features"

ONEHOT_ROWS = f"""
    WITH slots AS (
        SELECT feature, value, row_number() OVER (ORDER BY place, value NULLS LAST)::INT - 1 AS slot
        FROM (SELECT DISTINCT feature, value FROM {TEXT_VALUES}) JOIN {feature_names_table(INCOME.text)} USING (feature))
    SELECT row_id, list(slot ORDER BY slot) AS hot_positions, (SELECT count(*)::INT FROM slots) AS width
    FROM {TEXT_VALUES} texts JOIN slots ON texts.feature = slots.feature AND texts.value IS NOT DISTINCT FROM slots.value
    GROUP BY row_id"""

FEATURE_VECTORS = f"""{_PREPROCESSOR_CTES}
    SELECT row_id, [x FOR x IN numbers IF x IS NOT NULL] AS numeric_values,
           [slot + shift FOR slot IN coalesce(slots, [])] AS hot_positions,
           shift + (SELECT count(*)::INT FROM categories) AS width
    FROM (SELECT row_id, [{each(_SCALED, INCOME.numeric)}] AS numbers, {_N_SCALED} AS shift FROM person_features)
    LEFT JOIN {_onehot_indices(TEXT_VALUES, "row_id")} USING (row_id)"""

ENCODED_LOGGED_INPUTS = f"""{_PREPROCESSOR_CTES}, logged AS {LOGGED_REQUESTS}
    SELECT request_id, {each(_SCALED + " AS {0}", INCOME.numeric)}, coalesce(slots, []) AS hot_positions,
           ((SELECT count(DISTINCT feature) FROM categories) - len(hot_positions))::INT AS n_unseen
    FROM logged
    LEFT JOIN {_onehot_indices(unpivot("logged", INCOME.text, "request_id"), "request_id")} USING (request_id)"""

_IS_RARE = "coalesce(f.{0} IN (SELECT value FROM rare WHERE feature = '{0}'), false)"

ROWS_WITH_RARE_GROUPED = f"""
    WITH rare AS (SELECT * FROM {value_shares(TEXT_VALUES)} WHERE share < 0.01)
    SELECT row_id, {each("if(" + _IS_RARE + ", '__rare__', {0}) AS {0}", INCOME.text)},
           {each(_IS_RARE + "::INT", INCOME.text, " + ")} AS n_grouped
    FROM person_features f"""
