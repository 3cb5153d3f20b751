"""DuckDB reference queries for the ingestion jobs."""

from tidemark.plans.common_sql import FEATURES, each
from tidemark.spec import INCOME, hyphenated

_FIELDS = """[if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
              FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)]"""
_SPACE = r"[\pZ\t-\r\x{85}]+"
_INTEGER = "-?[0-9]{1,18}"


def _clean_field(field: str) -> str:
    return f"""if({field} IN ('', 'NA', 'N/A', 'NaN', 'None', 'NULL', 'null'), NULL,
                  regexp_replace({field}, '^{_SPACE}|{_SPACE}$', '', 'g'))"""


_FIRST_INVALID_FEATURE_CASES = " ".join(
    f"WHEN NOT regexp_full_match({name}, '{_INTEGER}') THEN '{name}'"
    for name in INCOME.numeric
)

_DATA_LINES = f"""(
    SELECT *, CASE WHEN len(fields) != 15 THEN NULL {_FIRST_INVALID_FEATURE_CASES} END AS feature,
           CASE WHEN line_text = '' THEN 'empty' WHEN len(fields) < 15 THEN 'too_few_fields'
                WHEN len(fields) > 15 THEN 'too_many_fields' WHEN feature IS NOT NULL THEN 'not_integer' END AS reason
    FROM (SELECT *, {each("fields[{1} + 2] AS {0}", INCOME.features)}
          FROM (SELECT *, [{_clean_field("g")} FOR g IN {_FIELDS}] AS fields FROM feature_lines WHERE line_no > 0)))"""

CLEAN_FEATURE_ROWS = f"""
    SELECT * REPLACE ({each("try_cast({0} AS BIGINT) AS {0}", INCOME.numeric)})
    FROM (SELECT delivery_id, line_no, {FEATURES} FROM {_DATA_LINES} WHERE reason IS NULL)"""

INVALID_LINES = f"SELECT delivery_id, line_no, reason, feature, line_text FROM {_DATA_LINES} WHERE reason IS NOT NULL"

_TARGET_COLUMNS = f"""(
    SELECT delivery_id, header AS target_column, place
    FROM (SELECT delivery_id, unnest(fields) AS header, generate_subscripts(fields, 1) AS place
          FROM (SELECT delivery_id, {_FIELDS} AS fields FROM target_lines WHERE line_no = 0))
    WHERE header != '' AND header NOT LIKE 'Unnamed%'
    QUALIFY count(*) OVER (PARTITION BY delivery_id) = 1
         OR place = min(if(header = 'income', place, NULL)) OVER (PARTITION BY delivery_id))"""

NORMALIZED_TARGETS = f"""
    SELECT delivery_id, line_no, target_column, replace({_clean_field("fields[place]")}, '.', '') AS income,
           CASE WHEN target_column IS NULL THEN 'no_target_column' WHEN income IS NULL THEN 'missing'
                WHEN income IN ('<=50K', '>50K') THEN 'ok' ELSE 'unexpected' END AS status
    FROM (SELECT *, {_FIELDS} AS fields FROM target_lines WHERE line_no > 0)
    LEFT JOIN {_TARGET_COLUMNS} USING (delivery_id)"""

INGESTED_ROWS = f"""
    SELECT delivery_id, line_no, {FEATURES}, income
    FROM ({CLEAN_FEATURE_ROWS}) LEFT JOIN ({NORMALIZED_TARGETS}) USING (delivery_id, line_no)
    WHERE delivery_id IN (SELECT delivery_id FROM {_TARGET_COLUMNS})"""

FEATURE_FILE_SUMMARIES = f"""
    WITH good AS (
        SELECT delivery_id, count(*) AS n, count(*) - count(DISTINCT ({FEATURES})) AS repeats,
               [{each("'{0}=' || count(*) FILTER ({0} IS NULL)", INCOME.features)}] AS entries
        FROM ({CLEAN_FEATURE_ROWS}) GROUP BY ALL),
    bad AS (SELECT delivery_id, count(*) AS n FROM ({INVALID_LINES}) GROUP BY ALL)
    SELECT delivery_id, coalesce(good.n, 0) AS n_rows, coalesce(bad.n, 0) AS n_quarantined,
           coalesce(repeats, 0) AS duplicates, coalesce([e FOR e IN entries IF e NOT LIKE '%=0'], []) AS null_counts
    FROM (SELECT DISTINCT delivery_id FROM feature_lines)
    LEFT JOIN good USING (delivery_id) LEFT JOIN bad USING (delivery_id)"""

INFERRED_COLUMNS = f"""
    WITH cells AS (
        SELECT delivery_id, line_no, len(fields) AS width, unnest(fields) AS field,
               generate_subscripts(fields, 1)::INT - 1 AS position
        FROM (SELECT *, {_FIELDS} AS fields FROM feature_lines)),
    headers AS (
        SELECT delivery_id, width, position, if(field = '', 'Unnamed: ' || position, field) AS column_name
        FROM cells WHERE line_no = 0),
    data AS (SELECT *, {_clean_field("field")} AS value FROM cells WHERE line_no > 0)
    SELECT delivery_id, position, column_name, column_name LIKE 'Unnamed%' AS is_index,
           CASE WHEN count(line_no) = 0 THEN 'object'
                WHEN count(*) FILTER (regexp_full_match(value, '{_INTEGER}')) = count(line_no) THEN 'int64'
                WHEN count(*) FILTER (regexp_full_match(value, '{_INTEGER}([.][0-9]+)?')) = count(value) THEN 'float64'
                ELSE 'object' END AS dtype,
           count(line_no) - count(value) AS n_null
    FROM headers LEFT JOIN data USING (delivery_id, width, position) GROUP BY delivery_id, position, column_name"""


def _logged_input(name: str) -> str:
    value = f"""(record ->> '$.input."{hyphenated(name)}"')"""
    if name in INCOME.numeric:
        value = (
            f"try_cast(regexp_extract({value}, '^(-?[0-9]+)([.]0+)?$', 1) AS BIGINT)"
        )
    return f"{value} AS {name}"


IMPORTED_RECORDS = f"""
    SELECT file_id, position, {", ".join(map(_logged_input, INCOME.features))},
           record ->> '$.output.prediction' AS prediction,
           try_cast(record ->> '$.output.probability' AS DOUBLE) AS probability,
           make_timestamp(epoch_us(try_cast(record ->> '$.output.timestamp_utc' AS TIMESTAMPTZ))) AS predicted_at
    FROM (SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1)::INT - 1 AS position
          FROM (SELECT file_id, json_extract(if(json_valid(json_text), json_text, NULL), '$[*]') AS records
                FROM log_files))"""
