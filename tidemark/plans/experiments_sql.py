"""DuckDB reference queries for the experiment jobs that have an exact expected result."""

CLASS_WEIGHTS = """
    SELECT row_id, income, count(*) OVER (PARTITION BY income) AS class_rows,
           count(*) OVER () / ((SELECT count(DISTINCT income) FROM person_targets) * class_rows) AS weight
    FROM person_targets WHERE income IS NOT NULL"""
