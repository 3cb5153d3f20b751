"""Readers that expose raw CSV and JSON files as the jobs' input tables."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.errors import MissingInputError
from tidemark.functions.sql import exprs, literal_rows
from tidemark.functions.text import ends_inside_quotes
from tidemark.operators.lookups import Lookup
from tidemark.operators.running import running_maxima, running_sums
from tidemark.session import materialize, stage
from tidemark.sources.catalog import (
    SCHEMAS,
    has_table,
    read_table,
    ensure_min_partitions,
)
from tidemark.sources.folders import Folder

CSV_FILES = {"feature_lines": "features.csv", "target_lines": "targets.csv"}


def read_numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read text files as (path, line_no, line_text), with zero-based line numbers per file.

    The blocks of a large file are read in parallel, so a line's number is its index within its block plus the line
    count of all preceding blocks.
    """
    lines = materialize(
        spark.read.text(paths).selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS serial",
            "value AS line_text",
        )
    )
    block_stats = stage(
        lines.groupBy("path", "block").agg(
            *exprs("min(serial) AS first_serial", "count(*) AS lines")
        )
    )
    offsets = running_sums(block_stats, ["path"], ["block"], ["lines"]).selectExpr(
        "path", "block", "lines_before - first_serial AS shift"
    )
    return (
        Lookup(offsets, ["path", "block"])
        .attach(lines)
        .selectExpr("path", "serial + shift AS line_no", "line_text")
    )


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Convert numbered lines to numbered CSV records, merging the lines of multiline quoted fields.

    Each line preserves the in-quotes state, toggles it, or resets it to a fixed value. The state at the start of a
    line therefore depends only on the last reset and the toggles since, both computed with running aggregates.
    A quote that is never closed in the file terminates at the end of its own line.
    """
    opens_quote = ends_inside_quotes("line_text")
    stays_open = ends_inside_quotes("""concat('"', line_text)""")
    if lines.where(opens_quote).isEmpty():
        return lines
    file_key, order_by = ["path"], ["line_no"]
    transitions = lines.selectExpr(
        "*",
        f"int({opens_quote}) AS opens",
        f"int({stays_open}) AS stays",
        "int(opens > stays) AS flips",
    )
    resets = running_sums(stage(transitions), file_key, order_by, ["flips"]).selectExpr(
        "*",
        "if(opens = stays, 2 * line_no + (opens + flips_before) % 2, NULL) AS settled",
    )
    states = materialize(
        running_maxima(stage(resets), file_key, order_by, ["settled"]).selectExpr(
            *lines.columns,
            "(nvl(settled_before, 0) + flips_before) % 2 = 1 AS continues",
            "if(continues, stays, opens) = 0 AS closes",
        )
    )
    last_closed = Lookup(
        states.groupBy(file_key).agg(
            *exprs("max(if(closes, line_no, -1)) AS last_closed")
        ),
        file_key,
    )
    start_flags = last_closed.attach(states).selectExpr(
        *lines.columns, "int(NOT continues OR line_no > last_closed) AS starts"
    )
    return (
        running_sums(stage(start_flags), file_key, order_by, ["starts"])
        .groupBy("path", *exprs("starts_before + starts - 1 AS record_no"))
        .agg(
            *exprs(
                r"array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, '\n')"
            )
        )
        .toDF(*lines.columns)
    )


def read_lines(
    spark: SparkSession, data_dir: str, name: str, required: bool = True
) -> DataFrame:
    """Read the feature_lines or target_lines table, falling back to CSV files.

    The CSV files are either directly in ``data_dir`` (delivery 0) or in one subdirectory per delivery ID.
    """
    if has_table(spark, data_dir, name):
        lines = read_table(spark, data_dir, name)
        return ensure_min_partitions(lines) if name == "feature_lines" else lines
    folder = Folder(spark, data_dir)
    file_name = CSV_FILES[name]
    id_from_path = "try_cast(element_at(split(path, '/'), -2) AS BIGINT)"
    for pattern, id_expr in ((file_name, "0L"), (f"[0-9]*/{file_name}", id_from_path)):
        if paths := folder.matches(pattern):
            lines = join_quoted_lines(read_numbered_lines(spark, paths))
            return lines.selectExpr(
                f"{id_expr} AS delivery_id", "line_no", "line_text"
            ).where("delivery_id >= 0")
    if required:
        raise MissingInputError(
            f"{data_dir} has neither {name}.parquet nor any {file_name}."
        )
    return literal_rows(spark, [], SCHEMAS[name])


def read_log_files(
    spark: SparkSession, data_dir: str, required: bool = True
) -> DataFrame:
    """Read the log_files table, falling back to the ``*.json`` files in ``data_dir``.

    A file's ID is a hash of its full path and first record, so a log keeps its ID when appended to and gets a new
    one when recreated under the same name.
    """
    if has_table(spark, data_dir, "log_files"):
        return ensure_min_partitions(read_table(spark, data_dir, "log_files"))
    if paths := Folder(spark, data_dir).matches("*.json"):
        first_record = r"regexp_replace(substring_index(value, '}', 2), '\\s', '')"
        files_df = spark.read.text(paths, wholetext=True)
        return files_df.selectExpr(
            f"xxhash64(_metadata.file_path, {first_record}) AS file_id",
            "value AS json_text",
        )
    if required:
        raise MissingInputError(
            f"{data_dir} has neither log_files.parquet nor any JSON file."
        )
    return literal_rows(spark, [], SCHEMAS["log_files"])
