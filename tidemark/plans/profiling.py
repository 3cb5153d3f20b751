"""Data profiling jobs for nulls, numeric ranges, outliers, category frequencies and class balance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.sql import exprs, literals
from tidemark.functions.stats import rounded_ratio
from tidemark.operators import labels, profile, rules
from tidemark.operators.lookups import Lookup
from tidemark.plans.labelling import read_features_and_targets
from tidemark.session import materialize
from tidemark.sources.catalog import has_table, read_table
from tidemark.sources.folders import resolve_output_folder
from tidemark.sources.tables import Table
from tidemark.spec import INCOME


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features with nulls in each load, flagging null rates above the warning and error thresholds."""
    counts = profile.null_counts(
        read_table(spark, data_dir, "person_features"), INCOME.features, ["load_date"]
    )
    return counts.where("n_null > 0").selectExpr(
        "*",
        f"null_pct > {rules.NULL_WARNING_PCT} AS warning",
        f"null_pct > {rules.NULL_ERROR_PCT} AS error",
    )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's exact range, mean, quartiles, outlier fences and outlier counts."""
    return profile.profile_numeric_columns(
        read_table(spark, data_dir, "person_features"), INCOME.numeric
    ).drop("n_null")


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values outside each feature's outlier fences for investigation."""
    return profile.outliers(
        read_table(spark, data_dir, "person_features"), INCOME.numeric, ["row_id"]
    )


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, share and rank of each category per text feature, and flag rare categories."""
    return profile.rank_categories(
        read_table(spark, data_dir, "person_features"), INCOME.text
    )


def target_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the target's class shares, imbalance ratio and entropy for each load."""
    joined_df = labels.join_targets(
        *read_features_and_targets(spark, data_dir), "row_id"
    )
    class_counts = materialize(
        rules.count_classes(joined_df, INCOME.target, ["load_date"])
    )
    balance_lookup = Lookup(
        rules.compute_class_balance(class_counts, INCOME, ["load_date"]), ["load_date"]
    )
    return balance_lookup.attach(class_counts).selectExpr(
        "load_date",
        "income",
        "n",
        f"{rounded_ratio('n', 'n_labelled', 4)} AS share",
        "imbalance_ratio",
        "entropy",
        f"min_share < {rules.MIN_CLASS_SHARE} AS strong_imbalance",
    )


def segment_profile(
    spark: SparkSession, data_dir: str, segment: str = "native_country"
) -> DataFrame:
    """Compute exact numeric statistics per segment, regardless of skew. Null is treated as its own segment."""
    profiles = profile.profile_numeric_columns(
        read_table(spark, data_dir, "person_features"), INCOME.numeric, [segment]
    )
    return profiles.selectExpr(
        segment,
        "feature",
        "n",
        "n_null",
        "mean",
        "q1",
        "median",
        "q3",
        "n_below + n_above AS outliers",
    )


def incremental_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reload: Sequence[str] = (),
) -> DataFrame:
    """Compute cumulative numeric statistics as of each load from stored per-load summaries.

    Each summary stores a fingerprint of its load's source files. Features are read only for loads that are new,
    whose files have changed, or whose dates are in ``reload``.
    """
    summary_table = Table(
        resolve_output_folder(spark, output_dir) / "load_summaries"
    ).recover()
    load_key = ["load_date"]
    features_df = read_table(spark, data_dir, "person_features")
    # Ingested rows have no source file metadata, so fingerprint their numeric values instead.
    file_metadata_cols = (
        "_metadata.file_path, _metadata.file_size, _metadata.file_modification_time"
    )
    hash_cols = (
        file_metadata_cols
        if has_table(spark, data_dir, "person_features")
        else ", ".join(INCOME.numeric)
    )
    fingerprint_expr = "sum(CAST(trait AS DECIMAL(20))) AS fingerprint"
    fingerprints = materialize(
        features_df.selectExpr(*load_key, f"hash({hash_cols}) AS trait")
        .groupBy(load_key)
        .agg(*exprs(fingerprint_expr))
    )
    stored_fingerprints = summary_table.read_as(fingerprints.schema.toDDL()).where(
        f"string(load_date) NOT IN ({literals(['', *reload])})"
    )
    if pending_dates := [
        load_date
        for load_date, _ in fingerprints.subtract(stored_fingerprints).collect()
    ]:
        features_df = features_df.where(f"load_date IN ({literals(pending_dates)})")
    if pending_dates or not summary_table.exists:
        summary_table.upsert(
            profile.moments(features_df, INCOME.numeric, load_key).join(
                fingerprints, load_key
            ),
            load_key,
        )
    return profile.accumulate_moments(summary_table.read(), "load_date")


def profile_any_table(
    spark: SparkSession, data_dir: str, table: str = "lineitem"
) -> DataFrame:
    """Profile every column of an arbitrary table, choosing statistics based only on the column's data type."""
    column_profiles = profile.profile_columns(read_table(spark, data_dir, table))
    return column_profiles.drop("n").withColumnsRenamed(
        {"feature": "column_name", "n_null": "n_missing"}
    )
