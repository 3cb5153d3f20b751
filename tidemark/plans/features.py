"""Jobs that fit the preprocessor and transform rows into model input."""

import re

from pyspark.sql import DataFrame, SparkSession

from tidemark.errors import TrainingError
from tidemark.functions.text import INDEX_PREFIX
from tidemark.operators import logs, preprocess
from tidemark.operators.preprocess import MOST_FREQUENT, OWN_CATEGORY, Preprocessor
from tidemark.session import run_concurrently
from tidemark.sources.catalog import read_table
from tidemark.sources.folders import Folder, resolve_output_folder
from tidemark.sources.models import load_preprocessor, save_preprocessor
from tidemark.sources.tables import Table
from tidemark.spec import INCOME

# Matches a leftover index column by the default name that pandas or Spark gives a column without a header.
_INDEX_COLUMN = re.compile(rf"{INDEX_PREFIX}|_c\d+$")


def fit_and_save_preprocessor(
    features: DataFrame, folder: Folder, null_policy: str = MOST_FREQUENT
) -> Preprocessor:
    """Fit a preprocessor on all non-index columns, save it with column names and metadata, then reload and return it."""
    columns = [name for name in features.columns if not _INDEX_COLUMN.match(name)]
    fitted = preprocess.fit_preprocessor(features, columns, null_policy)
    save_preprocessor(fitted, folder)
    loaded = load_preprocessor(folder)
    n_rows, _ = run_concurrently(
        folder.spark,
        lambda: _count_and_validate_encoding(loaded, features, fitted.width),
        lambda: Table(folder / "encoded_columns").overwrite(loaded.slots()),
    )
    folder.write_json("original_feature_order.json", columns)
    write_feature_metadata(loaded, n_rows, folder)
    return loaded


def write_feature_metadata(
    preprocessor: Preprocessor, n_rows: int, folder: Folder
) -> None:
    """Write the metadata report for a preprocessor fitted on ``n_rows`` rows."""
    metadata = {
        "n_rows": n_rows,
        "n_original_features": len(preprocessor.numeric) + len(preprocessor.text),
        "n_numeric_features": len(preprocessor.numeric),
        "n_categorical_features": len(preprocessor.text),
        "n_final_features_after_encoding": preprocessor.width,
        "one_hot_generated_features": preprocessor.n_text_slots,
        "transformations": {
            "numeric": [
                "missing values: median",
                "standardised by mean and population deviation",
            ],
            "categorical": [
                f"missing values: {preprocessor.null_policy}",
                "one-hot coded",
                "unseen values: all zeros",
            ],
        },
    }
    folder.write_report("feature_engineering_metadata", metadata)


def _count_and_validate_encoding(
    preprocessor: Preprocessor, train_df: DataFrame, expected_width: int
) -> int:
    """Validate that the encoded training data has the expected width and no unseen values, and return its row count."""
    width_expr = "greatest(size(numeric_values), array_max(hot_positions) + 1)"
    n_rows, actual_width, n_unseen = (
        preprocessor.assemble(train_df)
        .selectExpr("count(*)", f"nvl(max({width_expr}), 0)", "sum(n_unseen)")
        .first()
    )
    if actual_width != expected_width or n_unseen:
        raise TrainingError(
            f"The saved preprocessor fills {actual_width} of {expected_width} slots and misses {n_unseen} values."
        )
    return n_rows


def fit_preprocessor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    null_policy: str = MOST_FREQUENT,
) -> DataFrame:
    """Fit imputation, scaling and one-hot encoding, save them for downstream jobs, and list the encoded columns."""
    features = read_table(spark, data_dir, "person_features").drop(
        "row_id", "load_date"
    )
    return fit_and_save_preprocessor(
        features, resolve_output_folder(spark, output_dir), null_policy
    ).slots()


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls with the exact median for numeric features and the mode for categorical features."""
    features = read_table(spark, data_dir, "person_features").drop("load_date")
    return preprocess.fit_preprocessor(features, INCOME.features).impute(features)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each numeric feature to mean 0 and population standard deviation 1, after median imputation."""
    features = read_table(spark, data_dir, "person_features").select(
        "row_id", *INCOME.numeric
    )
    return preprocess.fit_preprocessor(features, INCOME.numeric).scale(features)


def onehot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode categorical features, treating null as its own category, and store the encoded column names."""
    features = read_table(spark, data_dir, "person_features").select(
        "row_id", *INCOME.text
    )
    preprocessor = preprocess.fit_preprocessor(features, INCOME.text, OWN_CATEGORY)
    Table(resolve_output_folder(spark, output_dir) / "onehot_columns").overwrite(
        preprocessor.slots()
    )
    return preprocessor.assemble(features).select("row_id", "hot_positions", "width")


def assemble_feature_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each row as a sparse feature vector, scaled numeric features first, along with the encoded column names."""
    folder = resolve_output_folder(spark, output_dir)
    features = read_table(spark, data_dir, "person_features")
    preprocessor = preprocess.fit_preprocessor(features, INCOME.features)
    vectors = preprocessor.assemble(features).select(
        "row_id", "numeric_values", "hot_positions", "width"
    )
    vector_table, _ = run_concurrently(
        spark,
        lambda: Table(folder / "feature_vectors").overwrite(vectors),
        lambda: Table(folder / "vector_columns").overwrite(preprocessor.slots()),
    )
    return vector_table.read()


def transform_logged_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a preprocessor on the training data only, save and reload it, then use it to encode production inputs."""
    folder = resolve_output_folder(spark, output_dir)
    train_df = read_table(spark, data_dir, "person_features")
    save_preprocessor(preprocess.fit_preprocessor(train_df, INCOME.features), folder)
    requests = logs.deduplicate_requests(
        read_table(spark, data_dir, "prediction_log"), *INCOME.features
    )
    return (
        load_preprocessor(folder)
        .encode(requests)
        .select("request_id", *INCOME.numeric, "hot_positions", "n_unseen")
    )


def group_rare_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each categorical feature's rare values into one category, and store the common ones for use on new data."""
    features = read_table(spark, data_dir, "person_features").select(
        "row_id", *INCOME.text
    )
    common_categories = Table(
        resolve_output_folder(spark, output_dir) / "kept_categories"
    )
    common_categories.overwrite(
        preprocess.find_common_categories(features, INCOME.text)
    )
    return preprocess.fold_rare_categories(
        features, INCOME.text, common_categories.read()
    )
