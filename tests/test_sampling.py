"""Tests for exact stratified splits and folds."""

import math
from collections import Counter

import pytest

from tests.support import rows_by_key, collect_rows, read_result_table
from tidemark.errors import ConfigurationError
from tidemark.operators.sampling import stratified_folds, stratified_split
from tidemark.plans import experiments


def classes(spark, sizes: list[int]):
    """Build a DataFrame with sequential IDs, classes of the given sizes, and five rows with a null label."""
    when_clauses = " ".join(
        f"WHEN id < {sum(sizes[: i + 1])} THEN 'class {i}'" for i in range(len(sizes))
    )
    return spark.range(sum(sizes) + 5).selectExpr(
        "id", f"CASE {when_clauses} END AS label"
    )


def count_validation_labels(split_df) -> Counter:
    return Counter(
        row["label"] for row in collect_rows(split_df) if row["split"] == "validation"
    )


def test_imbalanced_split_matches_known_sizes(spark):
    split_df = stratified_split(classes(spark, [37155, 11687]), "label", ["id"])
    assert count_validation_labels(split_df) == {"class 0": 7431, "class 1": 2338}
    assert split_df.count() == 48842


@pytest.mark.parametrize(
    "sizes", [[0], [1], [15], [990, 10], [1] * 60 + [2, 3, 4, 7, 200]]
)
def test_validation_rows_are_allocated_by_largest_remainder(
    spark, sizes, large_data_plans
):
    n = sum(sizes)
    n_val = math.ceil(n / 5)
    val_counts = count_validation_labels(
        stratified_split(classes(spark, sizes), "label", ["id"])
    )
    assert val_counts.total() == n_val
    remainders = {0: [0], 1: [n]}
    for i, size in enumerate(filter(None, sizes)):
        remainders[val_counts[f"class {i}"] - n_val * size // n].append(
            n_val * size % n
        )
    assert max(remainders[0]) <= min(remainders[1])


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = classes(spark, [700, 300])
    baseline = rows_by_key(stratified_split(df, "label", ["id"]), "id")
    assert (
        rows_by_key(
            stratified_split(
                df.repartition(3).sortWithinPartitions("label"), "label", ["id"]
            ),
            "id",
        )
        == baseline
    )
    assert rows_by_key(stratified_split(df, "label", ["id"], seed=1), "id") != baseline


def test_folds_are_balanced_within_each_class(spark):
    sizes = [1003, 54, 3]
    folds = collect_rows(stratified_folds(classes(spark, sizes), "label", ["id"], 5))
    counts = Counter((row["label"], row["fold"]) for row in folds)
    for i, size in enumerate(sizes):
        fold_sizes = [counts[f"class {i}", fold] for fold in range(5)]
        assert sum(fold_sizes) == size and max(fold_sizes) - min(fold_sizes) <= 1


def test_stored_split_is_uncorrelated_with_row_order(spark, sample_dir, output):
    split = rows_by_key(
        experiments.stratified_split(spark, sample_dir, output), "row_id"
    )
    val_mask = [split[row_id]["split"] == "validation" for row_id in sorted(split)]
    bin_size = len(val_mask) // 10
    for start in range(0, 10 * bin_size, bin_size):
        assert abs(
            sum(val_mask[start : start + bin_size]) / bin_size - 0.2
        ) < 4 * math.sqrt(0.2 * 0.8 / bin_size)
    sizes = collect_rows(read_result_table(spark, output / "split_sizes"))
    assert (
        sum(row["n"] for row in sizes if row["split"] == "validation")
        == sum(val_mask)
        == math.ceil(len(val_mask) / 5)
    )
    assert {(row["test_size"], row["seed"]) for row in sizes} == {(0.2, 42)}


def test_invalid_test_size_raises_configuration_error(spark):
    with pytest.raises(ConfigurationError):
        stratified_split(classes(spark, [5]), "label", ["id"], test_size=20)
