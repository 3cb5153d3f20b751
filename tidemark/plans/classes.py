"""Target class distributions for reports.

An incorrect target column can have as many labels as rows, so Spark writes them to a JSON table next to the report.
The report inlines the full list if it fits the size limit, and otherwise only references the table; the list is
never truncated.
"""

from typing import Any

from pyspark.sql import Column, DataFrame

from tidemark.functions.sql import exprs
from tidemark.functions.stats import rounded_ratio
from tidemark.operators.deliveries import DELIVERY_KEY
from tidemark.operators.lookups import Lookup
from tidemark.session import materialize
from tidemark.sources.folders import Folder
from tidemark.sources.tables import Table
from tidemark.spec import INCOME

INLINE_BYTES = 2**20


def _class_total_aggregates() -> list[Column]:
    return exprs(
        "nvl(sum(n), 0) AS n_labelled",
        "count(*) AS n_classes",
        f"nvl(sum(octet_length({INCOME.target}) + 16), 0) <= {INLINE_BYTES} AS fits",
    )


def write_class_distribution(class_counts: DataFrame, folder: Folder) -> dict[str, Any]:
    """Write the overall class distribution (label, n, share) to ``folder`` and return a summary for the report."""
    class_counts = materialize(
        class_counts.groupBy(INCOME.target).agg(*exprs("sum(n) AS n"))
    )
    n_labelled, n_classes, fits_inline = class_counts.agg(
        *_class_total_aggregates()
    ).first()
    distribution_df = class_counts.selectExpr(
        f"{INCOME.target} AS label",
        "n",
        f"{rounded_ratio('n', f'{n_labelled}L', 4)} AS share",
    )
    Table(folder, file_format="json").overwrite(distribution_df)
    distribution = (
        dict(sorted(distribution_df.drop("n").collect())) if fits_inline else None
    )
    return {
        "n_classes": n_classes,
        "classes": list(distribution) if fits_inline else None,
        "distribution": distribution,
        "classes_table": folder.name,
    }


def as_ingestion_entries(class_summary: dict[str, Any]) -> dict[str, Any]:
    """Map the result of ``write_class_distribution`` to the keys used in ingestion reports."""
    return {
        "target_classes": class_summary["classes"],
        "n_target_classes": class_summary["n_classes"],
        "classes_table": class_summary["classes_table"],
    }


def write_class_counts_by_delivery(
    class_counts: DataFrame, folder: Folder, deliveries_df: DataFrame
) -> DataFrame:
    """Upsert the deliveries' materialized class counts, and return ``n_classes`` and ``classes`` per delivery."""
    delivery_totals = Lookup(
        class_counts.groupBy(DELIVERY_KEY).agg(*_class_total_aggregates()), DELIVERY_KEY
    )
    distribution_df = delivery_totals.attach(class_counts).selectExpr(
        "delivery_id",
        f"{INCOME.target} AS label",
        "n",
        f"{rounded_ratio('n', 'n_labelled', 4)} AS share",
        "fits",
    )
    Table(folder, DELIVERY_KEY, "json").upsert(
        distribution_df.drop("fits"), DELIVERY_KEY, deliveries_df
    )
    class_list_expr = "if(bool_and(fits), sort_array(collect_list(if(fits, label, NULL))), NULL) AS classes"
    return distribution_df.groupBy(DELIVERY_KEY).agg(
        *exprs("count(*) AS n_classes", class_list_expr)
    )
