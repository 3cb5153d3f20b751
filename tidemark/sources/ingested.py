"""Ingestion output tables, which downstream jobs can also read as training data."""

from pyspark.sql import DataFrame

from tidemark.operators.deliveries import DELIVERY_KEY, LINE_KEY
from tidemark.operators.labels import join_targets
from tidemark.operators.lookups import Lookup
from tidemark.sources.folders import Folder
from tidemark.sources.tables import Table

# The lower 40 bits of row_id are reserved for the line number.
_ROW_ID = f"delivery_id * {2**40} + line_no AS row_id"


class IngestedTables:
    """Clean features, targets, quarantined lines and reports, partitioned by delivery, plus validation results."""

    def __init__(self, folder: Folder):
        self.features = Table(folder / "features", DELIVERY_KEY)
        self.targets = Table(folder / "targets", DELIVERY_KEY)
        self.quarantine = Table(folder / "quarantined_lines", DELIVERY_KEY)
        self.reports = Table(folder / "delivery_reports", DELIVERY_KEY, "json")
        self.verdicts = Table(folder / "delivery_verdicts")

    def rows(self) -> DataFrame:
        """Return all ingested feature rows, left-joined to their labels by delivery and line number."""
        return join_targets(
            self.features.read().drop("load_date"),
            self.targets.read(),
            LINE_KEY,
            "left",
        )

    def without_failed(self, df: DataFrame) -> DataFrame:
        """Filter out deliveries that failed validation. Unvalidated deliveries are kept."""
        if not self.verdicts.exists:
            return df
        return Lookup(
            self.verdicts.read().where("NOT passed").select(DELIVERY_KEY), DELIVERY_KEY
        ).attach(df, "anti")

    def person_features(self) -> DataFrame:
        """Return the training features keyed by ``row_id``, with the ingestion date as ``load_date``."""
        features = self.without_failed(self.features.read())
        return features.selectExpr(
            _ROW_ID, "load_date", "* EXCEPT (delivery_id, line_no, load_date)"
        )

    def person_targets(self) -> DataFrame:
        """Return the training labels keyed by ``row_id``, excluding those whose feature line was quarantined."""
        labels = self.without_failed(self.targets.read()).join(
            self.quarantine.read(), LINE_KEY, "anti"
        )
        return labels.selectExpr(_ROW_ID, "* EXCEPT (delivery_id, line_no)")
