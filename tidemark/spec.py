"""Specification of a labelled dataset: its features, target and valid ranges for scoring requests."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import LongType, NumericType, StringType, StructField, StructType


def numeric_columns(schema: StructType) -> list[str]:
    """Return the names of the integer, decimal and floating-point columns, in schema order."""
    return [
        column.name for column in schema if isinstance(column.dataType, NumericType)
    ]


def text_columns(schema: StructType) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [column.name for column in schema if isinstance(column.dataType, StringType)]


def hyphenated(feature: str) -> str:
    """Return the hyphenated feature name used in training files and JSON logs."""
    return feature.replace("_", "-")


@dataclass(frozen=True)
class DatasetSpec:
    """A binary classification dataset with integer and string features.

    ``ranges`` holds the inclusive bounds that a scoring request must satisfy.
    """

    schema: StructType
    target: str
    negative: str
    positive: str
    ranges: Mapping[str, tuple[int, int]] = field(default_factory=dict)

    @property
    def features(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def numeric(self) -> list[str]:
        return numeric_columns(self.schema)

    @property
    def text(self) -> list[str]:
        return text_columns(self.schema)

    @property
    def classes(self) -> list[str]:
        return [self.negative, self.positive]


# The income dataset: its features in table order, its two classes and the ranges allowed in a request.
INCOME = DatasetSpec(
    schema=StructType(
        [
            StructField("age", LongType()),
            StructField("workclass", StringType()),
            StructField("fnlwgt", LongType()),
            StructField("education", StringType()),
            StructField("education_num", LongType()),
            StructField("marital_status", StringType()),
            StructField("occupation", StringType()),
            StructField("relationship", StringType()),
            StructField("race", StringType()),
            StructField("sex", StringType()),
            StructField("capital_gain", LongType()),
            StructField("capital_loss", LongType()),
            StructField("hours_per_week", LongType()),
            StructField("native_country", StringType()),
        ]
    ),
    target="income",
    negative="<=50K",
    positive=">50K",
    ranges={"age": (17, 90), "education_num": (1, 16)},
)
