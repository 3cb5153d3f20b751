"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output, and the input directory. Every stage except the last
preserves the input schema. Null ids and nulls in other columns are passed through, texts are never truncated, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, length, when

from tidemark.llm import bpe, quality
from tidemark.llm.abusive_words import get_abusive_words
from tidemark.llm.decontamination import drop_contaminated
from tidemark.llm.jaccard_join import drop_near_duplicates
from tidemark.llm.line_dedup import remove_repeated_lines
from tidemark.llm.scratch import Scratch, materialize
from tidemark.sources.catalog import read_table


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Copy each row into an ``original`` struct so that operator output cannot overwrite the input columns."""
    return docs.selectExpr("doc_id", "text", "struct(*) AS original")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including all null, empty and very short texts.

    If ``sf_dir`` has a ``labels`` table, words learned from its toxic documents are added to the abusive word list.
    """
    rule_results_df = quality.evaluate_rules(
        _with_original_row(docs), get_abusive_words(docs, sf_dir)
    )
    return quality.apply_policy(rule_results_df).where("kept").select("original.*")


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines and drop documents that become blank as a result.

    ``n_chars``, if present, is recomputed from the new text. Rows with no removed lines are returned unchanged.
    """
    deduped_df = remove_repeated_lines(_with_original_row(docs)).where(
        r"n_removed_lines = 0 OR text RLIKE '\\S'"
    )
    row = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        new_length = when(expr("n_removed_lines > 0"), length("text")).cast(
            docs.schema["n_chars"].dataType
        )
        row = row.withField("n_chars", coalesce(new_length, "original.n_chars"))
    return deduped_df.select(row.alias("row")).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, and drop duplicate rows."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item or a long excerpt of one. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and a ``round_trip`` decode check. Null texts have no tokens."""
    return bpe.encode_and_decode(
        docs.select("doc_id", "text"), bpe.Vocabulary.load()
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "decoded = binary(nvl(text, '')) AS round_trip",
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    with Scratch(spark) as scratch:
        for stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
