"""Blocklist for the ``abusive`` quality rule: built-in English insults plus words learned from labelled documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from tidemark.errors import ConfigurationError
from tidemark.functions.sql import exprs, literal
from tidemark.llm.columns import VALID_TEXT
from tidemark.llm.scratch import Scratch
from tidemark.llm.skew import SaltedLookup, count_by
from tidemark.llm.text_arrays import TERM_PATTERN
from tidemark.operators.lookups import fits_broadcast
from tidemark.sources.catalog import has_table, read_table

# Common English insults.
ABUSIVE_WORDS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumbass",
    "idiot",
    "idiots",
    "imbecile",
    "jerk",
    "loser",
    "losers",
    "moron",
    "morons",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "worthless",
)

_MAX_WORD_LENGTH = 64


def _join_labels(docs: DataFrame, labels: DataFrame, scratch: Scratch) -> DataFrame:
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = scratch.store(
        valid_labels.groupBy("doc_id").agg(*exprs("any(boolean(toxic)) AS toxic"))
    )
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    if fits_broadcast(doc_labels):
        return docs.join(broadcast(doc_labels), "doc_id").drop("doc_id")
    return (
        SaltedLookup(doc_labels, "doc_id", count_by(docs, "doc_id"))
        .attach(docs, ["text"])
        .drop("doc_id")
    )


def learn_abusive_words(
    docs: DataFrame,
    labels: DataFrame,
    min_texts: int = 5,
    min_share: float = 0.95,
    max_words: int = 50_000,
) -> list[str]:
    """Return words, in any language, that occur in at least ``min_texts`` distinct toxic texts and rarely elsewhere.

    ``labels`` has columns ``doc_id`` and ``toxic``. Every labelled document is scanned in full. At least ``min_share``
    of the texts containing a word must be toxic. The result is the ``max_words`` most frequent qualifying words of up
    to 64 characters, lowercased, with ties broken alphabetically. Toxic texts are deduplicated, and an id with
    conflicting labels is toxic. Null ids, null labels and other columns are ignored. Empty input returns an empty list.
    """
    if min_texts < 1 or not 0 < min_share <= 1:
        raise ConfigurationError(
            "A word needs at least one toxic text, and a share above 0 and up to 1."
        )
    terms = f"array_distinct(regexp_extract_all(lower({VALID_TEXT}), {literal(TERM_PATTERN)}, 0))"
    with Scratch(docs.sparkSession) as scratch:
        labelled_texts = _join_labels(docs, labels, scratch)
        toxic_words = (
            labelled_texts.where("toxic")
            .distinct()
            .union(labelled_texts.where("NOT toxic"))
            .selectExpr("toxic", f"explode({terms}) AS word")
            .groupBy("word")
            .agg(*exprs("count_if(toxic) AS n_toxic", "count(*) AS n_texts"))
            .where(
                f"n_toxic >= greatest({min_texts}, {min_share} * n_texts) AND length(word) <= {_MAX_WORD_LENGTH}"
            )
        )
        return [
            row.word
            for row in toxic_words.orderBy(desc("n_toxic"), "word").take(max_words)
        ]


def get_abusive_words(docs: DataFrame, data_dir: str) -> list[str]:
    """Return ``ABUSIVE_WORDS`` plus words learned from the ``labels`` table in ``data_dir``, if it exists."""
    if not has_table(docs.sparkSession, data_dir, "labels"):
        return list(ABUSIVE_WORDS)
    return [
        *ABUSIVE_WORDS,
        *learn_abusive_words(docs, read_table(docs.sparkSession, data_dir, "labels")),
    ]
