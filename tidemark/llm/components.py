"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from pyspark.sql import DataFrame

from tidemark.functions.sql import exprs
from tidemark.llm.scratch import Scratch
from tidemark.llm.skew import SaltedLookup, count_by

# Stars and cliques contract in two rounds under a fixed node ordering; long chains need the ordering reseeded.
_ROUNDS_PER_ORDER = 4


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` in a materialized edge list (``a``, ``b``) to a ``component``, identified by one of its nodes.

    Each round merges every node into the minimum of itself and its neighbours under a random ordering. The graph
    shrinks by a constant factor on average, so even a long chain takes a logarithmic number of rounds.
    """
    round_labels = []
    while not edges.isEmpty():
        adjacency = edges.selectExpr(
            "stack(4, a, a, a, b, b, b, b, a) AS (node, other)"
        )
        component_expr = f"min_by(other, xxhash64({len(round_labels) // _ROUNDS_PER_ORDER}, other)) AS component"
        assignments = scratch.store(
            adjacency.groupBy("node").agg(*exprs(component_expr, "count(*) AS n_rows"))
        )
        round_labels.append(assignments.drop("n_rows"))
        lookup = SaltedLookup(round_labels[-1], "node", assignments)
        for _ in ("a", "b"):
            edges = lookup.attach(edges.selectExpr("a AS node", "b"), ["b"]).selectExpr(
                "b AS a", "component AS b"
            )
        edges = scratch.store(
            edges.where("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )

    labels = (
        round_labels.pop()
        if round_labels
        else edges.selectExpr("a AS node", "b AS component")
    )
    while round_labels:
        labels = scratch.store(relabel(round_labels.pop(), labels, "node"))
    return labels


def relabel(df: DataFrame, labels: DataFrame, key_column: str) -> DataFrame:
    """Remap ``component`` through ``labels``, leaving values with no matching node unchanged.

    ``df`` must be materialized, with ``key_column`` identifying its rows.
    """
    mapping = labels.selectExpr("node AS component", "component AS target")
    joined = SaltedLookup(mapping, "component", count_by(df, "component")).attach(
        df, [key_column], "left"
    )
    return joined.withColumn("component", *exprs("nvl(target, component)")).select(
        *df.columns
    )
