"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node takes its lowest-hash neighbour as its representative, and edges are
rewritten to connect the representatives. The graph shrinks by a constant factor per iteration for
any topology, so long chains take O(log n) iterations and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.skew import to_single_partition, join_dimension
from shelfwatch.sources.files import materialize, scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), return a `component` label for each `node` linked to another node."""
    with scratch(edges.sparkSession) as checkpoint:
        contractions = []
        remaining = to_single_partition(checkpoint(_canonicalize_edges(edges)))
        while not contractions or not remaining.isEmpty():
            representative_sql = (
                f"min_by(other, xxhash64(other, {len(contractions)})) AS component"
            )
            neighbours = remaining.selectExpr(
                "stack(4, a, b, b, a, a, a, b, b) AS (node, other)"
            )
            representatives = checkpoint(
                neighbours.groupBy("node").agg(F.expr(representative_sql))
            )
            contractions.append(representatives)
            a_relabelled = _relabel(remaining, "a", representatives, remaining)
            remaining = to_single_partition(
                checkpoint(
                    _canonicalize_edges(
                        _relabel(a_relabelled, "b", representatives, remaining)
                    )
                )
            )
        labels = contractions.pop()
        for representatives in reversed(contractions):
            labels = _relabel(representatives, "component", labels, representatives)
        return materialize(labels)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, sample_from: DataFrame
) -> DataFrame:
    mapping = labels.selectExpr(f"node AS {column}", "component AS label")
    joined = join_dimension(
        df, mapping, [column], "left", spread_by=df.columns, sample_from=sample_from
    )
    return joined.withColumn(column, F.coalesce("label", column)).select(*df.columns)
