"""K-means clustering of SKUs by pricing and stock behaviour."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.snapshots import discount
from shelfwatch.operators.frames import exprs
from shelfwatch.operators.timeline import previous
from shelfwatch.sources.files import materialize
from shelfwatch.store.views import timeline_by_fetch_time

FEATURES = ["sale_share", "mean_discount", "change_share", "out_share"]


class PricingStyles(NamedTuple):
    """Clustering result: per-SKU features and `cluster_no`, and per-cluster centroid and size."""

    skus: DataFrame
    centres: DataFrame


def compute_style_features(status: DataFrame, min_snapshots: int = 10) -> DataFrame:
    """Compute `FEATURES`, all in [0, 1], for each SKU with at least `min_snapshots` snapshots."""
    return (
        timeline_by_fetch_time(status)
        .scan(
            status.withColumn("discount", discount()),
            price_before=previous("current_price"),
        )
        .groupBy("specs_id")
        .agg(
            *exprs(
                "count(*) AS snapshots",
                "count(discount) / count(*) AS sale_share",
                # Sum as decimals so identical histories give identical means in any row order.
                "double(sum(cast(nvl(discount, 0) AS decimal(18, 17)))) / count(*) mean_discount",
                "avg(int(current_price != price_before)) AS change_share",
                "avg(int(NOT in_stock)) AS out_share",
            )
        )
        .filter(f"snapshots >= {min_snapshots:d}")
        .drop("snapshots")
    )


def cluster_pricing_styles(status: DataFrame, num_clusters: int = 5) -> PricingStyles:
    """Cluster the SKUs. No cluster is empty given at least `num_clusters` distinct feature vectors."""
    skus = materialize(compute_style_features(status))
    centroids = []
    if not skus.isEmpty():
        features_df = skus.select(array_to_vector(F.array(*FEATURES)).alias("features"))
        model = KMeans(k=num_clusters, seed=1, tol=1e-3).fit(features_df)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    assignments = _assign_clusters(
        skus, _fill_empty_clusters(skus, centroids, num_clusters)
    ).drop("distance")
    summary = assignments.groupBy("cluster_no").agg(
        *exprs(*(f"avg({name}) AS {name}" for name in FEATURES), "count(*) AS skus")
    )
    return PricingStyles(assignments, summary)


def _assign_clusters(skus: DataFrame, centroids: list[list[float]]) -> DataFrame:
    squared_distances = (
        " + ".join(
            f"pow({name} - {value!r}D, 2)" for name, value in zip(FEATURES, centroid)
        )
        for centroid in centroids
    )
    distances = f"cast(array({', '.join(squared_distances)}) AS array<double>)"
    return skus.selectExpr(
        "*",
        f"int(array_position({distances}, array_min({distances})) - 1) AS cluster_no",
        f"array_min({distances}) AS distance",
    )


def _fill_empty_clusters(
    skus: DataFrame, centroids: list[list[float]], num_clusters: int
) -> list[list[float]]:
    """Reseed each cluster that k-means left empty with the SKU farthest from its centroid."""
    farthest_point = F.expr(f"max(struct(distance, {', '.join(FEATURES)}))")
    while centroids:
        farthest_by_cluster = dict(
            _assign_clusters(skus, centroids)
            .groupBy("cluster_no")
            .agg(farthest_point)
            .collect()
        )
        centroids = [
            centroids[cluster_no] for cluster_no in sorted(farthest_by_cluster)
        ]
        distance, *point = max(farthest_by_cluster.values())
        if len(centroids) == num_clusters or distance == 0:
            break
        centroids.append(point)
    return centroids
