"""Customer segmentation by shipping behaviour, using k-means to identify distinctive customer groups.

Segments are deterministic and independent of partitioning. Spark's k-means samples its initial centroids per partition,
so this module samples them by customer hash instead. Features are summed as integers, which is exact in any order.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.frames import aggregate, with_sql_columns
from quayside.runtime import snapshot

# Clustering features. Volume and weight are log-scaled so that the largest customers do not dominate.
_FEATURES = {
    "volume": "ln(order_count)",
    "weight": "ln(least(average_weight, 1e300))",
    "express share": "express_share",
    "economy share": "economy_share",
    "pickup share": "pickup_share",
    "savings": "least(greatest(coalesce(savings_percentage, 0), -1), 1)",
    "unassigned share": "unassigned_share",
}
# A segment is named after the features whose centroid value is at least this many standard deviations from the mean.
_NOTABLE_FEATURE_THRESHOLD = 0.75
_SEED = 7
# Features are scaled to thousandths of a standard deviation. The fit converges once no centroid moves more than ten.
_FEATURE_SCALE = 1_000
_CONVERGENCE_TOLERANCE = 10
_MAX_ITERATIONS = 30


def customer_profiles(orders: DataFrame, assignments: DataFrame) -> DataFrame:
    """Aggregate order volume, mean weight, service mix, savings and share of unassigned orders per customer."""
    outcomes = assignments.select(
        "order_id", "optimized_plant_code", "historical_total_cost", "estimated_savings"
    )
    return aggregate(
        orders.join(outcomes, "order_id", "left"),
        ["customer"],
        order_count="count(*)",
        average_weight="avg(weight)",
        express_share="avg(int(service_level = 'EXPRESS'))",
        economy_share="avg(int(service_level = 'ECONOMY'))",
        pickup_share="avg(int(service_level = 'PICKUP'))",
        estimated_savings="sum(estimated_savings)",
        savings_percentage="try_divide(sum(estimated_savings), sum(historical_total_cost))",
        unassigned_share="avg(int(optimized_plant_code IS NULL))",
    )


def segment_customers(profiles: DataFrame, num_segments: int = 6) -> DataFrame:
    """Cluster the profiles, adding a `segment_id` (1 is the largest segment) and a descriptive `segment_name`."""
    features_sql = ", ".join(
        f"round(nanvl({feature}, 0), 6)" for feature in _FEATURES.values()
    )
    customers = snapshot(profiles.selectExpr("*", f"array({features_sql}) AS traits"))
    if customers.isEmpty():
        return profiles.selectExpr(
            "customer",
            "int(NULL) AS segment_id",
            "string(NULL) AS segment_name",
            *profiles.columns[1:],
        )

    points = snapshot(_standardize_features(customers))
    centroids = _init_centroids(points, num_segments)
    for iterations_left in reversed(range(_MAX_ITERATIONS)):
        sizes, new_centroids = _update_centroids(points, centroids)
        if (
            not iterations_left
            or max(map(math.dist, centroids, new_centroids)) <= _CONVERGENCE_TOLERANCE
        ):
            break
        centroids = new_centroids

    by_size = sorted(range(len(centroids)), key=lambda cluster: -sizes[cluster])
    return points.withColumn("cluster", _nearest_centroid(centroids).cluster).select(
        "customer",
        F.get(
            F.lit([by_size.index(cluster) + 1 for cluster in range(len(centroids))]),
            "cluster",
        ).alias("segment_id"),
        F.get(
            F.lit([_describe(centroid) for centroid in new_centroids]), "cluster"
        ).alias("segment_name"),
        *profiles.columns[1:],
    )


def _standardize_features(customers: DataFrame) -> DataFrame:
    """Add a `point` column holding each feature's z-score as a scaled integer."""
    indices = range(len(_FEATURES))
    fixed_point = [f"CAST(traits[{i}] * 1e6 AS decimal(12))" for i in indices]
    count, *sums = customers.selectExpr(
        "count(*)", *(f"struct(sum({x}), sum({x} * {x}))" for x in fixed_point)
    ).first()
    moments = [
        (
            int(total) / count,
            math.sqrt(count * int(sum_sq) - int(total) ** 2) / count or 1,
        )
        for total, sum_sq in sums
    ]
    z_scores = (
        f"bigint(rint({_FEATURE_SCALE} * ({x} - {mean}D) / {stddev}D))"
        for x, (mean, stddev) in zip(fixed_point, moments)
    )
    return with_sql_columns(customers, point=f"array({', '.join(z_scores)})")


def _init_centroids(points: DataFrame, k: int) -> list[list[float]]:
    """Choose initial centroids with k-means++, weighting customers by squared distance to the nearest centroid."""
    centroids = []
    for i in range(k):
        uniform = (
            F.pmod(F.xxhash64("customer", F.lit(_SEED + i)), F.lit(2**40)) + 0.5
        ) / 2**40
        weighted = points.withColumn(
            "weight", _nearest_centroid(centroids).distance if centroids else F.lit(1)
        ).filter("weight > 0")
        sampled_point = weighted.agg(
            F.min(F.struct(-F.log(uniform) / F.col("weight"), "point")).point
        ).first()[0]
        if sampled_point is None:
            break
        centroids.append(sampled_point)
    return centroids


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and its `cluster` index."""
    # Pass the centroids as a single constant so that Spark does not recompile generated code when they change.
    centroids_sql = ", ".join(
        f"array({', '.join(f'{value}D' for value in centroid)})"
        for centroid in centroids
    )
    distance = "aggregate(zip_with(point, centre, (a, b) -> (a - b) * (a - b)), 0D, (total, part) -> total + part)"
    return F.expr(
        f"array_min(transform(array({centroids_sql}), (centre, i) -> struct({distance} AS distance, i AS cluster)))"
    )


def _update_centroids(
    points: DataFrame, centroids: Sequence[Sequence[float]]
) -> tuple[list[int], list[list[float]]]:
    """Return the size and new centroid of each cluster. An empty cluster keeps its previous centroid."""
    sums = ", ".join(f"sum(point[{i}])" for i in range(len(_FEATURES)))
    assigned = points.withColumn("cluster", _nearest_centroid(centroids).cluster)
    sizes = [0] * len(centroids)
    new_centroids = list(centroids)
    for cluster, size, totals in aggregate(
        assigned, ["cluster"], size="count(*)", totals=f"array({sums})"
    ).collect():
        sizes[cluster], new_centroids[cluster] = size, [
            total / size for total in totals
        ]
    return sizes, new_centroids


def _describe(centroid: Sequence[float]) -> str:
    features = sorted(zip(centroid, _FEATURES), key=lambda feature: -abs(feature[0]))
    notable = [
        f"{'high' if score > 0 else 'low'} {name}"
        for score, name in features
        if abs(score) >= _NOTABLE_FEATURE_THRESHOLD * _FEATURE_SCALE
    ]
    return ", ".join(notable) or "typical"
