"""Deterministic k-means without empty clusters.

MLlib's implementation seeds randomly per partition and may leave a cluster empty. Here seeding is
deterministic and means are summed as decimals, so the same input always gives the same clusters.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.functions.columns import constant_array

Centre = list[float]

_CONVERGENCE_TOLERANCE = 1e-12


def kmeans(
    points: DataFrame, key: str, vector_col: str, k: int, weight_col: str
) -> DataFrame:
    """Run k-means to convergence, adding ``cluster_no`` and ``centre_distance`` to each point.

    ``points`` should be materialized. Clusters are numbered from 0 in order of their minimum key.
    There are fewer than ``k`` only if there are fewer distinct vectors. Seeding favours points with
    a high ``weight_col``, which must be positive, so that outliers do not each get their own
    cluster. The centres are unweighted means.
    """
    centres: list[Centre] = []
    while True:
        centres = _add_seeds(points, key, vector_col, weight_col, centres, k)
        if not centres:
            return points.withColumns(
                {"cluster_no": F.lit(0), "centre_distance": F.lit(0.0)}
            )
        nearest = _nearest_centre(vector_col, centres)
        assigned = points.withColumn("_nearest", nearest).select(
            *points.columns, "_nearest.*"
        )
        means = _cluster_means(assigned, key, vector_col, len(centres[0]))
        if (
            len(means) == len(centres)
            and max(map(math.dist, means, centres)) < _CONVERGENCE_TOLERANCE
        ):
            return assigned.select(*points.columns, "cluster_no", "centre_distance")
        centres = means


def _nearest_centre(vector_col: str, centres: list[Centre]) -> Column:
    def score_centre(centre: Column, index: Column) -> Column:
        squared_diffs = F.zip_with(vector_col, centre, lambda a, b: (a - b) * (a - b))
        distance = F.sqrt(
            F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        )
        return F.struct(distance.alias("centre_distance"), index.alias("cluster_no"))

    return F.array_min(
        F.transform(constant_array(centres, "array<double>"), score_centre)
    )


def _add_seeds(
    points: DataFrame,
    key: str,
    vector_col: str,
    weight_col: str,
    centres: list[Centre],
    k: int,
) -> list[Centre]:
    """Extend the centres to at most ``k`` using weighted farthest-point seeding."""
    centres = list(centres)
    while len(centres) < k:
        distance = (
            _nearest_centre(vector_col, centres)["centre_distance"]
            if centres
            else F.lit(1.0)
        )
        cost = distance**2 * F.col(weight_col)
        seed = (
            points.filter(distance > _CONVERGENCE_TOLERANCE)
            .orderBy(cost.desc(), key)
            .first()
        )
        if seed is None:
            break
        centres.append(seed[vector_col])
    return centres


def _cluster_means(
    assigned: DataFrame, key: str, vector_col: str, dim: int
) -> list[Centre]:
    """Return the mean of each non-empty cluster, ordered by the cluster's minimum key."""
    means = [
        F.avg(F.col(vector_col)[i].cast("decimal(32,17)")).cast("double")
        for i in range(dim)
    ]
    clusters = (
        assigned.groupBy("cluster_no")
        .agg(F.min(key), F.array(*means))
        .drop("cluster_no")
    )
    return [mean for _, mean in sorted(clusters.collect())]
