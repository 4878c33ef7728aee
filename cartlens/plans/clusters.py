"""Customers grouped by what they buy.

A customer is a point whose coordinates are the shares of their lines in each department. The
points are grouped by k-means. One run can end in a poor grouping, so several are made from
different starting centres, each drawn far apart (k-means||), and the cheapest is kept.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.stored import stored


def department_shares(lines: DataFrame) -> tuple[DataFrame, list[str]]:
    """``user_id, lines, shares`` of every customer, and the department of each entry of ``shares``.

    Lines are counted by customer and department in one aggregation; departments are a small table.
    """
    names = [row[0] for row in lines.select("department").distinct().sort("department").collect()]
    counts = [F.count_if(F.col("department") == name) for name in names]
    shares = F.array(*[count / F.count(F.lit(1)) for count in counts]).cast("array<double>")
    return lines.groupBy("user_id").agg(F.count(F.lit(1)).alias("lines"), shares.alias("shares")), names


def customer_clusters(lines: DataFrame, k: int = 6, restarts: int = 6, iterations: int = 100) -> tuple[DataFrame, DataFrame]:
    """The cluster of every customer, and a description of the clusters.

    The first table has ``user_id, cluster`` (0 to ``k - 1``), the second ``cluster, customers,
    department, mean_share``. There are fewer than ``k`` clusters if there are fewer different customers.
    """
    spark = lines.sparkSession
    points, names = department_shares(lines)
    points = stored(points, "department-shares")
    if points.isEmpty():
        return (
            spark.createDataFrame([], "user_id long, cluster int"),
            spark.createDataFrame([], "cluster int, customers long, department string, mean_share double"),
        )
    vectors = points.select("user_id", "shares", array_to_vector("shares").alias("features")).cache()
    runs = [KMeans(k=k, maxIter=iterations, tol=1e-6, seed=seed).fit(vectors) for seed in range(restarts)]
    best = min(runs, key=lambda model: model.summary.trainingCost)
    assigned = stored(best.transform(vectors).select("user_id", "shares", F.col("prediction").alias("cluster")), "clusters")
    vectors.unpersist()
    means = F.array(*[F.struct(F.lit(name).alias("department"), F.avg(F.get("shares", F.lit(i))).alias("mean_share")) for i, name in enumerate(names)])
    described = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("customers"), means.alias("means"))
    return assigned.select("user_id", "cluster"), described.select("cluster", "customers", F.inline("means"))
