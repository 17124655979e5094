"""Customer segmentation by recency, order count and spend (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from rowtide.functions.numbers import money_or_zero
from rowtide.functions.times import utc_day
from rowtide.storage.scratch import materialize

_MAX_FIT_ATTEMPTS = 5


def segment_customers(
    orders: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return the order count, spend, recency and k-means `segment` of each customer with orders."""
    customer_stats = materialize(
        orders.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id")
        .agg(
            count("*").alias("total_orders"),
            money_or_zero(F.sum("amount")).alias("total_spent"),
            utc_day(F.max("order_date")).alias("last_day"),
        )
    )
    (latest_order_date,) = customer_stats.agg(F.max("last_day")).first()
    recency = datediff(lit(latest_order_date), "last_day")
    customers = customer_stats.withColumn("recency_days", recency).drop("last_day")

    features_df = customers.withColumn("features", _standardise_features(customers))
    weighted_points = _vectorise_features(
        materialize(features_df.groupBy("features").count())
    )
    num_clusters = min(num_segments, weighted_points.count())
    if num_clusters < 2:
        return customers.withColumn("segment", lit(0))
    return (
        _fit_kmeans(weighted_points, num_clusters, seed)
        .transform(_vectorise_features(features_df))
        .drop("features")
    )


def _standardise_features(customers: DataFrame) -> Column:
    features = [
        col("recency_days").cast("double"),
        log1p("total_orders"),
        log1p(greatest("total_spent", lit(0))),
    ]
    stddevs = customers.agg(*map(stddev_pop, features)).first()
    # Distances are translation-invariant, so the features don't need mean-centring.
    scaled = [
        feature / stddev if stddev else lit(0.0)
        for feature, stddev in zip(features, stddevs)
    ]
    return array(*scaled)


def _fit_kmeans(
    weighted_points: DataFrame, num_clusters: int, seed: int
) -> KMeansModel:
    """Fit on distinct points weighted by count, retrying with a new seed if a cluster is empty."""
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=num_clusters,
            seed=seed + attempt,
            weightCol="count",
            predictionCol="segment",
            initSteps=2 + attempt,
            maxIter=100,
            tol=0.005,
        ).fit(weighted_points)
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"k-means left one of {num_clusters} segments empty in {_MAX_FIT_ATTEMPTS} attempts"
    )


def _vectorise_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features"))
