"""Cluster customers by how they respond to calls, so that each segment can have its own contact strategy."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, array_position, col, count, count_if

from ringledger.functions.measures import has_outcome, total_calls
from ringledger.session import cached, materialize

_FEATURE_COLUMNS = ("connect_share", "callback_share", "promise_share")


def response_shares(calls: DataFrame) -> DataFrame:
    """Compute each phone number's call count and its shares of connects, callback requests and payment promises."""
    conditions = (
        has_outcome("connected"),
        has_outcome("callback_requested"),
        ~col("is_amount_imputed"),
    )
    shares = [
        (count_if(condition) / count("*")).alias(name)
        for name, condition in zip(_FEATURE_COLUMNS, conditions)
    ]
    return calls.groupBy("customer_phone").agg(total_calls(), *shares)


def _fit_centroids(customers: DataFrame, segments: int, seed: int) -> list[list[float]]:
    """Fit k-means and return the centroids in ascending order of connect share.

    Most customers have few calls, so many have identical feature vectors. Clustering therefore runs
    on the distinct vectors, weighted by customer count.
    """
    with cached(customers.groupBy(*_FEATURE_COLUMNS).count()) as points:
        first_points = points.select(*_FEATURE_COLUMNS).take(segments + 1)
        if len(first_points) <= segments:
            return sorted(map(list, first_points)) or [[0.0] * len(_FEATURE_COLUMNS)]
        features = points.withColumn(
            "features", array_to_vector(array(*_FEATURE_COLUMNS))
        )
        model = KMeans(k=segments, seed=seed, weightCol="count", tol=0.005).fit(
            features
        )
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    distances = array(
        *(
            sum(
                (col(name) - coord) ** 2
                for name, coord in zip(_FEATURE_COLUMNS, centroid)
            )
            for centroid in centroids
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def customer_segments(calls: DataFrame, segments: int = 5, seed: int = 42) -> DataFrame:
    """Return each phone number's response shares and ``segment``. Segment 0 has the lowest connect share."""
    customers = materialize(response_shares(calls))
    return customers.withColumn(
        "segment", _nearest_centroid(_fit_centroids(customers, segments, seed))
    )
