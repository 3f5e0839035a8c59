"""Device segmentation by app usage.

A device's profile is the share of its events per app. MLlib's k-means finds the initial segments
from sparse vectors with one dimension per app. Further k-means iterations then compute distances
to the final centroids and reassign devices that are still misassigned.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.operators.ordered import with_running_total
from cellmeter.operators.skew import skew_aware_join
from cellmeter.schemas import build_schema
from cellmeter.session import get_shuffle_partitions
from cellmeter.workspace import materialize

# A poor initialization wastes segments on a few outliers, so keep the best of several runs.
_NUM_INITIALIZATIONS = 2

# Floating-point tolerance for comparing squared distances.
_EPSILON = 1e-12


def cluster_devices_by_usage(
    events: DataFrame,
    num_segments: int = 5,
    max_misassigned_fraction: float = 0.01,
    seed: int = 1,
) -> DataFrame:
    """Return each device's `events` count, `segment` and `distance` to the segment centroid.

    At most `max_misassigned_fraction` of the devices are closer to another centroid. A segment
    stays empty only if there are too few distinct profiles.
    """
    counts = events.dropna(subset=["id", "app"]).groupBy("id", "app").count()
    totals = counts.groupBy("id").agg(F.sum("count").alias("events"))
    share = (F.col("count") / F.col("events")).alias("share")
    profiles = materialize(
        counts.join(totals, "id").select("id", "events", "app", share), "mixes"
    )
    if profiles.isEmpty():
        return totals.withColumns({"segment": F.lit(0), "distance": F.lit(0.0)})

    assignments = _init_segments_with_kmeans(profiles, num_segments, seed)
    while True:
        distances, empty_segments = _compute_centroid_distances(
            profiles, assignments, num_segments
        )
        assigned_sq_dist = F.col("squares")[F.col("segment")]
        is_misassigned = F.array_min("squares") < assigned_sq_dist - _EPSILON
        misassigned_fraction, farthest = distances.agg(
            F.avg(is_misassigned.cast("int")),
            F.max(F.struct(assigned_sq_dist.alias("square"), "id")),
        ).first()
        if misassigned_fraction > max_misassigned_fraction:
            nearest_segment = F.array_position("squares", F.array_min("squares")) - 1
            new_segment = F.when(is_misassigned, nearest_segment.cast("int"))
        elif empty_segments and farthest.square > _EPSILON:
            new_segment = F.when(F.col("id") == farthest.id, empty_segments[0])
        else:
            distance = F.sqrt(F.greatest(assigned_sq_dist, F.lit(0.0)))
            return distances.select(
                "id", "events", "segment", distance.alias("distance")
            )
        assignments = distances.select(
            "id", new_segment.otherwise(F.col("segment")).alias("segment")
        )


def _init_segments_with_kmeans(
    profiles: DataFrame, num_segments: int, seed: int
) -> DataFrame:
    """Return initial (id, segment) assignments from the lowest-cost k-means run."""
    vectors = materialize(_build_sparse_vectors(profiles), "vectors")
    kmeans = KMeans(k=num_segments, tol=1e-3, predictionCol="segment")
    models = [
        kmeans.setSeed(seed + run).fit(vectors) for run in range(_NUM_INITIALIZATIONS)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).select("id", "segment")


def _build_sparse_vectors(profiles: DataFrame) -> DataFrame:
    """Return (id, features). JSON is the only way to build a sparse vector with built-in functions."""
    app_slice = F.pmod(
        F.xxhash64("app"), F.lit(get_shuffle_partitions(profiles.sparkSession))
    )
    apps = (
        profiles.select("app")
        .distinct()
        .withColumns({"slice": app_slice, "one": F.lit(1)})
    )
    indexed_apps = materialize(with_running_total(apps, [], ["app"], "one"), "apps")
    entry = F.struct((F.col("running_total") - 1).alias("index"), "share")
    sparse_vector = F.struct(
        F.lit(0).alias("type"),
        F.lit(indexed_apps.count()).alias("size"),
        F.col("entries.index").alias("indices"),
        F.col("entries.share").alias("values"),
    )
    vector_json = F.to_json(F.struct(sparse_vector.alias("features")))
    return (
        skew_aware_join(profiles, indexed_apps, "app")
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(
            "id",
            F.from_json(vector_json, build_schema(features=VectorUDT())).alias(
                "parsed"
            ),
        )
        .select("id", "parsed.features")
    )


def _compute_centroid_distances(
    profiles: DataFrame, assignments: DataFrame, num_segments: int
) -> tuple[DataFrame, list[int]]:
    """Return assignments with squared distances to all centroids (`squares`), and empty segments."""
    segment_sizes = dict(assignments.groupBy("segment").count().collect())
    assigned_profiles = profiles.join(assignments, "id")
    centroid_cols = {segment: f"mean_{segment}" for segment in segment_sizes}

    def mean_share(segment: int) -> Column:
        segment_share = F.when(F.col("segment") == segment, F.col("share")).otherwise(0)
        return (F.sum(segment_share) / segment_sizes[segment]).alias(
            centroid_cols[segment]
        )

    centroids = materialize(
        assigned_profiles.groupBy("app").agg(*map(mean_share, segment_sizes)), "means"
    )
    squared_norms = centroids.agg(
        *(F.sum(F.col(name) ** 2).alias(name) for name in centroid_cols.values())
    ).first()

    def squared_distance(segment: int) -> Column:
        """Compute |profile - centroid|^2 from the profile's nonzero entries and the centroid norm."""
        if segment not in segment_sizes:
            return F.lit(None)
        name = centroid_cols[segment]
        return (
            F.sum(F.col("share") * (F.col("share") - 2 * F.col(name)))
            + squared_norms[name]
        )

    distances = (
        skew_aware_join(assigned_profiles, centroids, "app", typical=profiles)
        .groupBy("id", "events", "segment")
        .agg(F.array(*map(squared_distance, range(num_segments))).alias("squares"))
    )
    empty_segments = [
        segment for segment in range(num_segments) if segment not in segment_sizes
    ]
    return materialize(distances, "distances"), empty_segments
