"""K-means clustering of pickup coordinates into pickup areas."""

import math
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    desc,
    expr,
)

from tripmart.functions import geo
from tripmart.schema import PICKUP_POINT
from tripmart.sources.tables import create_small_dataframe
from tripmart.workspace import cached

Point = tuple[float, float]

# Grid resolution for the initial clustering, and the largest centroid shift allowed at convergence.
CELLS_PER_DEGREE = 1000
CONVERGENCE_TOLERANCE_DEGREES = 0.001
MAX_ITERATIONS = 200


class Area(NamedTuple):
    """A cluster centroid and summary statistics for the trips assigned to it."""

    centre: Point
    trips: int
    squared_error: float
    mean: Point


def fit_pickup_areas(trips: DataFrame, k: int = 10, seed: int = 1) -> DataFrame:
    """Cluster service area pickups into ``k`` areas, or one per point if there are fewer points.

    Most k-means iterations run on grid cell centroids, whose number is bounded by the service
    area. The result is then evaluated on all trips and refined on them if necessary.
    Distances are Euclidean in unprojected degrees.
    """
    in_area_trips = trips.where(geo.in_service_area(*PICKUP_POINT))
    points = in_area_trips.select(*PICKUP_POINT).toDF("lat", "lon")
    centroids = _init_centroids(points, k, seed)
    areas = _run_kmeans(points, centroids, k) if centroids else []
    return create_small_dataframe(
        trips.sparkSession,
        [
            (i, *area.centre, area.trips, area.squared_error)
            for i, area in enumerate(areas, 1)
        ],
        "cluster_no int, centre_latitude double, centre_longitude double, trips bigint, "
        "squared_error double",
    )


def _init_centroids(points: DataFrame, k: int, seed: int) -> list[Point]:
    grid_cell = [geo.grid_cell(axis, CELLS_PER_DEGREE) for axis in points.columns]
    cell_centroids = points.groupBy(*grid_cell).agg(
        array_to_vector(array(avg("lat"), avg("lon"))).alias("features"),
        count("*").alias("trips"),
    )
    with cached(cell_centroids.select("features", "trips")) as cells:
        first_cells = cells.take(k + 1)
        if len(first_cells) <= k or k == 1:
            centroids = [cell.features for cell in first_cells[:k]]
        else:
            kmeans = KMeans(
                k=k,
                weightCol="trips",
                seed=seed,
                tol=CONVERGENCE_TOLERANCE_DEGREES / 4,
                maxIter=100,
            )
            centroids = kmeans.fit(cells).clusterCenters()
    return [(float(lat), float(lon)) for lat, lon in centroids]


def _run_kmeans(points: DataFrame, centroids: list[Point], k: int) -> list[Area]:
    """Run Lloyd's algorithm, reseeding missing or empty clusters at the farthest point."""
    for _ in range(MAX_ITERATIONS):
        areas = _summarise_clusters(points, sorted(set(centroids)))
        centroids = [area.centre for area in areas]
        if len(areas) < k and (farthest := _find_farthest_point(points, centroids)):
            centroids.append(farthest)
        elif all(
            math.dist(area.centre, area.mean) <= CONVERGENCE_TOLERANCE_DEGREES
            for area in areas
        ):
            return areas
        else:
            centroids = [area.mean for area in areas]
    raise RuntimeError(f"the pickup areas didn't settle in {MAX_ITERATIONS} steps")


def _squared_distances(centroids: list[Point]) -> Column:
    deltas = [(f"(lat - {lat!r}D)", f"(lon - {lon!r}D)") for lat, lon in centroids]
    terms = [f"{dlat} * {dlat} + {dlon} * {dlon}" for dlat, dlon in deltas]
    return expr(f"array({', '.join(terms)})")


def _summarise_clusters(points: DataFrame, centroids: list[Point]) -> list[Area]:
    """Summarise non-empty clusters in centroid order. Distance ties go to the earlier centroid."""
    rows = (
        points.withColumn("distances", _squared_distances(centroids))
        .withColumn("error", array_min("distances"))
        .groupBy(array_position("distances", col("error")))
        .agg(count("*"), F.sum("error"), avg("lat"), avg("lon"))
        .collect()
    )
    return [
        Area(centroids[i - 1], n, error, (lat, lon))
        for i, n, error, lat, lon in sorted(rows)
    ]


def _find_farthest_point(points: DataFrame, centroids: list[Point]) -> Point | None:
    errors = points.withColumn("error", array_min(_squared_distances(centroids)))
    farthest = errors.where("error > 0").orderBy(desc("error"), "lat", "lon").first()
    return (farthest.lat, farthest.lon) if farthest else None
