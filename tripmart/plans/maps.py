"""Map datasets: exact points, grid cells, cell-to-cell routes and hotspot regions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tripmart.functions import geo
from tripmart.functions.measures import revenue, trip_count
from tripmart.functions.trips import has_timestamps, pickup_month
from tripmart.operators.regions import label_regions
from tripmart.operators.reshape import summarise, filter_top_ranks
from tripmart.schema import DROPOFF_POINT, PICKUP_POINT
from tripmart.workspace import checkpoint

# Grid resolution in cells per degree: about 1 km for charts and one city block for hotspots.
CHART_GRID = 100
HOTSPOT_GRID = 1000

ROUTE = ("from_lat_cell", "from_lon_cell", "to_lat_cell", "to_lon_cell")


def _cells(
    point_cols: tuple[str, str], cells_per_degree: int, prefix: str = ""
) -> list[Column]:
    return [
        geo.grid_cell(point_cols[0], cells_per_degree).alias(f"{prefix}lat_cell"),
        geo.grid_cell(point_cols[1], cells_per_degree).alias(f"{prefix}lon_cell"),
    ]


def filter_with_coordinates(trips: DataFrame, point_cols: tuple[str, str]) -> DataFrame:
    """Keep trips where both coordinate columns are non-null."""
    return trips.where(col(point_cols[0]).isNotNull() & col(point_cols[1]).isNotNull())


def pickups(trips: DataFrame) -> DataFrame:
    """Return trip count and revenue per exact pickup point."""
    return summarise(
        filter_with_coordinates(trips, PICKUP_POINT),
        *PICKUP_POINT,
        trips=trip_count(),
        revenue=revenue(),
    )


def dropoffs(trips: DataFrame) -> DataFrame:
    """Count trips per exact dropoff point."""
    return summarise(
        filter_with_coordinates(trips, DROPOFF_POINT),
        *DROPOFF_POINT,
        trips=trip_count(),
    )


def grid(trips: DataFrame, cells_per_degree: int = CHART_GRID) -> DataFrame:
    """Aggregate pickups, dropoffs and pickup revenue per grid cell in a single scan."""

    def build_endpoint(point_cols: tuple[str, str], is_pickup: bool) -> Column:
        return struct(
            *_cells(point_cols, cells_per_degree),
            geo.is_valid_location(*point_cols).alias("mappable"),
            lit(is_pickup).alias("is_pickup"),
            when(lit(is_pickup), col("total_amount")).alias("total_amount"),
        )

    endpoints = trips.select(
        inline(
            array(
                build_endpoint(PICKUP_POINT, True), build_endpoint(DROPOFF_POINT, False)
            )
        )
    )
    return summarise(
        endpoints.where("mappable"),
        "lat_cell",
        "lon_cell",
        pickups=count_if("is_pickup"),
        dropoffs=count_if(~col("is_pickup")),
        pickup_revenue=zeroifnull(revenue()),
    )


def busiest_routes(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` pickup and dropoff cell pairs by trip count."""
    is_valid = (
        has_timestamps()
        & geo.is_valid_location(*PICKUP_POINT)
        & geo.is_valid_location(*DROPOFF_POINT)
    )
    routes = summarise(
        trips.where(is_valid),
        pickup_month().alias("pickup_month"),
        *_cells(PICKUP_POINT, CHART_GRID, "from_"),
        *_cells(DROPOFF_POINT, CHART_GRID, "to_"),
        trips=trip_count(),
        revenue=revenue(),
    )
    ranked = filter_top_ranks(
        routes, [desc("trips"), *ROUTE], top_n, "place", by=["pickup_month"]
    )
    return ranked.select("pickup_month", "place", *ROUTE, "trips", "revenue")


def hotspot_regions(
    trips: DataFrame, cells_per_degree: int = HOTSPOT_GRID, density_factor: float = 2
) -> DataFrame:
    """Return dense pickup cells in the service area, labelled with their connected region.

    A cell is dense if its trip count is at least ``density_factor`` times the mean over non-empty
    cells. A region is identified by its cell with the lowest latitude, then longitude.
    """
    service_area_trips = trips.where(geo.in_service_area(*PICKUP_POINT))
    cells = checkpoint(
        summarise(
            service_area_trips,
            *_cells(PICKUP_POINT, cells_per_degree),
            trips=trip_count(),
        )
    )
    cell_count, total_trips = cells.agg(count("*"), zeroifnull(F.sum("trips"))).first()

    south, north = (round(bound * cells_per_degree) for bound in geo.SERVICE_LATITUDES)
    west, east = (round(bound * cells_per_degree) for bound in geo.SERVICE_LONGITUDES)
    dense = cells.where(
        col("trips") * cell_count >= density_factor * total_trips
    ).withColumns({"row": col("lat_cell") - south, "column": col("lon_cell") - west})
    labelled = label_regions(dense, extent=max(north - south, east - west) + 1).select(
        "lat_cell",
        "lon_cell",
        "trips",
        (col("region_row") + south).alias("region_lat_cell"),
        (col("region_column") + west).alias("region_lon_cell"),
    )
    region_keys = ["region_lat_cell", "region_lon_cell"]
    sizes = summarise(
        labelled, *region_keys, region_cells=count("*"), region_trips=F.sum("trips")
    )
    return labelled.join(sizes, region_keys).select(
        *labelled.columns, "region_cells", "region_trips"
    )
