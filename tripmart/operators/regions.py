"""Connected-component labelling for grid cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, floor, inline, struct

from tripmart.workspace import checkpoint

# Adjacency is symmetric, so four of the eight neighbour offsets cover every edge once.
FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def label_regions(
    cells: DataFrame, extent: int, tile: int = 128, growth: int = 16
) -> DataFrame:
    """Add ``region_row`` and ``region_column``, the minimum cell of each connected component.

    ``cells`` must have unique ``row`` and ``column`` pairs in ``[0, extent)`` and is scanned
    several times. Cells are adjacent if they share a side or corner (8-connectivity).

    Label propagation would need one shuffle per cell on the longest path. Instead, each square
    tile is labelled independently. The tile width is then multiplied by ``growth`` and components
    are merged along edges that cross the previous tile boundaries, until one tile covers the grid.
    A task processes only its own cells in the first pass and only boundary edges afterwards.
    """
    indexed = cells.withColumn("cell", col("row").cast("long") * extent + col("column"))
    labelled = indexed.withColumnRenamed("cell", "region")
    edges = _build_adjacency_edges(indexed)
    while True:
        src = _tile_key("row", "column", tile)
        dst = _tile_key("far_row", "far_column", tile)
        label_map = checkpoint(
            _merge_regions(edges.where(src == dst).withColumn("tile", src))
        )
        labelled = _relabel(labelled, "region", label_map)
        if tile >= extent:
            break
        edges = _relabel(
            _relabel(edges.where(src != dst), "near", label_map), "far", label_map
        )
        tile *= growth
    return labelled.select(
        *cells.columns,
        expr(f"int(region DIV {extent})").alias("region_row"),
        expr(f"int(region % {extent})").alias("region_column"),
    )


def _build_adjacency_edges(cells: DataFrame) -> DataFrame:
    """Return one edge per adjacent cell pair, with coordinates and ``near``/``far`` labels."""
    neighbours = [
        struct(
            (col("row") + dy).alias("far_row"), (col("column") + dx).alias("far_column")
        )
        for dy, dx in FORWARD_NEIGHBOUR_OFFSETS
    ]
    src = cells.select(
        "row", "column", col("cell").alias("near"), inline(array(*neighbours))
    )
    dst = cells.select("row", "column", "cell").toDF("far_row", "far_column", "far")
    return src.join(dst, ["far_row", "far_column"])


def _tile_key(row: str, column: str, tile_size: int) -> Column:
    return array(floor(col(row) / tile_size), floor(col(column) / tile_size))


def _merge_regions(edges: DataFrame) -> DataFrame:
    """Run union-find per tile, mapping each non-root ``label`` to its component's ``lowest``."""

    # Nested so that Spark serialises it by value and executors don't need this package.
    def union_find(table):
        parent: dict[int, int] = {}

        def find_root(label: int) -> int:
            while label in parent:
                parent[label] = parent.get(parent[label], parent[label])
                label = parent[label]
            return label

        for src, dst in zip(table["near"].to_pylist(), table["far"].to_pylist()):
            min_root, max_root = sorted((find_root(src), find_root(dst)))
            if min_root != max_root:
                parent[max_root] = min_root
        labels = list(parent)
        label_map = {"near": labels, "far": [find_root(label) for label in labels]}
        return table.from_pydict(label_map, schema=table.select(["near", "far"]).schema)

    edges_by_tile = edges.select("tile", "near", "far").distinct().groupBy("tile")
    return edges_by_tile.applyInArrow(union_find, "near long, far long").toDF(
        "label", "lowest"
    )


def _relabel(rows: DataFrame, label_col: str, label_map: DataFrame) -> DataFrame:
    joined = rows.join(
        label_map.withColumnRenamed("label", label_col), label_col, "left"
    )
    return joined.withColumn(label_col, coalesce("lowest", label_col)).drop("lowest")
