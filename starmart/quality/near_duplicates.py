"""Cluster near-duplicates: records of the same ride with slightly different times or amounts.

Two records are linked if their vendor, route and distance are equal and both their pickup and
dropoff times are within a tolerance. To avoid enumerating record pairs, each record is mapped to a
point (pickup, dropoff) on a grid whose cell width is the tolerance. All points in a cell are
linked, and any other link must be to an adjacent cell, so clusters are the connected components
of a graph of cells.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    getbit,
    isnan,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
)

from starmart.functions.values import all_not_null
from starmart.functions.wallclock import MICROS_PER_SECOND, epoch_micros, time_bucket
from starmart.operators.components import connected_components
from starmart.operators.joins import lookup_join
from starmart.operators.reshape import explode_variants
from starmart.schema import DROPOFF, PERIOD, PICKUP, POSITION, ROUTE
from starmart.storage import checkpoint_frame, materialize

RIDE_COLUMNS = ("VendorID", *ROUTE, "trip_distance")

# Side length, in cells, of the square tiles that partition the neighbour search.
_TILE_SIZE = 512


class _CellAdjacency(NamedTuple):
    """A cell's role in an adjacent pair, where the far cell is offset (dx, dy) from the near one."""

    dx: int
    dy: int
    is_far: bool


_ADJACENCIES = [
    _CellAdjacency(dx, dy, is_far)
    for dx, dy in ((0, 1), (1, -1), (1, 0), (1, 1))
    for is_far in (False, True)
]


def cluster_near_duplicates(
    records: DataFrame, tolerance_seconds: int = 30
) -> DataFrame:
    """Return each linked record with the first record and size of its cluster."""
    points = _assign_grid_cells(records, tolerance_seconds * MICROS_PER_SECOND)
    candidates = materialize(
        lookup_join(
            points, materialize(_find_candidate_cells(points)), ["cell"], "inner"
        )
    )
    components = connected_components(_find_linked_cells(candidates)).toDF(
        "cell", "component"
    )
    members = materialize(
        lookup_join(candidates, components, ["cell"]).select(
            PERIOD, POSITION, coalesce("component", "cell").alias("cluster")
        )
    )
    first_record = F.min(struct(PERIOD, POSITION))
    clusters = (
        members.groupBy("cluster")
        .agg(
            first_record[PERIOD].alias("cluster_period"),
            first_record[POSITION].alias("cluster_pos"),
            count("*").alias("cluster_size"),
        )
        .where(col("cluster_size") > 1)
    )
    return lookup_join(members, checkpoint_frame(clusters), ["cluster"], "inner").drop(
        "cluster"
    )


def _assign_grid_cells(records: DataFrame, cell_width: int) -> DataFrame:
    """Assign each linkable record a grid ``cell`` and its ``x`` and ``y`` offsets within it."""
    is_linkable = all_not_null(*RIDE_COLUMNS, PICKUP, DROPOFF) & ~isnan("trip_distance")
    x, y = col("x"), col("y")
    cell = struct(
        time_bucket(x, cell_width).alias("x"),
        time_bucket(y, cell_width).alias("y"),
        *RIDE_COLUMNS,
    )
    return (
        records.where(is_linkable)
        .withColumns({"x": epoch_micros(col(PICKUP)), "y": epoch_micros(col(DROPOFF))})
        .select(
            PERIOD,
            POSITION,
            cell.alias("cell"),
            pmod(x, lit(cell_width)).alias("x"),
            pmod(y, lit(cell_width)).alias("y"),
        )
    )


def _find_candidate_cells(points: DataFrame) -> DataFrame:
    """Return cells with multiple records or an occupied neighbour, usually a small fraction.

    ``contacts`` is a bitmask where bit n is set if the neighbour for ``_ADJACENCIES[n]`` exists.
    The cells of each tile and its one-cell halo are indexed in column-major order. Each neighbour
    is then at a fixed index offset, so a range window can find it.
    """
    cells = points.groupBy("cell").count()
    for axis in "xy":
        coord = col(f"cell.{axis}")
        tiles = sequence(
            time_bucket(coord - 1, _TILE_SIZE), time_bucket(coord + 1, _TILE_SIZE)
        )
        cells = cells.withColumn(f"tile_{axis}", explode(tiles))
        cells = cells.withColumn(axis, coord - col(f"tile_{axis}") * _TILE_SIZE)

    column_height = _TILE_SIZE + 2
    ride_cols = (f"cell.{name}" for name in RIDE_COLUMNS)
    tile_window = Window.partitionBy("tile_x", "tile_y", *RIDE_COLUMNS).orderBy("place")

    def count_neighbours(adjacency: _CellAdjacency) -> Column:
        offset = (adjacency.dx * column_height + adjacency.dy) * (
            -1 if adjacency.is_far else 1
        )
        return count("*").over(tile_window.rangeBetween(offset, offset))

    neighbour_mask = sum(
        shiftleft(count_neighbours(adjacency), bit)
        for bit, adjacency in enumerate(_ADJACENCIES)
    )
    return (
        cells.select(
            "*", *ride_cols, (col("x") * column_height + col("y")).alias("place")
        )
        .withColumn("contacts", neighbour_mask)
        .where(
            col("x").between(0, _TILE_SIZE - 1) & col("y").between(0, _TILE_SIZE - 1)
        )
        .where((col("count") > 1) | (col("contacts") > 0))
        .select("cell", "contacts")
    )


def _find_linked_cells(points: DataFrame) -> DataFrame:
    """Return the edges ``(a, b)`` between adjacent cells with at least one pair of linked records.

    After multiplying offsets by dx and dy, a point in the far cell is within tolerance of a point
    in the near cell if neither of its offsets is greater. Each cell pair is therefore swept along
    the signed x offset, tracking the running minimum of the far cell's signed y offset.
    """
    adjacencies = explode_variants(
        *(
            {"bit": lit(bit), "dx": lit(dx), "dy": lit(dy), "is_far": lit(is_far)}
            for bit, (dx, dy, is_far) in enumerate(_ADJACENCIES)
        )
    )
    is_far = col("is_far")
    signed_x = col("dx") * col("x")
    signed_y = col("dy") * col("y")
    near_cell = _offset_cell(col("cell"), -is_far.cast("int"))
    sweep_window = Window.partitionBy("a", "dx", "dy").orderBy("first")
    return (
        points.where(col("contacts") > 0)
        .select("*", adjacencies)
        .where(getbit("contacts", "bit") == 1)
        .groupBy(near_cell.alias("a"), "dx", "dy", signed_x.alias("first"))
        .agg(
            F.max(when(~is_far, signed_y)).alias("highest_near"),
            F.min(when(is_far, signed_y)).alias("lowest_far"),
        )
        .withColumn(
            "linked", F.min("lowest_far").over(sweep_window) <= col("highest_near")
        )
        .where("linked")
        .select("a", _offset_cell(col("a"), lit(1)).alias("b"))
        .distinct()
    )


def _offset_cell(cell: Column, steps: Column) -> Column:
    """Shift ``cell`` by ``steps`` times the row's (dx, dy)."""
    shifted_coords = (
        (cell[axis] + steps * col(f"d{axis}")).alias(axis) for axis in "xy"
    )
    return struct(*shifted_coords, *(cell[name].alias(name) for name in RIDE_COLUMNS))
