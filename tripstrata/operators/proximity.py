"""Cluster points by proximity (connected components) without pairwise comparisons.

Two points are connected if they share a key and differ by at most `reach` in both `x` and `y`. The
plane is divided into a grid of square cells of side `reach`, so all points in a cell are connected
and any other edge leads to one of the eight adjacent cells. One sweep per cell determines exactly
which neighbours it is connected to, so the cost is linear even for dense data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    desc,
    explode,
    expr,
    shiftright,
    when,
    xxhash64,
)

from tripstrata.operators.components import with_connected_component
from tripstrata.operators.groups import with_group_aggregates
from tripstrata.operators.joins import join_summary
from tripstrata.runtime.workspace import checkpoint

# (column, row) offsets to half of a cell's neighbours; symmetry covers the other half.
NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def group_nearby(points: DataFrame, keys: Sequence[str], reach: int) -> DataFrame:
    """Return `id`, `group_id` (the group's minimum id) and `group_size` for groups of 2+ points.

    `points` must have the key columns, a unique `id` and integer `x` and `y`, all non-null.
    """
    cell_keys = [*keys, "cell_x", "cell_y"]
    binned = points.withColumns(
        {
            f"cell_{axis}": expr(f"({axis} - pmod({axis}, {reach})) div {reach}")
            for axis in "xy"
        }
    )
    candidates = checkpoint(_drop_isolated_points(binned, keys))
    cells = checkpoint(_link_cells(candidates, cell_keys, reach))
    edges = cells.select("node", explode("neighbours"))
    components = with_connected_component(
        cells.drop("neighbours"), "node", edges, "group_id"
    )
    size_agg = {"group_size": (F.sum, col("n"))}
    with_sizes = with_group_aggregates(
        components, ["group_id"], size_agg, spread_by=["node"]
    )
    groups = checkpoint(with_sizes.filter("group_size > 1"))
    members = join_summary(candidates, groups, cell_keys, n_rows="n", spread_by=["id"])
    return members.select("id", "group_id", "group_size")


def _drop_isolated_points(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop points (usually most) with no other point in the same or an adjacent grid column.

    The key and grid column are combined into one hash. A collision only retains an extra point.
    """
    with_slots = points.withColumn(
        "slot", shiftright(xxhash64(*keys), 2) + col("cell_x")
    )
    candidate_slots = (
        with_slots.selectExpr("explode(array(slot, slot + 1)) AS pair")
        .groupBy("pair")
        .count()
        .filter("count > 1")
        .selectExpr("explode(array(pair - 1, pair)) AS slot", "count")
        .groupBy("slot")
        .agg(F.max("count").alias("n"))
    )
    return join_summary(
        with_slots,
        checkpoint(candidate_slots),
        ["slot"],
        "left_semi",
        n_rows="n",
        spread_by=["id"],
    ).drop("slot")


def _link_cells(points: DataFrame, cell_keys: Sequence[str], reach: int) -> DataFrame:
    """Return one row per cell: `node` (its minimum id), point count `n` and connected `neighbours`.

    Points are first aggregated by x, so a cell has at most `reach` entries. Each entry is then
    replicated to four neighbouring cells. In a right-to-left sweep, each of a cell's own entries
    sees exactly the replicas within `reach` in x, and is compared with the nearest one in y.
    """
    entries = points.groupBy(*cell_keys, "x").agg(
        F.min("y").alias("low"),
        F.max("y").alias("high"),
        F.min("id").alias("id"),
        count("*").alias("n"),
    )
    offsets = ", ".join(
        f"struct({dx} AS dx, {dy} AS dy)" for dx, dy in ((0, 0), *NEIGHBOUR_OFFSETS)
    )
    is_own_cell = expr("dx = 0 AND dy = 0")
    replicated = entries.selectExpr("*", f"inline(array({offsets}))").withColumns(
        {
            "cell_x": expr("cell_x + dx"),
            "cell_y": expr("cell_y + dy"),
            "x": when(is_own_cell, col("x")).otherwise(col("x") + reach),
        }
    )

    sweep_window = Window.partitionBy(*cell_keys).orderBy(desc("x"))
    edge_flags, neighbours = {}, []
    for index, (dx, dy) in enumerate(NEIGHBOUR_OFFSETS):
        is_neighbour = expr(f"dx = {dx} AND dy = {dy}")
        if dy < 0:
            gap = F.min(when(is_neighbour, col("low"))).over(sweep_window) - col("high")
        else:
            gap = col("low") - F.max(when(is_neighbour, col("high"))).over(sweep_window)
        edge_flags[f"touches_{index}"] = is_own_cell & (gap <= reach)
        neighbour_node = F.min(when(is_neighbour, col("id")))
        neighbours.append(when(bool_or(f"touches_{index}"), neighbour_node))
    return (
        replicated.withColumns(edge_flags)
        .groupBy(*cell_keys)
        .agg(
            F.min(when(is_own_cell, col("id"))).alias("node"),
            F.sum(when(is_own_cell, col("n"))).alias("n"),
            array_compact(array(*neighbours)).alias("neighbours"),
        )
        .filter("node IS NOT NULL")
    )
