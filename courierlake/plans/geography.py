"""Whether couriers serve the addresses of orders: a join of points with areas.

Each delivery zone is covered with the cells of a grid that fits its size, and
addresses meet zones by cell.  Only in cells that an edge of the zone crosses
is a point tested against the whole ring.  All coordinates are integers
(millionths of a degree), so every test is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierlake.operators.temporal import as_of

# A zone is covered with at most about (2 ** CELL_BITS + 1) squared cells, so that a city is many cells.
CELL_BITS = 5
# Cells of 2 ** 10 millionths of a degree, some 100 m, are the smallest.
LEAST_LEVEL = 10


def _edges(ring: Column) -> Column:
    """Edges ``(x1, y1, x2, y2)`` of a ring of corners, closed if its last corner isn't the first one."""
    following = F.concat(F.slice(ring, 2, F.greatest(F.size(ring) - 1, F.lit(0))), F.slice(ring, 1, 1))
    return F.zip_with(
        ring,
        following,
        lambda a, b: F.struct(a.lon.cast("long").alias("x1"), a.lat.cast("long").alias("y1"), b.lon.cast("long").alias("x2"), b.lat.cast("long").alias("y2")),
    )


def _side(e: Column, x: Column, y: Column) -> Column:
    """Positive on one side of the edge's line, negative on the other, 0 on it."""
    return (e.x2 - e.x1) * (y - e.y1) - (x - e.x1) * (e.y2 - e.y1)


def covers(edges: Column, x: Column, y: Column) -> Column:
    """The point is on an edge or corner, or within the ring: a line from it crosses the ring an odd number of times."""
    on_edge = F.exists(
        edges,
        lambda e: (_side(e, x, y) == 0)
        & x.between(F.least(e.x1, e.x2), F.greatest(e.x1, e.x2))
        & y.between(F.least(e.y1, e.y2), F.greatest(e.y1, e.y2)),
    )
    crossed = F.filter(edges, lambda e: ((e.y1 > y) != (e.y2 > y)) & ((_side(e, x, y) > 0) == (e.y2 > e.y1)))
    return on_edge | (F.size(crossed) % 2 == 1)


def _touches(e: Column, x: Column, y: Column, size: Column) -> Column:
    """The edge has a point in the square from ``(x, y)`` on, its borders included."""
    sides = [_side(e, x + i * size, y + j * size) for i in (0, 1) for j in (0, 1)]
    return (
        (F.greatest(e.x1, e.x2) >= x)
        & (F.least(e.x1, e.x2) <= x + size)
        & (F.greatest(e.y1, e.y2) >= y)
        & (F.least(e.y1, e.y2) <= y + size)
        & (F.least(*sides) <= 0)
        & (F.greatest(*sides) >= 0)
    )


def zone_cells(zones: DataFrame) -> DataFrame:
    """Cells ``(level, i, j)`` of each zone: ``ring_edges`` where an edge crosses the cell, null where all of it is inside.

    Zones with fewer than three different corners, or an unknown coordinate,
    are unfinished and have no cells.  Where the lines of a ring cross, what
    they go around twice is outside.
    """
    finished = zones.where(
        "size(array_distinct(ring)) > 2 AND NOT exists(ring, c -> c IS NULL OR c.lon IS NULL OR c.lat IS NULL)"
    ).select("zone_id", "courier_service", _edges(F.col("ring")).alias("edges"))
    sized = finished.select(
        "*",
        F.array_min("edges.x1").alias("x0"),
        F.array_min("edges.y1").alias("y0"),
        F.array_max("edges.x1").alias("x1"),
        F.array_max("edges.y1").alias("y1"),
    )
    extent = F.greatest(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0"))
    level = F.greatest(F.ceil(F.log2(extent)) - CELL_BITS, F.lit(LEAST_LEVEL)).cast("int")
    columns = sized.withColumn("level", level).withColumn("i", F.explode(F.expr("sequence(shiftright(x0, level), shiftright(x1, level))")))
    cells = columns.withColumn("j", F.explode(F.expr("sequence(shiftright(y0, level), shiftright(y1, level))")))
    x, y, size = F.expr("shiftleft(i, level)"), F.expr("shiftleft(j, level)"), F.expr("shiftleft(1L, level)")
    crossed = F.exists("edges", lambda e: _touches(e, x, y, size))
    return (
        cells.withColumn("crossed", crossed)
        .where(F.col("crossed") | covers(F.col("edges"), x, y))
        .select("level", "i", "j", "zone_id", "courier_service", F.when(F.col("crossed"), F.col("edges")).alias("ring_edges"))
    )


def points_in_zones(points: DataFrame, zones: DataFrame) -> DataFrame:
    """``points`` with ``zone_id`` and ``zone_courier`` of each zone that covers them; points in none are left out.

    ``points`` has integers ``x`` and ``y``, neither null.
    """
    cells = zone_cells(zones)
    levels = cells.agg(F.collect_set("level")).scalar()
    placed = points.withColumn("level", F.explode(levels)).withColumns({"i": F.expr("shiftright(x, level)"), "j": F.expr("shiftright(y, level)")})
    met = placed.join(cells.withColumnRenamed("courier_service", "zone_courier"), ["level", "i", "j"])
    inside = F.col("ring_edges").isNull() | covers(F.col("ring_edges"), F.col("x"), F.col("y"))
    return met.where(inside).select(*points.columns, "zone_id", "zone_courier")


def deliverability(order_info: DataFrame, order_addresses: DataFrame, delivery_zones: DataFrame, t) -> DataFrame:
    """Per current order: can its courier deliver to its address?

    ``verdict`` is ``deliverable``, ``not_deliverable`` or, with a ``reason``,
    ``unknown``: ``no_courier``, ``no_address`` or ``no_coordinates`` (one is
    null or 0).  Of several current versions or addresses, the newest counts.
    ``zone_id`` is the first of the courier's zones with the address.  Where no
    courier has a zone at the coordinates, but one has with longitude and
    latitude exchanged, these were mixed up (``exchanged``) and are read so.
    """
    orders = as_of(order_info, t).groupBy("id").agg(F.max(F.struct("fd", "ff_order_id", "courier_service")).alias("o"))
    addresses = as_of(order_addresses, t).groupBy(F.col("ff_order_info_id").alias("id")).agg(F.max(F.struct("fd", "n", "lon", "lat")).alias("a"))
    placed = orders.join(addresses, "id", "left").select(
        "id",
        F.col("o.ff_order_id").alias("order_number"),
        "o.courier_service",
        F.col("a.n").alias("address_n"),
        F.when((F.col("a.lon") != 0) & (F.col("a.lat") != 0), F.struct(F.col("a.lon").cast("long").alias("x"), F.col("a.lat").cast("long").alias("y"))).alias("at"),
    )
    readings = F.array(
        F.struct(F.lit(False).alias("exchanged"), F.col("at.x").alias("x"), F.col("at.y").alias("y")),
        F.struct(F.lit(True).alias("exchanged"), F.col("at.y").alias("x"), F.col("at.x").alias("y")),
    )
    points = placed.where("at IS NOT NULL AND courier_service IS NOT NULL").select("id", "courier_service", F.inline(readings))
    own = F.col("zone_courier") == F.col("courier_service")
    found = points_in_zones(points, as_of(delivery_zones, t)).groupBy("id").agg(
        F.bool_and("exchanged").alias("exchanged"),
        F.min(F.when(own & ~F.col("exchanged"), F.col("zone_id"))).alias("zone"),
        F.min(F.when(own & F.col("exchanged"), F.col("zone_id"))).alias("exchanged_zone"),
    )
    zone = F.when(F.col("exchanged"), F.col("exchanged_zone")).otherwise(F.col("zone"))
    reason = (
        F.when(F.col("courier_service").isNull(), "no_courier").when(F.col("address_n").isNull(), "no_address").when(F.col("at").isNull(), "no_coordinates")
    )
    return placed.join(found, "id", "left").select(
        "id",
        "order_number",
        "courier_service",
        "address_n",
        F.when(reason.isNotNull(), "unknown").when(zone.isNotNull(), "deliverable").otherwise("not_deliverable").alias("verdict"),
        reason.alias("reason"),
        zone.alias("zone_id"),
        F.coalesce("exchanged", F.lit(False)).alias("exchanged"),
    )
