"""Distances between stations and each station's nearest neighbours.

Nearest neighbours come from an equi-join on grid cells instead of all
pairs: each station looks at the 3 x 3 cells around its own, and its answer
is accepted only when the k-th distance is below the radius those cells are
sure to cover. Stations that fail try again on a coarser grid; once a cell
is wider than the network, every station is covered. The result equals the
brute-force answer.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dockcast import settings
from dockcast.functions.geo import great_circle_metres
from dockcast.session import ensure_checkpoint_dir

# Slack for rounding in the truncated law-of-cosines distance, in metres.
DISTANCE_SLACK_M = 2


def pair_distances(positions: DataFrame) -> DataFrame:
    """Every ordered pair of different stations with its distance in whole metres.

    The output is all pairs by definition; Spark picks the join from the size
    of the station table.
    """
    a = positions.select("station_id", F.col("lat").alias("lat1"), F.col("lng").alias("lng1"))
    b = positions.select(F.col("station_id").alias("other_station_id"), F.col("lat").alias("lat2"),
                         F.col("lng").alias("lng2"))
    pairs = a.join(b, F.col("station_id") != F.col("other_station_id"))
    return pairs.select("station_id", "other_station_id",
                        great_circle_metres(F.col("lat1"), F.col("lng1"), F.col("lat2"), F.col("lng2"))
                        .alias("distance_meters"))


def cell_size(positions: DataFrame, per_cell: float = 4.0) -> float:
    """A cell edge in degrees that puts about ``per_cell`` stations in a cell where stations are dense.

    Measured between the quartiles of both coordinates, so a few stations far
    away or with a wrong position do not widen the cells of all others.
    """
    s = positions.agg(F.count(F.lit(1)).alias("n"),
                      *[F.percentile_approx(c, [0.25, 0.75]).alias(c) for c in ("lat", "lng")]).first()
    if not s["n"] or s["lat"] is None or s["lng"] is None:
        return 1.0
    area = math.prod(max(high - low, 1e-4) for low, high in (s["lat"], s["lng"]))
    return max(1e-4, math.sqrt(area * per_cell / max(s["n"] / 4, 1)))


def _covered_metres(lat: Column, lng: Column, cy: Column, cx: Column, ring: int, cell: float) -> Column:
    """Lower bound on the distance from a station to any point outside its (2 ring + 1)^2 block."""
    r = settings.EARTH_RADIUS_M
    lat_lo, lat_hi = (cy - ring) * cell, (cy + ring + 1) * cell
    lng_lo, lng_hi = (cx - ring) * cell, (cx + ring + 1) * cell
    north = F.radians(lat_hi - lat) * r
    south = F.radians(lat - lat_lo) * r

    def across(dlng: Column) -> Column:
        d = F.radians(F.least(dlng, F.lit(90.0)))
        return F.asin(F.least(F.lit(1.0), F.cos(F.radians(lat)) * F.sin(d))) * r

    return F.least(north, south, across(lng_hi - lng), across(lng - lng_lo))


def nearest_ranked(positions: DataFrame, k: int = settings.NEIGHBOURS, cell: float | None = None) -> DataFrame:
    """Other stations dense-ranked by distance per station, ranks 1..k (ties share a rank).

    Each round buckets stations into square cells and joins every unresolved
    station with the stations of its 3 x 3 block of cells (an equi-join on
    cell coordinates). A station is resolved when its k-th distinct distance
    lies below the distance its block is sure to cover, or when the block
    holds every station. Unresolved stations go to the next round on a grid
    three times coarser, so every round probes nine cells and the number of
    rounds grows with the logarithm of the network's extent.

    Returns station_id, other_station_id, distance_meters, rank.
    """
    spark = positions.sparkSession
    ensure_checkpoint_dir(spark)
    cell = cell or cell_size(positions)
    base = positions.select("station_id", "lat", "lng").checkpoint(eager=True)
    total = base.count()
    extent = base.agg((F.max("lat") - F.min("lat")).alias("dlat"), (F.max("lng") - F.min("lng")).alias("dlng")).first()
    span_deg = max(extent["dlat"] or 0.0, extent["dlng"] or 0.0) if total else 0.0
    pending, done = base, []
    while total and pending.limit(1).count():
        whole = cell > span_deg
        grid = [F.floor(F.col("lat") / cell).alias("cy"), F.floor(F.col("lng") / cell).alias("cx")]
        others = base.select(F.col("station_id").alias("other_station_id"), F.col("lat").alias("lat2"),
                             F.col("lng").alias("lng2"), *grid)
        offsets = F.sequence(F.lit(-1), F.lit(1))
        probe = (pending.select("station_id", "lat", "lng", *grid)
                 .withColumn("dy", F.explode(offsets)).withColumn("dx", F.explode(offsets))
                 .select("station_id", "lat", "lng", F.col("cy").alias("cy0"), F.col("cx").alias("cx0"),
                         (F.col("cy") + F.col("dy")).alias("cy"), (F.col("cx") + F.col("dx")).alias("cx")))
        cand = (probe.join(others, ["cy", "cx"])
                .where(F.col("station_id") != F.col("other_station_id"))
                .select("station_id", "other_station_id", "lat", "lng", "cy0", "cx0",
                        great_circle_metres(F.col("lat"), F.col("lng"), F.col("lat2"), F.col("lng2"))
                        .alias("distance_meters")))
        by_station = Window.partitionBy("station_id").orderBy("distance_meters")
        ranked = (cand.withColumn("rank", F.dense_rank().over(by_station))
                  .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("station_id")))
                  .where(F.col("rank") <= k).checkpoint(eager=True))
        covered = _covered_metres(F.col("lat"), F.col("lng"), F.col("cy0"), F.col("cx0"), 1, cell)
        stats = ranked.groupBy("station_id").agg(
            F.max("n").alias("n"), F.max("rank").alias("ranks"), F.max("distance_meters").alias("dk"),
            F.min(covered).alias("covered"))
        ok = stats.where(F.lit(whole) | (F.col("n") == total - 1)
                         | ((F.col("ranks") >= k) & (F.col("dk") + DISTANCE_SLACK_M < F.col("covered"))))
        solved = ok.select("station_id")
        if whole:
            solved = pending.select("station_id")
        solved = solved.checkpoint(eager=True)
        done.append(ranked.join(solved, "station_id", "left_semi")
                    .select("station_id", "other_station_id", "distance_meters", "rank"))
        pending = pending.join(solved, "station_id", "left_anti").checkpoint(eager=True)
        cell *= 3
    out = done[0] if done else spark.createDataFrame(
        [], "station_id bigint, other_station_id bigint, distance_meters bigint, rank int")
    for part in done[1:]:
        out = out.unionByName(part)
    return out.withColumn("rank", F.col("rank").cast("int"))


def closest_lists(ranked: DataFrame, k: int = settings.NEIGHBOURS) -> DataFrame:
    """The first ``k`` neighbours per station by distance, then id, as an array.

    Rows beyond the first ``k`` are cut by a row-number limit (planned as a
    per-partition group limit before the shuffle), so at most ``k`` rows per
    station are collected however many neighbours tie.
    """
    order = Window.partitionBy("station_id").orderBy("distance_meters", "other_station_id")
    top = ranked.withColumn("_pos", F.row_number().over(order)).where(F.col("_pos") <= k)
    ordered = F.array_sort(F.collect_list(F.struct("_pos", "other_station_id")))
    return (top.groupBy("station_id").agg(ordered.alias("_l"))
            .select("station_id", F.col("_l.other_station_id").alias("closest_stations")))


def neighbour_edges(lists: DataFrame) -> DataFrame:
    """One row per station and list position: station_id, rank (1-based), close_station."""
    return lists.select("station_id", F.posexplode("closest_stations").alias("pos", "close_station")).select(
        "station_id", (F.col("pos") + 1).cast("int").alias("rank"), "close_station")


def neighbour_readings(gold: DataFrame, lists: DataFrame) -> DataFrame:
    """Each gold row with each neighbour's same-slot bikes (0 when the neighbour has no row then).

    The edge table has at most k rows per station; the neighbour lookup is an
    equi-join on (station, slot).
    """
    edges = neighbour_edges(lists)
    looked = gold.join(edges, "station_id")
    other = gold.select(F.col("station_id").alias("close_station"), "ts", F.col("bikes").alias("_nb"))
    return (looked.join(other, ["close_station", "ts"], "left")
            .select("station_id", "ts", "bikes", "rank", "close_station",
                    F.coalesce(F.col("_nb"), F.lit(0)).cast("bigint").alias("close_bikes")))


def neighbour_features(readings_by_rank: DataFrame, k: int = settings.NEIGHBOURS) -> DataFrame:
    """close_bikes_1..k per station and slot; null where the list is shorter than the rank."""
    cols = [F.max(F.when(F.col("rank") == i, F.col("close_bikes"))).alias(f"close_bikes_{i}")
            for i in range(1, k + 1)]
    return readings_by_rank.groupBy("station_id", "ts", "bikes").agg(*cols)
