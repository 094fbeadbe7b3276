"""Shards of equal row counts that keep linked documents together.

Balanced label propagation: documents of one group are linked. They start
spread evenly; in each round every group looks up which shard holds most of its
members, and members elsewhere move there as far as the shard's quota allows,
also in exchange for members of other groups that leave it. Documents without links then fill every shard up to its
quota, so the row counts differ by at most one whatever the groups look like.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ranks import numbered
from .tables import read_table, stored

SHARDS = 40


def quotas(rows: int, shards: int) -> list[int]:
    """Rows of each shard: all equal, the first ones with one more where needed."""
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def possible_moves(wishes: np.ndarray, room: list[int]) -> np.ndarray:
    """How many of the wished moves, by shard left and shard entered, can happen at once.

    Rows that leave a shard make room in it. So moves along a circle of full
    shards all take place; what is left then has no circles and is served from
    its ends backwards, as far as there is room.
    """
    left, moved, room = wishes.copy(), np.zeros_like(wishes), list(room)
    settled: list[int] = []
    for start in range(len(room)):
        path = [] if start in settled else [start]
        while path:
            following = [to for to in np.flatnonzero(left[path[-1]]).tolist() if to not in settled]
            if not following:
                settled.append(path.pop())
            elif following[0] in path:
                circle = path[path.index(following[0]):]
                edges = (circle, [*circle[1:], circle[0]])
                moved[edges] += (number := left[edges].min())
                left[edges] -= number
                path = path[:path.index(following[0]) + 1]
            else:
                path.append(following[0])
    for to in settled:
        for origin in np.flatnonzero(left[:, to]).tolist():
            number = min(int(left[origin, to]), room[to])
            moved[origin, to] += number
            room[to] -= number
            room[origin] += number
    return moved


def propagate(linked: DataFrame, quota: list[int], order: list[str]) -> DataFrame:
    """Move members of each ``group`` towards one ``shard`` until nothing moves.

    A member moves only to a shard that holds more of its group than its own
    does, or as many (a hash decides which of them is the target), so members gather with every move and the
    rounds come to an end. Shards that could take nobody are left out of the
    next choice, so groups too large for a shard fill one shard after another.
    """
    shards = len(quota)
    state = stored(numbered(linked.withColumn("_all", F.lit(0)), "_all", order, "_n")
                   .withColumn("shard", F.pmod("_n", F.lit(shards)).cast("int")).drop("_all", "_n"), "shards")
    closed: set[int] = set()
    since_move = True
    while True:
        votes = (state.groupBy("group", "shard").agg(F.count("*").alias("_votes"))
                 .withColumn("_rank", F.struct("_votes", F.xxhash64("group", "shard"), "shard")))
        best = F.max(F.when(~F.col("shard").isin(closed), F.col("_rank"))).over(Window.partitionBy("group"))
        moves = stored(votes.withColumn("_best", best).filter((F.col("_best._votes") >= F.col("_votes")) & (F.col("_best.shard") != F.col("shard")))
                       .select("group", "shard", F.col("_best.shard").alias("_to"), "_votes"), "moves")
        wishes = np.zeros((shards, shards), np.int64)
        for row in moves.groupBy("shard", "_to").agg(F.sum("_votes").alias("n")).collect():
            wishes[row["shard"], row["_to"]] = row["n"]
        if not wishes.any():
            if since_move:
                return state
            closed, since_move = set(), True
            continue
        held = {r["shard"]: r["count"] for r in state.groupBy("shard").count().collect()}
        possible = possible_moves(wishes, [q - held.get(s, 0) for s, q in enumerate(quota)])
        refused = set(np.flatnonzero(wishes.any(axis=0) & ~possible.any(axis=0)).tolist())
        if not possible.any():
            closed |= refused
            continue
        closed, since_move = refused, not refused
        limits = F.lit(possible.reshape(-1).tolist())
        asked = state.join(moves.drop("_votes"), ["group", "shard"], "left").withColumn("_way", F.col("shard") * shards + F.col("_to"))
        movers = numbered(asked.filter("_to is not null"), "_way", order, "_n")
        goes = F.col("_n") < F.get(limits, F.col("_way"))
        moved = movers.withColumn("shard", F.when(goes, F.col("_to")).otherwise(F.col("shard")))
        state = stored(moved.select(state.columns).unionByName(asked.filter("_to is null").select(state.columns)), "shards")


def balanced_shards(items: DataFrame, order: list[str], shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (place in the shard, from 0 without gaps) to ``items``.

    ``items`` has a ``group`` column; rows with the same non-null group are
    linked. ``order`` names columns that tell rows apart; rows equal in all of
    them are interchangeable. An empty table gives an empty result.
    """
    items = stored(items, "items")
    quota = quotas(items.count(), shards)
    sizes = items.groupBy("group").agg(F.count("*").alias("_members")).filter("group is not null and _members > 1")
    marked = items.join(sizes, "group", "left")
    linked = propagate(marked.filter("_members is not null").drop("_members"), quota, order)
    held = {r["shard"]: r["count"] for r in linked.groupBy("shard").count().collect()}
    ends, total = [], 0
    for shard, rows in enumerate(quota):
        total += rows - held.get(shard, 0)
        ends.append(total)
    alone = numbered(marked.filter("_members is null").drop("_members").withColumn("_all", F.lit(0)), "_all", order, "_n")
    bounds = F.array(*[F.lit(e).cast("long") for e in ends])
    alone = alone.withColumn("shard", F.size(F.filter(bounds, lambda end: end <= F.col("_n"))))
    columns = [*items.columns, "shard"]
    return numbered(linked.select(columns).unionByName(alone.select(columns)), "shard", order, "slot")


def sharded_documents(spark, data_dir: str) -> DataFrame:
    """All documents in 40 shards of equal row counts, equal texts together where a shard can hold them.

    A null text has no bytes and counts as equal to the empty text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    items = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("group"))
    placed = balanced_shards(items, ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
