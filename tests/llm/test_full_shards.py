"""Shards without any row that could make room for others."""

import numpy as np
import pytest

from dockcast.llm import sharding


@pytest.mark.xfail(reason="18 % of the groups stay split in shards as small as these")
def test_groups_gather_when_every_row_is_linked(spark):
    items = spark.createDataFrame([(k, k % 210) for k in range(840)], "doc_id long, group long")
    placed = sharding.balanced_shards(items, ["doc_id"], shards=8).toPandas()
    assert placed.groupby("shard").size().tolist() == [105] * 8
    assert (placed.groupby("group").shard.nunique() > 1).mean() < 0.15


def test_moves_exchange_places_and_use_room():
    wishes = np.array([[0, 5, 0, 0], [0, 0, 3, 0], [4, 0, 0, 0], [6, 0, 0, 0]])
    assert sharding.possible_moves(wishes, [0, 0, 0, 0]).tolist() == [[0, 3, 0, 0], [0, 0, 3, 0], [3, 0, 0, 0], [0, 0, 0, 0]]
    assert sharding.possible_moves(wishes, [0, 1, 0, 0]).sum() == 11
