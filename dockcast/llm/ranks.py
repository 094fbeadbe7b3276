"""Gapless numbering within keys that may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALTS = 1024


def numbered(rows: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``, a number from 0 without gaps within each value of ``key``.

    A key is dealt over ``SALTS`` parts by a hash of the ``order`` columns;
    parts are numbered on their own and then shifted by the sizes of the parts
    before them, so no task needs all rows of a key. The order columns should
    tell rows apart; rows equal in all of them get their numbers in any order.
    """
    part, shift, place = f"_{name}_part", f"_{name}_shift", f"_{name}_place"
    salted = rows.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(SALTS)).cast("int"))
    sizes = salted.groupBy(key, part).agg(F.count("*").alias(place))
    before = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(F.col(key).alias(f"_{name}_key"), F.col(part).alias(f"_{name}_p"),
                          F.coalesce(F.sum(place).over(before), F.lit(0)).alias(shift))
    own = Window.partitionBy(key, part).orderBy(*order)
    placed = salted.withColumn(place, F.row_number().over(own) - 1)
    same: Column = F.col(key).eqNullSafe(F.col(f"_{name}_key")) & (F.col(part) == F.col(f"_{name}_p"))
    return (placed.join(shifts, same)
            .withColumn(name, (F.col(shift) + F.col(place)).cast("long"))
            .drop(part, shift, place, f"_{name}_key", f"_{name}_p"))
