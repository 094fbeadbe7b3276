"""Evaluation of forecasters over time: walk-forward tests and choice of settings.

A station's rows are sent to one task, which makes all its fits: one for each
day or each group of candidates. The stations spread over all cores.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import astuple, replace
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.operators.boosting import Booster, BoostParams, fit, fit_each
from dockcast.operators.features import FEATURES
from dockcast.session import ship_package

DAY = timedelta(days=1)
ERRORS = "origin timestamp, station_id bigint, n_train bigint, n_test bigint, mean_mae double, fresh_mae double, frozen_mae double"
CHOSEN = ("station_id bigint, n_fit bigint, n_valid bigint, n_test bigint, depth int, learning_rate double, trees int, "
          "train_mae double, test_mae double, model binary")


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """Rows spread by ``keys`` over three times as many tasks as there are cores, for fits that take long on few rows."""
    return df.repartition(max(2, df.sparkSession.sparkContext.defaultParallelism * 3), *keys)


def _xy(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Features and bikes in time order: sums of equal rows, and so the trees, are then always the same."""
    rows = rows.sort_values("ts")
    return rows[FEATURES].to_numpy(np.float64), rows["bikes"].to_numpy(np.float64)


def _error(model: Booster, x: np.ndarray, y: np.ndarray) -> float | None:
    return float(np.abs(model.predict(x) - y).mean()) if len(y) else None


def models_by_origin(featured: DataFrame, origins: Sequence[datetime], params: BoostParams | None = None) -> DataFrame:
    """One model per station and origin, fitted to the rows up to it: station_id, origin, n_train, mean, model.

    Only rows up to an origin take part in its fit, so later ones cannot
    influence the model. All models of a station are fitted in one pass over
    its rows.
    """
    ship_package(featured.sparkSession)
    params = params or BoostParams()

    ends = pd.DatetimeIndex(sorted(set(origins))).tz_convert("UTC").tz_localize(None)

    def per_station(rows: pd.DataFrame) -> pd.DataFrame:
        x, y = _xy(rows)
        known = np.sort(rows["ts"].to_numpy()) <= ends.to_numpy()[:, None]
        some = known.any(axis=1)
        known = known[some]
        return pd.DataFrame({"station_id": rows["station_id"].iloc[0], "origin": ends[some], "n_train": known.sum(axis=1),
                             "mean": [y[k].mean() for k in known], "model": [m.to_bytes() for m in fit_each(x, y, known, params)]})

    rows = featured.where(F.col("ts") <= F.lit(max(origins))).select("station_id", "ts", "bikes", *FEATURES)
    return dealt(rows, "station_id").groupBy("station_id").applyInPandas(
        per_station, "station_id bigint, origin timestamp, n_train bigint, mean double, model binary")


def walk_forward(featured: DataFrame, origins: Sequence[datetime], horizon: timedelta = DAY,
                 params: BoostParams | None = None) -> DataFrame:
    """Errors within ``horizon`` after each origin of three forecasts per station.

    These are the mean of the rows so far, a model fitted to the rows so far
    (fresh), and the model of the first origin (frozen; null where the station
    had no rows then). Stations without rows before or after an origin have no
    row for it.
    """
    first = pd.Timestamp(min(origins)).tz_convert("UTC").tz_localize(None)
    models = models_by_origin(featured, origins, params)

    def per_station(rows: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        models = {m.origin: (m.n_train, m.mean, Booster.from_bytes(m.model)) for m in stored.itertuples()}
        found = []
        for origin, (n_train, mean, fresh) in models.items():
            x, y = _xy(rows[(rows["ts"] > origin) & (rows["ts"] <= origin + horizon)])
            if len(y):
                frozen = _error(models[first][2], x, y) if first in models else None
                found.append((origin, rows["station_id"].iloc[0], n_train, len(y), np.abs(y - mean).mean(), _error(fresh, x, y), frozen))
        return pd.DataFrame(found, columns=["origin", "station_id", "n_train", "n_test", "mean_mae", "fresh_mae", "frozen_mae"])

    later = featured.where(F.col("ts") > F.lit(min(origins))).select("station_id", "ts", "bikes", *FEATURES)
    return (dealt(later, "station_id").groupBy("station_id").cogroup(dealt(models, "station_id").groupBy("station_id"))
            .applyInPandas(per_station, ERRORS))


def candidate_errors(featured: DataFrame, candidates: Sequence[BoostParams]) -> DataFrame:
    """Validation error of every candidate per station: station_id, candidate (its place in the list), valid_mae.

    ``featured`` has a column ``part``; only its 'fit' and 'valid' rows are read.
    """
    ship_package(featured.sparkSession)

    def per_station(rows: pd.DataFrame) -> pd.DataFrame:
        valid = rows["part"] == "valid"
        errors: list[float | None] = [None] * len(candidates)
        if valid.any() and not valid.all():
            (x, y), measured = _xy(rows[~valid]), _xy(rows[valid])
            for same in alike.values():
                longest = fit(x, y, max((candidates[k] for k in same), key=lambda c: c.n_trees))
                for k in same:
                    errors[k] = _error(longest.first_trees(candidates[k].n_trees), *measured)
        return pd.DataFrame({"station_id": rows["station_id"].iloc[0], "candidate": range(len(candidates)),
                             "valid_mae": pd.Series(errors, dtype="float64")})

    # Candidates that differ only in the number of trees share their first trees.
    alike: dict[tuple, list[int]] = defaultdict(list)
    for k, candidate in enumerate(candidates):
        alike[astuple(replace(candidate, n_trees=0))].append(k)
    rows = featured.where(F.col("part").isin("fit", "valid")).select("station_id", "ts", "bikes", "part", *FEATURES)
    return dealt(rows, "station_id").groupBy("station_id").applyInPandas(
        per_station, "station_id bigint, candidate int, valid_mae double")


def refitted(featured: DataFrame, choice: DataFrame, candidates: Sequence[BoostParams]) -> DataFrame:
    """The chosen candidate of each station (station_id, candidate), fitted to 'fit' and 'valid' rows and measured on 'test' rows."""
    ship_package(featured.sparkSession)

    def per_station(rows: pd.DataFrame) -> pd.DataFrame:
        chosen = candidates[int(rows["candidate"].iloc[0])]
        sizes = rows["part"].value_counts()
        test = rows["part"] == "test"
        x, y = _xy(rows[~test])
        model = fit(x, y, chosen)
        return pd.DataFrame({
            "station_id": [rows["station_id"].iloc[0]], "n_fit": [sizes.get("fit", 0)], "n_valid": [sizes.get("valid", 0)],
            "n_test": [sizes.get("test", 0)], "depth": [chosen.max_depth], "learning_rate": [chosen.learning_rate],
            "trees": [chosen.n_trees], "train_mae": [_error(model, x, y)],
            "test_mae": pd.Series([_error(model, *_xy(rows[test]))], dtype="float64"), "model": [model.to_bytes()]})

    rows = featured.join(choice.select("station_id", "candidate"), "station_id")
    return (dealt(rows.select("station_id", "ts", "bikes", "part", "candidate", *FEATURES), "station_id")
            .groupBy("station_id").applyInPandas(per_station, CHOSEN))


def tuned(featured: DataFrame, candidates: Sequence[BoostParams], untuned: BoostParams) -> DataFrame:
    """The best of ``candidates`` per station by validation error, refitted and tested.

    ``featured`` has a column ``part`` with 'fit', 'valid' or 'test'. Stations
    without 'fit' rows are left out. Where there are no 'valid' rows, the
    ``untuned`` settings are chosen. Of equally good candidates the untuned
    ones are preferred, then the first.
    """
    ordered = [untuned, *(c for c in candidates if c != untuned)]
    fitted = featured.where(F.col("part") == "fit").select("station_id").distinct()
    errors = candidate_errors(featured.join(fitted, "station_id", "left_semi"), ordered).checkpoint(eager=True)
    offered = errors if untuned in candidates else errors.where((F.col("candidate") > 0) | F.col("valid_mae").isNull())
    measured = F.struct(F.col("valid_mae").isNull(), "valid_mae", "candidate")
    choice = (offered.groupBy("station_id").agg(F.min(measured).alias("best"))
              .select("station_id", "best.candidate", "best.valid_mae")
              .join(errors.where("candidate = 0").select("station_id", F.col("valid_mae").alias("untuned_valid_mae")), "station_id"))
    return refitted(featured, choice, ordered).join(choice.drop("candidate"), "station_id")
