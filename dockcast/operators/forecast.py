"""Per-station forecasters trained and scored on Spark.

Rows are grouped by station and each group is handed to Python as one
Arrow batch (``applyInPandas``). A station's gold series has at most one
row per 10-minute slot, so a group's size is bounded by its time span
(52,560 rows a year), however busy the station or large the feed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime, timezone

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.operators.boosting import Booster, BoostParams, constant, fit
from dockcast.operators.features import FEATURES
from dockcast.operators.seasonal import SeasonalParams, fit_predict
from dockcast.session import ship_package

TRAINED_SCHEMA = ("station_id bigint, n_train bigint, n_test bigint, train_mae double, test_mae double, "
                  "can_predict boolean, model binary")
SCORED_SCHEMA = "station_id bigint, ts timestamp, bikes double"


def by_station(df: DataFrame) -> DataFrame:
    """Hash-partition rows by station over every core before a per-station Python step.

    The per-station fits are CPU-heavy while their input is small, so adaptive
    execution would otherwise coalesce the shuffle into a few tasks; an explicit
    partition count is kept as given.
    """
    parts = max(2, df.sparkSession.sparkContext.defaultParallelism * 2)
    return df.repartition(parts, "station_id")


def _mae(y: np.ndarray, p: np.ndarray) -> float | None:
    return float(np.abs(y - p).mean()) if len(y) else None


def train_boosted(featured: DataFrame, params: BoostParams | None = None,
                  features: Sequence[str] = FEATURES) -> DataFrame:
    """One boosted model per station with training rows; errors on both splits.

    ``featured`` has station_id, bikes, the ``features`` and ``is_train``.
    Returns station_id, n_train, n_test, train_mae, test_mae, can_predict
    (every row of the station scored to a finite number) and the model bytes.
    """
    ship_package(featured.sparkSession)
    params, features = params or BoostParams(), list(features)

    def per_station(pdf: pd.DataFrame) -> pd.DataFrame:
        train = pdf[pdf["is_train"]]
        test = pdf[~pdf["is_train"]]
        if train.empty:
            return pd.DataFrame(columns=["station_id", "n_train", "n_test", "train_mae", "test_mae",
                                         "can_predict", "model"])
        model = fit(train[features].to_numpy(np.float64), train["bikes"].to_numpy(np.float64), params)
        pred, is_train = model.predict(pdf[features].to_numpy(np.float64)), pdf["is_train"].to_numpy(bool)
        p_train, p_test = pred[is_train], pred[~is_train]
        finite = bool(np.isfinite(pred).all())
        return pd.DataFrame({"station_id": [int(pdf["station_id"].iloc[0])], "n_train": [len(train)],
                             "n_test": [len(test)], "train_mae": [_mae(train["bikes"].to_numpy(np.float64), p_train)],
                             "test_mae": [_mae(test["bikes"].to_numpy(np.float64), p_test) if len(test) else None],
                             "can_predict": [finite], "model": [model.to_bytes()]})

    cols = ["station_id", "bikes", "is_train", *features]
    return by_station(featured.select(*cols)).groupBy("station_id").applyInPandas(per_station, TRAINED_SCHEMA)


def score_boosted(featured_grid: DataFrame, models: DataFrame) -> DataFrame:
    """Predictions for every grid row of a station that has a model (cogrouped by station)."""
    ship_package(featured_grid.sparkSession)

    def per_station(grid: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        if grid.empty or model.empty:
            return pd.DataFrame(columns=["station_id", "ts", "bikes"])
        booster = Booster.from_bytes(model["model"].iloc[0])
        pred = booster.predict(grid[FEATURES].to_numpy(np.float64))
        return pd.DataFrame({"station_id": grid["station_id"].to_numpy(), "ts": grid["ts"], "bikes": pred})

    g = by_station(featured_grid.select("station_id", "ts", *FEATURES)).groupBy("station_id")
    m = by_station(models.select("station_id", "model")).groupBy("station_id")
    return g.cogroup(m).applyInPandas(per_station, SCORED_SCHEMA)


def constant_models(means: DataFrame) -> DataFrame:
    """Models that always predict ``train_mean``: run_id, station_id, model. They are stored and scored like any other."""
    ship_package(means.sparkSession)

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows["model"] = [constant(mean).to_bytes() for mean in rows.pop("train_mean")]
            yield rows

    return means.select("run_id", "station_id", "train_mean").mapInPandas(build, "run_id string, station_id bigint, model binary")


def stored_errors(featured: DataFrame, models: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Mean absolute error of each stored model over its station's rows: run_id, station_id, test_mae, can_predict.

    ``models`` has run_id, station_id and model. Every row is scored once, and
    ``can_predict`` says whether each gave a finite number; the error is that
    of the ``held_out`` rows, of all without it. A model that cannot be loaded
    or gives no finite number for some of these has a null error.
    """
    ship_package(featured.sparkSession)

    def per_station(rows: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        errors, finite = [], []
        x, y, measured = rows[FEATURES].to_numpy(np.float64), rows["bikes"].to_numpy(np.float64), rows["measured"].to_numpy(bool)
        for data in stored["model"]:
            try:
                pred = Booster.from_bytes(data).predict(x)
            except Exception:
                pred = np.full(len(x), np.nan)
            error = _mae(y[measured], pred[measured])
            errors.append(error if error is not None and np.isfinite(error) else None)
            finite.append(bool(len(x) and np.isfinite(pred).all()))
        return stored[["run_id", "station_id"]].assign(test_mae=pd.Series(errors, stored.index, dtype="float64"),
                                                       can_predict=pd.Series(finite, stored.index, dtype="bool"))

    measured = (F.lit(True) if held_out is None else held_out).alias("measured")
    r = by_station(featured.select("station_id", "bikes", measured, *FEATURES)).groupBy("station_id")
    m = by_station(models.select("run_id", "station_id", "model")).groupBy("station_id")
    return r.cogroup(m).applyInPandas(per_station, "run_id string, station_id bigint, test_mae double, can_predict boolean")


def prediction_check(featured: DataFrame, models: DataFrame) -> DataFrame:
    """Per station: rows to score, rows scored to a finite number, and whether all were.

    A model that fails to load or raises scores nothing for its station.
    """
    ship_package(featured.sparkSession)

    def per_station(rows: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        if rows.empty and model.empty:
            return pd.DataFrame(columns=["station_id", "n_rows", "n_scored", "can_predict"])
        sid = int((rows if not rows.empty else model)["station_id"].iloc[0])
        n = len(rows)
        try:
            booster = Booster.from_bytes(model["model"].iloc[0])
            pred = booster.predict(rows[FEATURES].to_numpy(np.float64))
            ok = int(np.isfinite(pred).sum())
        except Exception:
            ok = 0
        return pd.DataFrame({"station_id": [sid], "n_rows": [n], "n_scored": [ok],
                             "can_predict": [bool(ok == n and not model.empty)]})

    schema = "station_id bigint, n_rows bigint, n_scored bigint, can_predict boolean"
    r = by_station(featured.select("station_id", *FEATURES)).groupBy("station_id")
    m = by_station(models.select("station_id", "model")).groupBy("station_id")
    return r.cogroup(m).applyInPandas(per_station, schema)


def seasonal_forecast(gold: DataFrame, targets: list[datetime], params: SeasonalParams | None = None) -> DataFrame:
    """Trend-plus-seasonality forecast with an 80% interval per station and target time.

    ``targets`` is a short list of times; every station with at least two
    gold rows gets one row per target.
    """
    ship_package(gold.sparkSession)
    params = params or SeasonalParams()
    target_ts = pd.to_datetime([t.astimezone(timezone.utc).replace(tzinfo=None) for t in targets])
    target_t = np.array([t.timestamp() for t in targets], dtype=np.float64)

    def per_station(hist: pd.DataFrame) -> pd.DataFrame:
        if len(hist) < 2 or not len(target_t):
            return pd.DataFrame(columns=["station_id", "ds", "yhat", "yhat_lower", "yhat_upper"])
        yhat, lo, hi = fit_predict(hist["t"].to_numpy(np.float64), hist["bikes"].to_numpy(np.float64),
                                   target_t, params)
        return pd.DataFrame({"station_id": int(hist["station_id"].iloc[0]), "ds": target_ts,
                             "yhat": yhat, "yhat_lower": lo, "yhat_upper": hi})

    hist = gold.select("station_id", (F.unix_micros("ts") / F.lit(1e6)).alias("t"), "bikes")
    schema = "station_id bigint, ds timestamp, yhat double, yhat_lower double, yhat_upper double"
    return by_station(hist).groupBy("station_id").applyInPandas(per_station, schema)


RESCORED_SCHEMA = ("station_id bigint, alias string, version string, kind string, train_end timestamp, "
                   "n_train bigint, n_test bigint, test_mae double, stored_test_mae double")


def rescore(featured: DataFrame, contenders: DataFrame, common_cutoff: datetime,
            params: BoostParams | None = None) -> DataFrame:
    """Refit each contender as its kind up to its own cutoff (at most the common one) and score
    it on the rows after the common cutoff; cogrouped by station.
    """
    ship_package(featured.sparkSession)
    params = params or BoostParams()
    common_t = common_cutoff.timestamp()

    def per_station(rows: pd.DataFrame, cont: pd.DataFrame) -> pd.DataFrame:
        out = []
        for c in cont.itertuples(index=False):
            end_t = common_t if pd.isna(c.cutoff_t) else min(float(c.cutoff_t), common_t)
            train = rows[rows["t"] <= end_t]
            test = rows[rows["t"] > common_t]
            y_test = test["bikes"].to_numpy(np.float64)
            mae = None
            if len(train) and len(test):
                y = train["bikes"].to_numpy(np.float64)
                if c.kind == "baseline":
                    pred = np.full(len(test), y.mean())
                elif c.kind == "seasonal" and len(train) >= 2:
                    pred = fit_predict(train["t"].to_numpy(np.float64), y, test["t"].to_numpy(np.float64))[0]
                else:
                    model = fit(train[FEATURES].to_numpy(np.float64), y, params)
                    pred = model.predict(test[FEATURES].to_numpy(np.float64))
                mae = _mae(y_test, pred)
            out.append({"station_id": int(c.station_id), "alias": c.alias, "version": c.version, "kind": c.kind,
                        "train_end": pd.Timestamp(end_t, unit="s"), "n_train": len(train), "n_test": len(test),
                        "test_mae": mae, "stored_test_mae": c.stored_test_mae})
        return pd.DataFrame(out, columns=["station_id", "alias", "version", "kind", "train_end", "n_train",
                                          "n_test", "test_mae", "stored_test_mae"])

    r = featured.select("station_id", (F.unix_micros("ts") / F.lit(1e6)).alias("t"), "bikes", *FEATURES)
    c = contenders.select("station_id", "alias", "version", "kind",
                          (F.unix_micros("cutoff") / F.lit(1e6)).alias("cutoff_t"), "stored_test_mae")
    return (by_station(r).groupBy("station_id").cogroup(by_station(c).groupBy("station_id"))
            .applyInPandas(per_station, RESCORED_SCHEMA))


def stamp_predictions(scored: DataFrame, holders: DataFrame, scored_at: datetime) -> DataFrame:
    """Predictions with the serving version of each station and the scoring time.

    ``holders`` (station_id, version) is one row per station, the alias
    holders; values stay as predicted, neither rounded nor clipped.
    """
    return scored.join(holders.select("station_id", "version"), "station_id").select(
        "station_id", "ts", "bikes", F.col("version").alias("model_version"),
        F.lit(scored_at).cast("timestamp").alias("prediction_date"))
