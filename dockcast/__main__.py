"""Run a daily job with spark-submit or ``python -m dockcast``.

    python -m dockcast ingest  --tables T --landing L [--ingestion-time ISO]
    python -m dockcast train   --tables T --calendar C [--now ISO] [--cutoff ISO] [--station ID ...] [--target prod]
                               [--force-promotion] [--force-baseline]
    python -m dockcast score   --tables T --calendar C [--now ISO]
    python -m dockcast monitor --tables T

All jobs work on the tables in the folder ``T``, each on what the others wrote.
``C`` is the Parquet table of public holidays. Locations are folders every
executor can reach; the session's ``spark.checkpoint.dir`` must name a shared
folder on a cluster.
"""

from __future__ import annotations

import argparse
import logging
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def _time(text: str | None) -> datetime | None:
    if not text:
        return None
    t = datetime.fromisoformat(text)
    return t if t.tzinfo else t.replace(tzinfo=timezone.utc)


def _arguments(argv: list[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="dockcast")
    jobs = parser.add_subparsers(dest="job", required=True)
    ingest = jobs.add_parser("ingest", help="landed snapshot files -> bronze, silver, gold")
    train = jobs.add_parser("train", help="baselines, boosted models, Challenger and Champion gates")
    score = jobs.add_parser("score", help="score the next 24 hours for every Champion and upsert them")
    monitor = jobs.add_parser("monitor", help="join actuals to predictions and compute quality")
    for job in (ingest, train, score, monitor):
        job.add_argument("--tables", required=True, help="folder of the tables that all jobs share")
    for job in (train, score):
        job.add_argument("--calendar", required=True, help="Parquet table of public holidays")
        job.add_argument("--now", help="time of the run, by default the current time")
    ingest.add_argument("--landing", required=True)
    ingest.add_argument("--ingestion-time")
    train.add_argument("--cutoff", default="", help="last training time, by default 14 days before the run")
    train.add_argument("--station", type=int, action="append", help="train only this station; may be repeated")
    train.add_argument("--target", default="prod")
    train.add_argument("--force-promotion", action="store_true")
    train.add_argument("--force-baseline", action="store_true", help="train baselines also where there is one")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    """Parse the job and its locations, then run it on the active Spark session."""
    args = _arguments(argv)
    from dockcast.plans import daily_jobs
    from dockcast.streaming.ingest import IngestionPaths, ingestion_run

    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"dockcast-{args.job}").getOrCreate()
    now = _time(getattr(args, "now", None)) or datetime.now(timezone.utc)
    tables = daily_jobs.JobTables(args.tables)
    if args.job == "ingest":
        names = ("bronze", "silver", "gold", "quarantine", "checkpoints")
        ingestion_run(spark, IngestionPaths(args.landing, *map(tables.path, names)), _time(args.ingestion_time),
                      local_names=args.landing.startswith(("/", "file:")))
    elif args.job == "train":
        daily_jobs.train(spark, spark.read.parquet(args.calendar), tables, now, args.cutoff, args.station, args.target,
                         args.force_promotion, args.force_baseline).show(truncate=False)
    elif args.job == "score":
        daily_jobs.score(spark, spark.read.parquet(args.calendar), tables, now)
    else:
        daily_jobs.monitor(spark, tables)


if __name__ == "__main__":
    main()
