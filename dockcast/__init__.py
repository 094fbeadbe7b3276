"""dockcast: station availability forecasting on Spark.

Ingests nested station snapshots and a flat readings feed, reduces them to a
10-minute series per station, derives calendar and nearest-station features,
trains and selects forecasters per station, scores them and monitors their
error. Every step is a DataFrame transformation keyed by station, so one
station or ten thousand run through the same plan.
"""

__all__ = ["settings"]
