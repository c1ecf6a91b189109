"""Requesting hourly weather from an external service inside Spark tasks.

The request table (one row per city and month window) is split into a bounded number of
partitions, which bounds the number of concurrent requests.  Each task calls the injected
``fetch`` function for its rows and emits the raw responses; parsing happens later from the
landed responses, so a retried task only repeats requests and never corrupts parsed data.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

RESPONSE_SCHEMA = ("request_id long, city_name string, latitude double, longitude double, "
                   "start_date date, end_date date, status int, body string, fetched_at timestamp_ntz")

# fetch(latitude, longitude, start_date, end_date) -> (http status, body text or None)
Fetch = Callable[[float, float, _dt.date, _dt.date], tuple[int, str | None]]


def request_table(windows: DataFrame) -> DataFrame:
    """Number the windows with a stable request id (city, coordinates, start date)."""
    from trailstar.operators.keys import assign_dense_keys

    keyed = assign_dense_keys(windows, ["city_name", "latitude", "longitude", "start_date"],
                              "request_id")
    return keyed.select("request_id", "city_name", "latitude", "longitude", "start_date", "end_date")


def fetch_responses(requests: DataFrame, fetch: Fetch, concurrency: int = 4,
                    per_second: float | None = None) -> DataFrame:
    """Call ``fetch`` once per request row; at most ``concurrency`` tasks run requests at once.

    With ``per_second``, each task keeps to its share of that many calls a second.
    """
    pause = concurrency / per_second if per_second else 0.0

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses, bodies, times = [], [], []
            for row in batch.itertuples(index=False):
                time.sleep(pause)
                try:
                    status, body = fetch(row.latitude, row.longitude, row.start_date, row.end_date)
                except Exception as err:  # a failed call is landed as a failed response
                    status, body = 599, str(err)
                statuses.append(int(status))
                bodies.append(body)
                times.append(pd.Timestamp.now("UTC").tz_localize(None))
            out = batch.copy()
            out["status"] = statuses
            out["body"] = bodies
            out["fetched_at"] = times
            yield out

    return requests.repartition(concurrency).mapInPandas(run, RESPONSE_SCHEMA)


def land_responses(responses: DataFrame, path: str) -> DataFrame:
    """Write raw responses before anything parses them, and return the landed table."""
    responses.write.mode("append").parquet(path)
    return responses.sparkSession.read.parquet(path)


def land_missing(windows: DataFrame, fetch: Fetch, path: str, per_second: float,
                 concurrency: int = 4, at_once: int = 500) -> int:
    """Request all ``windows`` that have no response in ``path`` yet and land the responses there.

    Responses are landed after every ``at_once`` requests, so a stop loses no more than these.
    Returns the number of requests made.
    """
    spark, made = windows.sparkSession, 0
    requests = request_table(windows).checkpoint(eager=True)
    requests.sparkSession.createDataFrame([], RESPONSE_SCHEMA).write.mode("append").parquet(path)
    while True:
        landed = spark.read.schema(RESPONSE_SCHEMA).parquet(path).select("request_id")
        left = requests.join(landed, "request_id", "left_anti").orderBy("request_id").limit(at_once)
        left = left.checkpoint(eager=True)
        count = left.count()
        if not count:
            return made
        land_responses(fetch_responses(left, fetch, concurrency, per_second), path)
        made += count


def http_fetch(base_url: str, timeout: float = 30.0) -> Fetch:
    """A fetch function for an hourly-weather HTTP API (temperature, precipitation, code)."""
    import json
    import urllib.error
    import urllib.parse
    import urllib.request

    def fetch(lat, lon, start, end):
        query = urllib.parse.urlencode({
            "latitude": lat, "longitude": lon, "start_date": str(start), "end_date": str(end),
            "hourly": "temperature_2m,precipitation,weathercode", "timezone": "GMT"})
        try:
            with urllib.request.urlopen(f"{base_url}?{query}", timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, json.dumps({"error": True, "reason": str(err.reason)})

    return fetch
