"""Visits of web clients: their requests, separated by idle time.

Time is cut into slots as long as the idle time. Requests of one client in one slot always
belong to the same visit, so they are aggregated before any shuffle, however many there are. Only
slots are then put in order to find the gaps: at most one row per client and idle time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from repolens.operators.logs import ACCESS_PARSED_SQL
from repolens.sources.logs import parse_access_log

IDLE_TIME = dt.timedelta(minutes=30)


def client_visits(access_log: DataFrame, idle: dt.timedelta = IDLE_TIME) -> DataFrame:
    """One row per visit over all log files: when, how many requests, bytes and errors, first and last path.

    A visit ends when the client's next request comes more than ``idle`` later. Lines without a readable client
    or time are skipped.
    """
    width = idle // dt.timedelta(microseconds=1)
    if width <= 0:
        raise ValueError("the idle time must be positive")
    requests = parse_access_log(access_log).where("client IS NOT NULL AND ts IS NOT NULL")
    at = F.unix_micros("ts")
    order, page = F.struct("ts", "line_id"), F.struct("ts", "line_id", "path")
    slots = requests.groupBy("client", F.floor(at / width).alias("slot")).agg(
        F.min_by(page, order).alias("entry"), F.max_by(page, order).alias("exit"), F.count(F.lit(1)).alias("requests"),
        F.sum(F.coalesce("size", F.lit(0))).alias("bytes"), F.count(F.when(F.col("status") >= 400, 1)).alias("errors"),
    )
    by_time = Window.partitionBy("client").orderBy("slot")
    gap = F.unix_micros("entry.ts") - F.unix_micros(F.lag("exit.ts").over(by_time))
    slots = slots.withColumn("starts", F.coalesce(gap > width, F.lit(False)).cast("int"))
    slots = slots.withColumn("visit", F.sum("starts").over(by_time))
    return slots.groupBy("client", "visit").agg(
        F.min_by("entry", "slot").alias("entry"), F.max_by("exit", "slot").alias("exit"),
        *[F.sum(name).alias(name) for name in ("requests", "bytes", "errors")],
    ).select(
        "client", F.col("entry.ts").alias("start_ts"), F.col("exit.ts").alias("end_ts"), "requests", "bytes", "errors",
        F.col("entry.path").alias("entry_path"), F.col("exit.path").alias("exit_path"),
    )


# A DuckDB statement of the same result over a view named ``access_log``.
CLIENT_VISITS_SQL = f"""
WITH r AS (SELECT * FROM ({ACCESS_PARSED_SQL}) WHERE client IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY client ORDER BY ts, line_id) > INTERVAL 30 MINUTES, false) AS starts FROM r),
v AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY client ORDER BY ts, line_id) AS visit FROM g)
SELECT client, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS requests, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes,
       count(*) FILTER (status >= 400) AS errors,
       first(path ORDER BY ts, line_id) AS entry_path, last(path ORDER BY ts, line_id) AS exit_path
FROM v GROUP BY client, visit
"""
