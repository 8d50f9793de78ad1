"""Application-log jobs: daily counts, failure trails, recent records and sink routing.

Loggers are few and skewed, so per-logger work uses aggregates joined back
(the cut-off per logger) or ``row_number() <= n`` filters, which Spark turns
into a per-task group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import strip_all
from quarry.functions.levels import LEVELS, level_rank, normalized_level
from quarry.session import output_path
from quarry.sources.tables import read_table

# Sinks: (name, lowest level accepted, line layout).
SINKS = [("file", "DEBUG", "full"), ("console", "ERROR", "full"), ("daily", "DEBUG", "short")]
LEVEL_WIDTH = 8


def _logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "app_logs")


def log_level_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records and distinct loggers per (day, normalised level)."""
    return (_logs(spark, root).groupBy(F.to_date("ts").alias("day"), normalized_level("level").alias("level"))
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("logger").alias("loggers")))


LEVEL_SQL = """CASE WHEN upper(trim(level, ' \t\n\r')) IN ('DEBUG','INFO','WARNING','ERROR','CRITICAL')
     THEN upper(trim(level, ' \t\n\r'))
     WHEN upper(trim(level, ' \t\n\r')) = 'WARN' THEN 'WARNING'
     WHEN upper(trim(level, ' \t\n\r')) = 'FATAL' THEN 'CRITICAL' ELSE 'UNKNOWN' END"""

LOG_LEVEL_DAILY_COUNTS_SQL = f"""
SELECT ts::DATE AS day, {LEVEL_SQL} AS level, count(*)::BIGINT AS records,
       count(DISTINCT logger)::BIGINT AS loggers
FROM app_logs GROUP BY ALL
"""


def logs_until_first_error(spark: SparkSession, root: str) -> DataFrame:
    """Per logger, the records strictly before its first ERROR or CRITICAL record (all when none)."""
    logs = _logs(spark, root)
    severe = normalized_level("level").isin("ERROR", "CRITICAL")
    cuts = logs.filter(severe).groupBy("logger").agg(F.min("ts").alias("_cut"))
    return (logs.join(cuts, "logger", "left")
            .filter(F.col("_cut").isNull() | (F.col("ts") < F.col("_cut")))
            .select("logger", "ts", "level", "message"))


LOGS_UNTIL_FIRST_ERROR_SQL = f"""
WITH cuts AS (SELECT logger, min(ts) AS cut FROM app_logs WHERE {LEVEL_SQL} IN ('ERROR', 'CRITICAL')
              GROUP BY logger)
SELECT l.logger, l.ts, l.level, l.message FROM app_logs l LEFT JOIN cuts c USING (logger)
WHERE c.cut IS NULL OR l.ts < c.cut
"""


def last_logs_per_logger(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The newest ``n`` records of each logger, numbered by recency."""
    w = Window.partitionBy("logger").orderBy(F.col("ts").desc(), F.col("message").asc_nulls_last(),
                                             F.col("level").asc_nulls_last())
    return (_logs(spark, root).withColumn("recency", F.row_number().over(w))
            .filter(F.col("recency") <= n)
            .select("logger", F.col("recency").cast("int"), "ts", "level", "message"))


LAST_LOGS_PER_LOGGER_SQL = """
SELECT logger, recency::INT AS recency, ts, level, message FROM (
  SELECT *, row_number() OVER (PARTITION BY logger ORDER BY ts DESC, message ASC NULLS LAST,
                               level ASC NULLS LAST) AS recency FROM app_logs)
WHERE recency <= 5
"""


def sink_lines(logs: DataFrame, sinks=SINKS, recent_days: int | None = 7) -> DataFrame:
    """(sink, day, line) for every record and every sink whose minimum level it meets.

    Lines: 'yyyy-MM-dd HH:mm:ss | LEVEL    | logger | message' for full sinks,
    without the logger for short ones; a NULL message prints 'None'. The
    'daily' sink keeps only days from the latest record day minus
    ``recent_days`` to the latest day. Unknown levels reach no sink.
    """
    lvl = normalized_level("level")
    rows = logs.select(F.to_date("ts").alias("day"), lvl.alias("_level"), level_rank(lvl).alias("_rank"),
                       F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("_ts"), "logger",
                       F.coalesce("message", F.lit("None")).alias("_msg"))
    targets = F.array(*[F.struct(F.lit(name).alias("sink"), F.lit(LEVELS[lowest]).alias("lowest"),
                                 F.lit(layout).alias("layout")) for name, lowest, layout in sinks])
    routed = rows.filter(F.col("_rank").isNotNull()).select("*", F.inline(targets)).filter(
        F.col("_rank") >= F.col("lowest"))
    if recent_days is not None and any(name == "daily" for name, _, _ in sinks):
        latest = logs.agg(F.max(F.to_date("ts"))).scalar()
        routed = routed.filter((F.col("sink") != "daily") | (F.col("day") >= F.date_sub(latest, recent_days)))
    padded = F.rpad("_level", LEVEL_WIDTH, " ")
    line = F.when(F.col("layout") == "full", F.concat_ws(" | ", "_ts", padded, "logger", "_msg")).otherwise(
        F.concat_ws(" | ", "_ts", padded, "_msg"))
    return routed.select("sink", "day", line.alias("line"))


def route_logs(spark: SparkSession, root: str, out_dir: str | None = None, recent_days: int = 7) -> DataFrame:
    """Route records to sinks, write the lines in folders by sink and day, set unknown levels aside.

    The sink folders hold plain text log files (a traceback message spans
    several file lines); the returned rows are the routed records, one per
    (record, sink).
    """
    logs = _logs(spark, root)
    lines = sink_lines(logs, SINKS, recent_days)
    path = output_path(spark, out_dir, "routed_logs")
    lines.write.mode("errorifexists").partitionBy("sink", "day").text(path)
    unknown = logs.filter(normalized_level("level") == "UNKNOWN")
    unknown.write.mode("errorifexists").parquet(output_path(spark, out_dir, "unrouted_logs"))
    return lines


ROUTE_LOGS_SQL = f"""
WITH l AS (SELECT ts::DATE AS day, {LEVEL_SQL} AS lv, strftime(ts, '%Y-%m-%d %H:%M:%S') AS t, logger,
                  coalesce(message, 'None') AS msg FROM app_logs),
r AS (SELECT *, CASE lv WHEN 'DEBUG' THEN 10 WHEN 'INFO' THEN 20 WHEN 'WARNING' THEN 30 WHEN 'ERROR' THEN 40
                        WHEN 'CRITICAL' THEN 50 END AS rk FROM l),
latest AS (SELECT max(ts::DATE) AS d FROM app_logs)
SELECT 'file' AS sink, day, t || ' | ' || rpad(lv, 8, ' ') || ' | ' || logger || ' | ' || msg AS line
FROM r WHERE rk >= 10
UNION ALL
SELECT 'console', day, t || ' | ' || rpad(lv, 8, ' ') || ' | ' || logger || ' | ' || msg FROM r WHERE rk >= 40
UNION ALL
SELECT 'daily', day, t || ' | ' || rpad(lv, 8, ' ') || ' | ' || msg FROM r, latest
WHERE rk >= 10 AND day >= latest.d - INTERVAL 7 DAY
"""


NDJSON_ROUNDTRIP_SQL = "SELECT * FROM app_logs"

TEXT_REWRITE_SQL = """
SELECT replace(unnest(string_split(
  strftime(ts, '%Y-%m-%d %H:%M:%S.%f') || ' | ' || coalesce(level, '') || ' | ' || coalesce(logger, '') || ' | '
  || coalesce(message, ''), chr(10))), 'ERROR', 'ERR') AS line
FROM app_logs
"""

STREAM_ROUTE_LOGS_SQL = f"""
WITH r AS (SELECT ts::DATE AS day, {LEVEL_SQL} AS lv, strftime(ts, '%Y-%m-%d %H:%M:%S') AS t, logger,
                  coalesce(message, 'None') AS msg FROM app_logs)
SELECT 'file' AS sink, day, t || ' | ' || rpad(lv, 8, ' ') || ' | ' || logger || ' | ' || msg AS line
FROM r WHERE lv <> 'UNKNOWN'
UNION ALL
SELECT 'console', day, t || ' | ' || rpad(lv, 8, ' ') || ' | ' || logger || ' | ' || msg FROM r
WHERE lv IN ('ERROR', 'CRITICAL')
"""


# Latency written in messages as '<digits> ms'.
LATENCY_PATTERN = r"([0-9]+) ms"


def logger_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Latencies parsed from messages ('... 1524 ms'), per logger and day: count, median and 95th percentile.

    Groups are (logger, day), so each exact percentile holds one day of one
    logger's distinct latencies.
    """
    msg = F.col("message")
    latency = F.when(msg.rlike(LATENCY_PATTERN), F.regexp_extract(msg, LATENCY_PATTERN, 1).try_cast("long"))
    rows = _logs(spark, root).select("logger", F.to_date("ts").alias("day"), latency.alias("ms")).filter(
        F.col("ms").isNotNull())
    return rows.groupBy("logger", "day").agg(
        F.count(F.lit(1)).alias("requests"), F.median("ms").alias("p50_ms"),
        F.percentile("ms", F.lit(0.95)).alias("p95_ms"), F.max("ms").alias("max_ms"))


LOGGER_LATENCY_PERCENTILES_SQL = """
WITH r AS (SELECT logger, ts::DATE AS day, TRY_CAST(regexp_extract(message, '([0-9]+) ms', 1) AS BIGINT) AS ms
           FROM app_logs WHERE regexp_matches(message, '([0-9]+) ms'))
SELECT logger, day, count(*)::BIGINT AS requests, quantile_cont(ms, 0.5) AS p50_ms,
       quantile_cont(ms, 0.95) AS p95_ms, max(ms) AS max_ms
FROM r WHERE ms IS NOT NULL GROUP BY ALL
"""


def log_duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    """Log records written more than once (identical in every column), with how many copies exist."""
    logs = _logs(spark, root)
    return (logs.groupBy(*logs.columns).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


LOG_DUPLICATE_RECORDS_SQL = """
SELECT ts, level, logger, message, ingested_at, count(*)::BIGINT AS copies FROM app_logs
GROUP BY ALL HAVING count(*) > 1
"""


def late_log_records(spark: SparkSession, root: str, threshold_minutes: int = 60) -> DataFrame:
    """Per logger and event day: records ingested more than ``threshold_minutes`` after their event time.

    Gives the number of late records, the share of the day's records that
    were late and the largest delay in seconds.
    """
    delay = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("ingested_at")) / 1_000_000
    rows = _logs(spark, root).select("logger", F.to_date("ts").alias("day"), delay.alias("_delay"))
    late = F.col("_delay") > threshold_minutes * 60
    return rows.groupBy("logger", "day").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(late).cast("long").alias("late_records"),
        (F.count_if(late) / F.count(F.lit(1))).alias("late_share"),
        F.max("_delay").alias("max_delay_seconds"))


LATE_LOG_RECORDS_SQL = """
SELECT logger, ts::DATE AS day, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE (epoch_us(ingested_at) - epoch_us(ts)) / 1e6 > 3600)::BIGINT AS late_records,
       count(*) FILTER (WHERE (epoch_us(ingested_at) - epoch_us(ts)) / 1e6 > 3600) / count(*) AS late_share,
       max((epoch_us(ingested_at) - epoch_us(ts)) / 1e6) AS max_delay_seconds
FROM app_logs GROUP BY ALL
"""


def log_error_incidents(spark: SparkSession, root: str, gap_minutes: int = 10) -> DataFrame:
    """Errors of a logger that follow one another by at most ``gap_minutes``, as one incident.

    Errors within one stretch of that length always belong together, so they
    are aggregated first. Only these stretches are put in order, and their number
    depends on the time covered, not on the number of errors.
    """
    gap = gap_minutes * 60_000_000
    errors = _logs(spark, root).distinct().select("logger", "ts", "message", normalized_level("level").alias("level")).filter(
        F.col("level").isin("ERROR", "CRITICAL"))
    last_line = F.element_at(F.split(strip_all("message"), "\n"), -1)
    exception = F.when(F.contains("message", F.lit("Traceback (most recent call last):")),
                       strip_all(F.substring_index(last_line, ":", 1)))
    at = F.unix_micros(F.col("ts").cast("timestamp"))
    stretches = errors.groupBy("logger", F.floor(at / gap).alias("stretch")).agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.min(at).alias("first"), F.max(at).alias("last"),
        F.count(F.lit(1)).alias("errors"), F.bool_or(F.col("level") == "CRITICAL").alias("critical"),
        F.collect_set(exception).alias("exceptions"))
    in_order = Window.partitionBy("logger").orderBy("stretch")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap, F.lit(True))
    numbered = stretches.withColumn("starts", starts.cast("int")).withColumn("incident", F.sum("starts").over(in_order))
    return numbered.groupBy("logger", "incident").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("errors").alias("errors"),
        F.bool_or("critical").alias("critical"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("exceptions")))).alias("exceptions")).drop("incident")


LOG_ERROR_INCIDENTS_SQL = f"""
WITH e AS (SELECT logger, ts, {LEVEL_SQL} AS level,
                  CASE WHEN contains(message, 'Traceback (most recent call last):')
                       THEN trim(split_part(string_split(trim(message, ' \t\n\r'), chr(10))[-1], ':', 1), ' \t\n\r') END AS x
           FROM (SELECT DISTINCT * FROM app_logs) WHERE {LEVEL_SQL} IN ('ERROR', 'CRITICAL')),
n AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY logger ORDER BY ts) > INTERVAL 10 MINUTE, true) AS starts FROM e),
i AS (SELECT *, sum(starts::INT) OVER (PARTITION BY logger ORDER BY ts RANGE UNBOUNDED PRECEDING) AS incident FROM n)
SELECT logger, min(ts) AS started_at, max(ts) AS ended_at, count(*)::BIGINT AS errors, bool_or(level = 'CRITICAL') AS critical,
       coalesce(list_sort(list(DISTINCT x) FILTER (x IS NOT NULL)), []) AS exceptions
FROM i GROUP BY logger, incident
"""
