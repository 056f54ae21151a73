"""Web-server log reports over parsed access-log and raw error-log lines.

File order is ``(log_file, line_no)``. "First n" reports use a distributed
``orderBy().limit()`` (each task keeps its own best n), and arg-max reports
sort the small aggregated table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from repolens.functions.columns import distinct_estimate
from repolens.sources.logs import parse_access_table, parse_requests_with_method

DEFAULT_NEEDLE = "File does not exist"


def log_search(error_log: DataFrame, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Error-log lines containing ``needle`` (case-sensitive), in file order."""
    return (
        error_log.where(F.col("line").contains(needle))
        .select("line_id", "log_file", "line_no", "line")
        .orderBy("log_file", "line_no")
    )


def log_first_requests(access_log: DataFrame, n: int = 3) -> DataFrame:
    """Request text of the first ``n`` lines whose parsed method is GET."""
    return (
        parse_requests_with_method(access_log, "GET")
        .select("log_file", "line_no", "request")
        .orderBy("log_file", "line_no")
        .limit(n)
    )


def post_requests(lines: DataFrame) -> DataFrame:
    """Parsed POST lines of raw access-log lines."""
    return parse_requests_with_method(lines, "POST")


def log_post_requests(access_log: DataFrame) -> DataFrame:
    """Every POST with its time (zone left off), client, path, status and size."""
    return post_requests(access_log).select(
        "line_id",
        F.substring_index("time_raw", " ", 1).alias("time"),
        "client",
        "path",
        "status",
        "size",
    )


def largest_post(lines: DataFrame) -> DataFrame:
    """The POST with the largest size (NULL as 0); ties to the greatest whole line."""
    return (
        post_requests(lines)
        .orderBy(F.desc(F.coalesce("size", F.lit(0))), F.desc("line"))
        .select("client", "path")
        .limit(1)
    )


def top_post_client(lines: DataFrame) -> DataFrame:
    """The client with most POSTs and the count; ties to the greatest client."""
    return (
        post_requests(lines)
        .groupBy("client")
        .agg(F.count(F.lit(1)).alias("requests"))
        .orderBy(F.desc("requests"), F.desc("client"))
        .select("requests", "client")
        .limit(1)
    )


def log_largest_response(access_log: DataFrame) -> DataFrame:
    """Client and path of the largest POST response."""
    return largest_post(access_log)


def log_top_client(access_log: DataFrame) -> DataFrame:
    """The busiest POST client and its request count."""
    return top_post_client(access_log)


def approx_daily_clients(access_log: DataFrame) -> DataFrame:
    """Requests and an estimate of distinct clients per UTC day.

    The HyperLogLog sketch keeps memory per day bounded however many
    requests a day has.
    """
    parsed = parse_access_table(access_log).where(F.col("ts").isNotNull() & F.col("client").isNotNull())
    return parsed.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        distinct_estimate(F.col("client")).alias("clients_estimate"),
    )




def access_log_daily_status(access_log: DataFrame) -> DataFrame:
    """Requests and response bytes per log file, UTC day and status class.

    The class is the status's hundreds digit followed by ``xx`` (``2xx``,
    ``4xx``) for statuses 100-599. A line whose time or status cannot be read
    keeps a NULL day or class, so the groups add up to every line. Missing
    sizes count as 0 bytes. Grouping is a partial aggregate, so one busy
    server and day is summed in every task before the shuffle.
    """
    parsed = parse_access_table(access_log)
    status_class = F.when(
        F.col("status").between(100, 599), F.concat((F.col("status") / 100).cast("int").cast("string"), F.lit("xx"))
    )
    return parsed.groupBy(
        "log_file", F.to_date("ts").alias("day"), status_class.alias("status_class")
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"),
    )

# The error-log phrase for a request whose file is missing on the server.
MISSING_FILE_PHRASE = "File does not exist: "


def error_log_missing_paths(errors: DataFrame) -> DataFrame:
    """Paths reported missing in parsed error-log messages, per path.

    The path is the message text after the first ``File does not exist: ``;
    when the phrase is wrapped in another message as ``(File does not exist:
    <dir>)`` the closing parenthesis is dropped. Per path: the number of
    reports, distinct clients, and the first and last report time. A path
    reported by a third of all lines is still counted map-side first: the
    distinct clients come from a (path, client) pre-aggregation.
    """
    phrase = MISSING_FILE_PHRASE
    at = f"instr(message, '{phrase}')"
    rest = f"substr(message, {at} + {len(phrase)})"
    path = F.expr(
        f"CASE WHEN substr(message, {at} - 1, 1) = '(' AND endswith({rest}, ')') "
        f"THEN substr({rest}, 1, length({rest}) - 1) ELSE {rest} END"
    )
    reports = errors.where(F.col("message").contains(phrase)).select("ts", "client", path.alias("path"))
    return (
        reports.where(F.col("path") != "")
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.count_distinct("client").alias("clients"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )

# DuckDB statements over views ``access_log`` and ``error_log``; the parse
# below restates the access-log rules with DuckDB string functions.
ACCESS_PARSED_SQL = r"""
WITH a AS (
  SELECT line_id, log_file, line_no, line,
         split_part(line, ' ', 1) AS client,
         strpos(line, '[') AS ob
  FROM access_log),
b AS (
  SELECT *, CASE WHEN ob > 0 AND strpos(substr(line, ob + 1), ']') > 0
                 THEN ob + strpos(substr(line, ob + 1), ']') ELSE 0 END AS cb
  FROM a),
c AS (
  SELECT *, CASE WHEN cb > 0 THEN substr(line, ob + 1, cb - ob - 1) END AS time_raw,
         CASE WHEN strpos(substr(line, cb + 1), '"') > 0 THEN cb + strpos(substr(line, cb + 1), '"') ELSE 0 END AS q1,
         CASE WHEN strpos(reverse(line), '"') > 0 THEN length(line) - strpos(reverse(line), '"') + 1 ELSE 0 END AS q2
  FROM b),
d AS (
  SELECT *, CASE WHEN q1 > 0 AND q2 > q1 THEN substr(line, q1 + 1, q2 - q1 - 1) END AS request,
         CASE WHEN q1 > 0 AND q2 > q1 THEN string_split_regex(trim(substr(line, q2 + 1)), ' +') END AS tail
  FROM c),
e AS (
  SELECT *, string_split(request, ' ') AS words FROM d)
SELECT line_id, log_file, line_no, line, client, time_raw,
       try_strptime(time_raw, '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC' AS ts,
       request,
       CASE WHEN len(words) >= 3 THEN words[1] END AS method,
       CASE WHEN len(words) >= 3 THEN substr(request, length(words[1]) + 2,
            length(request) - length(words[1]) - length(words[-1]) - 2) END AS path,
       CASE WHEN len(words) >= 3 THEN words[-1] END AS protocol,
       TRY_CAST(tail[1] AS INTEGER) AS status,
       TRY_CAST(tail[2] AS BIGINT) AS size
FROM e
"""

LOG_SEARCH_SQL = """
SELECT line_id, log_file, line_no, line FROM error_log
WHERE strpos(line, 'File does not exist') > 0 ORDER BY log_file, line_no
"""

PARSE_ACCESS_LOG_SQL = f"""
SELECT line_id, log_file, line_no, client, time_raw, ts, request, method, path, protocol, status, size
FROM ({ACCESS_PARSED_SQL})
"""

LOG_FIRST_REQUESTS_SQL = f"""
SELECT log_file, line_no, request FROM ({ACCESS_PARSED_SQL})
WHERE method = 'GET' ORDER BY log_file, line_no LIMIT 3
"""

LOG_POST_REQUESTS_SQL = f"""
SELECT line_id, split_part(time_raw, ' ', 1) AS time, client, path, status, size
FROM ({ACCESS_PARSED_SQL}) WHERE method = 'POST'
"""

LOG_LARGEST_RESPONSE_SQL = f"""
SELECT client, path FROM ({ACCESS_PARSED_SQL}) WHERE method = 'POST'
ORDER BY coalesce(size, 0) DESC, line DESC LIMIT 1
"""

LOG_TOP_CLIENT_SQL = f"""
SELECT count(*) AS requests, client FROM ({ACCESS_PARSED_SQL}) WHERE method = 'POST'
GROUP BY client ORDER BY requests DESC, client DESC LIMIT 1
"""

ACCESS_LOG_TO_CSV_SQL = f"""
SELECT line_id, concat_ws(',', {', '.join(
    "CASE WHEN v IS NULL THEN '-' WHEN regexp_matches(v, '[,\"\\r\\n]') THEN '\"' || replace(v, '\"', '\"\"') || '\"' ELSE v END".replace("v", f"CAST({c} AS VARCHAR)")
    for c in ("client", "split_part(time_raw, ' ', 1)", "method", "path", "status", "size"))}) AS csv
FROM ({ACCESS_PARSED_SQL})
"""

PARSE_ERROR_LOG_SQL = r"""
WITH e AS (
  SELECT line_id, log_file, line_no, line,
         '^\[(\w{3}) +(\w{3} +\d{1,2} \d{2}:\d{2}:\d{2} \d{4})\](?: \[([^\]]*)\])?(?: \[client ([^\]]*)\])?(?: (.*))?$' AS pat
  FROM error_log WHERE trim(line) <> ''),
p AS (
  SELECT *, CASE WHEN regexp_matches(line, pat)
                 THEN try_strptime(regexp_replace(regexp_extract(line, pat, 2), ' +', ' ', 'g'), '%b %d %H:%M:%S %Y') END AS ts
  FROM e)
SELECT line_id, log_file, line_no, ts,
       CASE WHEN ts IS NOT NULL AND regexp_matches(line, '^\[[^\]]*\] \[') THEN regexp_extract(line, pat, 3) END AS level,
       CASE WHEN ts IS NOT NULL AND regexp_matches(line, '^\[[^\]]*\] \[[^\]]*\] \[client ')
            THEN regexp_extract(line, pat, 4) END AS client,
       CASE WHEN ts IS NOT NULL THEN regexp_extract(line, pat, 5) ELSE line END AS message
FROM p
"""

ERROR_LOG_MISSING_PATHS_SQL = f"""
WITH p AS ({PARSE_ERROR_LOG_SQL}),
m AS (SELECT ts, client, message, strpos(message, 'File does not exist: ') AS hit
      FROM p WHERE strpos(message, 'File does not exist: ') > 0),
r AS (SELECT ts, client, message, hit, substr(message, hit + 21) AS rest FROM m),
q AS (SELECT ts, client,
             CASE WHEN substr(message, hit - 1, 1) = '(' AND ends_with(rest, ')')
                  THEN substr(rest, 1, length(rest) - 1) ELSE rest END AS path
      FROM r)
SELECT path, count(*) AS reports, count(DISTINCT client) AS clients,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM q WHERE path <> '' GROUP BY path
"""

ACCESS_LOG_DAILY_STATUS_SQL = f"""
SELECT log_file, CAST(ts AS DATE) AS day,
       CASE WHEN status BETWEEN 100 AND 599 THEN CAST(status // 100 AS VARCHAR) || 'xx' END AS status_class,
       count(*) AS requests, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes
FROM ({ACCESS_PARSED_SQL})
GROUP BY 1, 2, 3
"""
