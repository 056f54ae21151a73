"""Parsing raw web-server log lines into typed columns.

Parsing is positional string work (``instr``, ``substring``, ``split``,
``try_to_timestamp``), so it runs as generated JVM code next to the scan.
Malformed parts become NULL; no line is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

ACCESS_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
# Error-log time without its weekday, after runs of spaces are collapsed.
ERROR_TIME_FORMAT = "MMM d HH:mm:ss yyyy"


def parse_access_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Common Log Format lines → client, time, request, method, path, protocol, status, size.

    client is the text before the first space; time_raw the text between the
    first ``[`` and the next ``]``; request the text between the first quote
    after the time and the last quote of the line. A request of at least three
    space-separated words gives method (first), protocol (last) and path (the
    text between). Status and size follow the closing quote; ``-`` or junk
    gives NULL. Other columns of ``lines`` are kept.
    """
    line = f"`{line_col}`"
    staged = lines.withColumns(
        {
            "_ob": F.expr(f"instr({line}, '[')"),
            # Position of the last quote (0 without one): the text after it is
            # cut off the end, which avoids copying the line in reverse.
            "_q2": F.expr(f"length({line}) - length(substring_index({line}, '\"', -1))"),
        }
    ).withColumn("_cb", F.expr(f"CASE WHEN _ob > 0 THEN locate(']', {line}, _ob + 1) ELSE 0 END"))
    staged = staged.withColumn("_q1", F.expr(f"locate('\"', {line}, _cb + 1)"))
    has_request = "(_q1 > 0 AND _q2 > _q1)"
    staged = staged.withColumns(
        {
            "client": F.expr(f"substring_index({line}, ' ', 1)"),
            "time_raw": F.expr(f"CASE WHEN _cb > 0 THEN substring({line}, _ob + 1, _cb - _ob - 1) END"),
            "request": F.expr(f"CASE WHEN {has_request} THEN substring({line}, _q1 + 1, _q2 - _q1 - 1) END"),
            "_tail": F.expr(f"CASE WHEN {has_request} THEN split(trim(substring({line}, _q2 + 1)), ' +') END"),
        }
    ).withColumn("_words", F.split(F.col("request"), " "))
    three = "size(_words) >= 3"
    return staged.withColumns(
        {
            "ts": F.try_to_timestamp(F.col("time_raw"), F.lit(ACCESS_TIME_FORMAT)),
            "method": F.expr(f"CASE WHEN {three} THEN _words[0] END"),
            "path": F.expr(
                f"CASE WHEN {three} THEN substring(request, length(_words[0]) + 2, "
                "length(request) - length(_words[0]) - length(element_at(_words, -1)) - 2) END"
            ),
            "protocol": F.expr(f"CASE WHEN {three} THEN element_at(_words, -1) END"),
            "status": F.get(F.col("_tail"), 0).try_cast("int"),
            "size": F.get(F.col("_tail"), 1).try_cast("bigint"),
        }
    ).drop("_ob", "_cb", "_q1", "_q2", "_tail", "_words")


def parse_requests_with_method(lines: DataFrame, method: str, line_col: str = "line") -> DataFrame:
    """Parsed access-log lines whose method is exactly ``method``.

    A line can only have that method if its text contains it, so that cheap
    substring test runs first and the full parse (which Spark evaluates both
    in the filter and in the projection) only sees candidate lines.
    """
    candidates = lines.where(F.col(line_col).contains(method))
    return parse_access_log(candidates, line_col).where(F.col("method") == method)


ACCESS_COLUMNS = (
    "line_id",
    "log_file",
    "line_no",
    "client",
    "time_raw",
    "ts",
    "request",
    "method",
    "path",
    "protocol",
    "status",
    "size",
)


def parse_access_table(access_log: DataFrame) -> DataFrame:
    """The stored access-log table parsed, one row per line, with its file position."""
    return parse_access_log(access_log).select(*ACCESS_COLUMNS)


def _csv_field(value: Column) -> Column:
    """A CSV field: ``-`` for NULL; quoted with doubled quotes when it holds , " or a line break."""
    text = value.cast("string")
    needs_quotes = text.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("-")).when(needs_quotes, quoted).otherwise(text)


def access_csv_record(parsed: DataFrame) -> Column:
    """Client,Time,Type,Path,Status,Size with the time's zone left off."""
    fields = [
        F.col("client"),
        F.substring_index(F.col("time_raw"), " ", 1),
        F.col("method"),
        F.col("path"),
        F.col("status"),
        F.col("size"),
    ]
    return F.concat_ws(",", *[_csv_field(f) for f in fields])


def access_log_to_csv(access_log: DataFrame) -> DataFrame:
    """Every access-log line as a headerless CSV record → ``(line_id, csv)``."""
    parsed = parse_access_log(access_log)
    return parsed.select("line_id", access_csv_record(parsed).alias("csv"))


def write_access_csv(access_log: DataFrame, out_path: str) -> None:
    """Write the CSV records as text files in (log_file, line_no) order.

    A global sort range-partitions the lines, so part files follow file order
    and no single task holds a whole log.
    """
    parsed = parse_access_log(access_log)
    (
        parsed.select("log_file", "line_no", access_csv_record(parsed).alias("csv"))
        .orderBy("log_file", "line_no")
        .select("csv")
        .write.mode("errorifexists")
        .text(out_path)
    )


def parse_error_log(error_log: DataFrame, line_col: str = "line") -> DataFrame:
    """Error-log lines → time, level, client and message; blank lines are skipped.

    ``[Www Mmm d HH:mm:ss yyyy] [level] [client addr] message``: the time is
    read as UTC wall time (the day may be space-padded), the client part is
    optional, and the message is the rest after the last bracket and one space.
    A line without a readable leading time keeps NULL time, level and client
    and the whole line as message.
    """
    line = F.col(line_col)
    pattern = r"(?s)\A\[(\w{3}) +(\w{3} +\d{1,2} \d{2}:\d{2}:\d{2} \d{4})\](?: \[([^\]]*)\])?(?: \[client ([^\]]*)\])?(?: (.*))?\z"
    matched = line.rlike(pattern)
    raw_time = F.regexp_replace(F.regexp_extract(line, pattern, 2), " +", " ")
    ts = F.when(matched, F.try_to_timestamp(raw_time, F.lit(ERROR_TIME_FORMAT)))
    parsed_ok = ts.isNotNull()

    def group(i: int) -> Column:
        return F.when(parsed_ok & matched, F.regexp_extract(line, pattern, i))

    has_level = line.rlike(r"^\[[^\]]*\] \[")
    has_client = line.rlike(r"^\[[^\]]*\] \[[^\]]*\] \[client ")
    rows = error_log.where(F.trim(line) != "")
    return rows.withColumns(
        {
            "ts": ts,
            "level": F.when(parsed_ok & has_level, group(3)),
            "client": F.when(parsed_ok & has_client, group(4)),
            "message": F.when(parsed_ok, group(5)).otherwise(line),
        }
    )


def parse_error_table(error_log: DataFrame) -> DataFrame:
    """The stored error-log table parsed, blank lines skipped."""
    return parse_error_log(error_log).select("line_id", "log_file", "line_no", "ts", "level", "client", "message")
