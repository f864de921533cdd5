"""Reference SQL (DuckDB dialect) stating what the batch jobs compute.

Each constant is a complete query over the stored tables registered as views
under their own names (``sensor_messages``, ``export_lines``,
``reading_archive``, ``events``).  The tests run them with DuckDB on small
tables and compare the results with the Spark jobs.  They restate the rules
row by row (split, cast, sort, fold) without any of the engine's planning.
"""

# --- shared pieces ---------------------------------------------------------

# A JVM floating-point literal after trimming characters up to U+0020.
_TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_DOUBLE_RE = r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)"


def _strict_double(x: str) -> str:
    t = _TRIM.format(x=x)
    return (
        f"CASE WHEN regexp_full_match({t}, '{_DOUBLE_RE}') "
        f"THEN TRY_CAST(regexp_replace({t}, '[fFdD]$', '') AS DOUBLE) END"
    )


def _strict_long(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"


PARSED_MESSAGES_CTE = f"""
msg_fields AS (
  SELECT *, string_split(regexp_replace(payload, ',+$', ''), ',') AS f FROM sensor_messages
),
parsed_all AS (
  SELECT seq, queue, correlation_id, redelivered, payload, arrival_time,
         CASE WHEN len(f) >= 3 THEN f[1] END AS urn,
         CASE WHEN len(f) >= 3 THEN COALESCE({_strict_double('f[2]')}, 0.0) END AS value,
         CASE WHEN len(f) >= 3 THEN COALESCE({_strict_long('f[3]')}, 0) END AS ts_ms,
         CASE WHEN len(f) < 3 THEN 'too_few_fields' END AS parse_error
  FROM msg_fields
),
parsed AS (SELECT * FROM parsed_all WHERE parse_error IS NULL)"""

DEDUPED_MESSAGES_CTE = """
deduped AS (
  SELECT * FROM sensor_messages m
  WHERE correlation_id IS NULL
     OR seq = (SELECT min(seq) FROM sensor_messages x WHERE x.correlation_id = m.correlation_id)
)"""

CSV_LINES_CTE = f"""
csv_clean AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(line, '^\ufeff', ''), '\r$', '') AS clean
  FROM export_lines
),
csv_fields AS (SELECT *, string_split(clean, ',') AS f FROM csv_clean),
csv_typed AS (
  SELECT *, {_strict_long('f[2]')} AS ts, {_strict_double('f[3]')} AS v FROM csv_fields
),
csv_classified AS (
  SELECT *, CASE WHEN clean = '' THEN 'empty'
                 WHEN len(f) >= 3 AND ts IS NOT NULL AND v IS NOT NULL THEN 'good'
                 ELSE 'bad' END AS state
  FROM csv_typed
),
csv_readings AS (
  SELECT file_name, line_no, f[1] AS urn, ts AS ts_ms, v AS value FROM csv_classified WHERE state = 'good'
)"""

EVENT_READINGS_CTE = """
ev AS (
  SELECT event_id, event_type AS urn, value, epoch_us(ts) // 1000 AS ts_ms FROM events
),
event_readings AS (
  SELECT *, (ts_ms + CASE WHEN event_id % 10 = 0 THEN 7200000 ELSE 0 END - 1704067200000) * 1000000 + event_id AS seq
  FROM ev
)"""


def _fold(value: str, order: str) -> str:
    return f"list_reduce(list({value} ORDER BY {order}), lambda a, x: (a + x) / 2)"


def _int_mean_sum(value: str, order: str) -> str:
    step = (
        "CAST(CASE WHEN isnan(a + x) THEN 0 ELSE greatest(-2147483648.0, least(2147483647.0, trunc(a + x))) END AS DOUBLE)"
    )
    return f"list_reduce(list_prepend(0.0, list({value} ORDER BY {order})), lambda a, x: {step})"


def _watermarked(source: str) -> str:
    return f"SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM {source}"


def _status(width: int, lateness: int) -> str:
    start = f"(ts_ms - (((ts_ms % {width}) + {width}) % {width}))"
    return (
        f"CASE WHEN ts_ms IS NULL THEN 'dropped' WHEN wm IS NULL OR wm < {start} + {width - 1} THEN 'on_time' "
        f"WHEN wm < {start} + {width - 1} + {lateness} THEN 'late' ELSE 'dropped' END"
    )


def _slot(ts: str = "ts_ms", width: int = 60000) -> str:
    return f"({ts} - ((({ts} % {width}) + {width}) % {width}))"


# --- broker deliveries -----------------------------------------------------

PARSE_MESSAGES_SQL = f"""WITH {PARSED_MESSAGES_CTE}
SELECT seq, queue, correlation_id, urn, value, ts_ms, parse_error FROM parsed_all"""

MESSAGE_QUARANTINE_SQL = f"""WITH {PARSED_MESSAGES_CTE}
SELECT seq, queue, correlation_id, redelivered, payload, arrival_time, parse_error AS reason
FROM parsed_all WHERE parse_error IS NOT NULL"""

DEDUPE_MESSAGES_SQL = f"""WITH {DEDUPED_MESSAGES_CTE}
SELECT seq, queue, correlation_id, redelivered, payload, arrival_time FROM deduped"""

DELIVERY_QUALITY_BY_QUEUE_SQL = f"""WITH {PARSED_MESSAGES_CTE},
firsts AS (SELECT correlation_id, min(seq) AS s FROM sensor_messages WHERE correlation_id IS NOT NULL GROUP BY 1)
SELECT queue,
       count(*) AS messages,
       count(*) FILTER (WHERE redelivered) AS flagged_redelivered,
       count(*) FILTER (WHERE p.correlation_id IS NULL) AS missing_id,
       count(*) FILTER (WHERE p.correlation_id IS NOT NULL AND p.seq > fi.s) AS duplicate_id,
       count(*) FILTER (WHERE parse_error IS NULL) AS parsed,
       count(*) FILTER (WHERE parse_error IS NOT NULL) AS quarantined,
       count(*) FILTER (WHERE parse_error IS NULL AND ts_ms = 0) AS zero_ts,
       count(*) FILTER (WHERE parse_error IS NULL AND value = 0.0) AS zero_value
FROM parsed_all p LEFT JOIN firsts fi ON p.correlation_id = fi.correlation_id
GROUP BY queue"""

MESSAGE_PROFILE_COUNTS_SQL = f"""WITH {PARSED_MESSAGES_CTE}
SELECT count(DISTINCT urn) AS devices, count(DISTINCT {_slot()}) AS slots,
       count(DISTINCT (urn, {_slot()})) AS device_slots FROM parsed"""

DEVICE_CLOCK_OFFSET_SQL = f"""WITH {PARSED_MESSAGES_CTE},
d AS (SELECT urn, ts_ms, epoch_us(arrival_time) // 1000 - ts_ms AS delay FROM parsed)
SELECT urn, count(*) AS n, quantile_disc(delay, 0.5) AS median_delay,
       count(*) FILTER (WHERE delay < 0) AS future,
       count(*) FILTER (WHERE ts_ms < 1577836800000) AS ancient
FROM d GROUP BY urn"""

TOP_DEVICES_BY_READINGS_SQL = f"""WITH {DEDUPED_MESSAGES_CTE},
msg_fields AS (SELECT *, string_split(regexp_replace(payload, ',+$', ''), ',') AS f FROM deduped),
c AS (SELECT f[1] AS urn, count(*) AS readings FROM msg_fields WHERE len(f) >= 3 GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY readings DESC, urn) AS INTEGER) AS rank, urn, readings
FROM c ORDER BY readings DESC, urn LIMIT 20"""

QUEUE_MINUTE_THROUGHPUT_SQL = f"""WITH {PARSED_MESSAGES_CTE}
SELECT queue, date_trunc('minute', arrival_time) AS minute, count(*) AS messages,
       sum(octet_length(encode(payload))) AS bytes,
       count(*) FILTER (WHERE parse_error IS NOT NULL) AS quarantined
FROM parsed_all GROUP BY 1, 2"""

RETRANSMISSION_REPORT_SQL = f"""WITH {PARSED_MESSAGES_CTE},
firsts AS (SELECT correlation_id, min(seq) AS s FROM sensor_messages WHERE correlation_id IS NOT NULL GROUP BY 1),
flagged AS (
  SELECT p.urn, p.payload, p.correlation_id IS NOT NULL AND p.seq > fi.s AS repeat
  FROM parsed p LEFT JOIN firsts fi ON p.correlation_id = fi.correlation_id
)
SELECT urn, count(*) AS messages, count(*) FILTER (WHERE repeat) AS id_repeats,
       count(*) FILTER (WHERE NOT repeat) - count(DISTINCT payload) FILTER (WHERE NOT repeat) AS payload_repeats
FROM flagged GROUP BY urn"""

STALE_DEVICES_SQL = f"""WITH {PARSED_MESSAGES_CTE},
last AS (SELECT urn, max(ts_ms) AS last_ts FROM parsed WHERE ts_ms > 0 GROUP BY 1),
t AS (SELECT max(last_ts) AS t FROM last)
SELECT urn, last_ts, t - last_ts AS behind_ms FROM last, t WHERE last_ts < t - 86400000"""

READING_WATERMARKS_SQL = f"""WITH {PARSED_MESSAGES_CTE}
SELECT seq, urn, ts_ms, wm FROM ({_watermarked('parsed')})"""


def _late_status_sql(lateness: int) -> str:
    return f"""WITH {PARSED_MESSAGES_CTE}
SELECT seq, urn, ts_ms, {_slot('ts_ms', 300000)} AS window_start, wm, {_status(300000, lateness)} AS status
FROM ({_watermarked('parsed')})"""


LATE_DATA_STATUS_SQL = _late_status_sql(864000000000)
LATE_DATA_STATUS_SHORT_SQL = _late_status_sql(5400000)

LATE_DATA_COUNTS_SQL = f"""WITH {PARSED_MESSAGES_CTE},
s AS (SELECT queue, {_status(300000, 5400000)} AS status FROM ({_watermarked('parsed')}))
SELECT queue, count(*) FILTER (WHERE status = 'on_time') AS on_time,
       count(*) FILTER (WHERE status = 'late') AS late,
       count(*) FILTER (WHERE status = 'dropped') AS dropped, count(*) AS total
FROM s GROUP BY queue"""

# --- stored readings -------------------------------------------------------

DEDUPE_ARCHIVE_SQL = """SELECT * FROM reading_archive r
WHERE correlation_id IS NULL
   OR seq = (SELECT min(seq) FROM reading_archive x WHERE x.correlation_id = r.correlation_id)"""

FLOOR_TIMESTAMP_SQL = f"""SELECT seq, ts_ms,
  {_slot()} - (((({_slot()} // 60000) % 60) + 60) % 60 % 2) * 60000 AS floored
FROM reading_archive"""

FLOOR_TIMESTAMP_ZONED_SQL = f"""SELECT seq, ts_ms,
  {_slot()} - (extract(minute FROM timezone('America/St_Johns', make_timestamptz(ts_ms * 1000))) % 7) * 60000 AS floored
FROM reading_archive"""

ARCHIVE_WINDOW_AVERAGE_SQL = f"""SELECT urn, make_timestamp({_slot('ts_ms', 300000)} * 1000) AS window_start,
       {_fold('value', 'seq')} AS value, min(ts_ms) AS ts_ms, count(*) AS n
FROM reading_archive GROUP BY urn, {_slot('ts_ms', 300000)}"""

ARCHIVE_WINDOW_INT_MEAN_SQL = f"""SELECT urn, make_timestamp({_slot('ts_ms', 300000)} * 1000) AS window_start,
       CAST(trunc({_int_mean_sum('value', 'seq')} / count(*)) AS DOUBLE) AS value,
       arg_min(ts_ms, seq) AS ts_ms, count(*) AS n
FROM reading_archive GROUP BY urn, {_slot('ts_ms', 300000)}"""

ARCHIVE_PROFILE_COUNTS_SQL = f"""SELECT count(DISTINCT urn) AS devices, count(DISTINCT {_slot()}) AS slots,
       count(DISTINCT (urn, {_slot()})) AS device_slots FROM reading_archive"""

ARCHIVE_ARRIVAL_WINDOW_AVERAGE_SQL = """SELECT urn,
       make_timestamp(epoch_us(arrival_time) - epoch_us(arrival_time) % 10000000) AS window_start,
       list_reduce(list(value ORDER BY seq), lambda a, x: (a + x) / 2) AS value, min(ts_ms) AS ts_ms, count(*) AS n
FROM reading_archive GROUP BY urn, epoch_us(arrival_time) - epoch_us(arrival_time) % 10000000"""

ARCHIVE_EVENT_WINDOW_AVERAGE_SQL = f"""WITH w AS ({_watermarked('reading_archive')}),
kept AS (SELECT * FROM w WHERE {_status(300000, 864000000000)} <> 'dropped')
SELECT urn, {_slot('ts_ms', 300000)} AS ts_ms, {_fold('value', 'seq')} AS value, count(*) AS n
FROM kept GROUP BY urn, {_slot('ts_ms', 300000)}"""

READING_QUALITY_BY_DEVICE_SQL = """SELECT urn, count(*) AS n,
       count(*) FILTER (WHERE isnan(value)) AS nan_values,
       count(*) FILTER (WHERE isinf(value)) AS infinite_values,
       count(*) FILTER (WHERE value = 0.0) AS zero_values,
       count(*) FILTER (WHERE ts_ms = 0) AS zero_ts,
       count(*) FILTER (WHERE ts_ms BETWEEN 1 AND 99999999999) AS early_ts
FROM reading_archive GROUP BY urn"""

DEVICE_GAPS_SQL = f"""WITH kept AS ({DEDUPE_ARCHIVE_SQL}),
t AS (SELECT DISTINCT urn, ts_ms FROM kept WHERE ts_ms > 0),
g AS (SELECT urn, lag(ts_ms) OVER (PARTITION BY urn ORDER BY ts_ms) AS gap_start, ts_ms AS gap_end FROM t)
SELECT urn, gap_start, gap_end, gap_end - gap_start AS gap_ms FROM g WHERE gap_end - gap_start > 3600000"""

# --- batch CSV lines --------------------------------------------------------

CSV_INGEST_SQL = f"""WITH {CSV_LINES_CTE}
SELECT file_name, line_no, urn, ts_ms, value FROM csv_readings"""

CSV_QUARANTINE_SQL = f"""WITH {CSV_LINES_CTE}
SELECT file_name, line_no, line FROM csv_classified WHERE state = 'bad'"""

BATCH_PROFILE_COUNTS_SQL = f"""WITH {CSV_LINES_CTE}
SELECT count(DISTINCT urn) AS devices, count(DISTINCT {_slot()}) AS slots,
       count(DISTINCT (urn, {_slot()})) AS device_slots FROM csv_readings"""

BATCH_PROFILE_PRINTED_LINES_SQL = f"""WITH {CSV_LINES_CTE},
s AS (SELECT DISTINCT urn, {_slot()} AS slot FROM csv_readings)
SELECT urn, slot, 'SensorData{{urn=''' || urn || ''', value=0.0, time=' ||
       strftime(make_timestamp(slot * 1000), '%a %b %d %H:%M:%S UTC %Y') || '}}' AS line
FROM s"""

CSV_WINDOW_AVERAGE_SQL = f"""WITH {CSV_LINES_CTE}
SELECT urn, {_slot('ts_ms', 300000)} AS ts_ms,
       list_reduce(list(value ORDER BY file_name, line_no), lambda a, x: (a + x) / 2) AS value, count(*) AS n
FROM csv_readings GROUP BY urn, {_slot('ts_ms', 300000)}"""

# --- shared events table ----------------------------------------------------

EVENTS_WINDOW_AVERAGE_SQL = f"""WITH {EVENT_READINGS_CTE}
SELECT urn, {_slot('ts_ms', 300000)} AS ts_ms, {_fold('value', 'seq, value')} AS value, count(*) AS n
FROM event_readings GROUP BY urn, {_slot('ts_ms', 300000)}"""

EVENTS_PROFILE_COUNTS_SQL = f"""WITH {EVENT_READINGS_CTE}
SELECT count(DISTINCT urn) + max(CASE WHEN urn IS NULL THEN 1 ELSE 0 END) AS devices,
       count(DISTINCT {_slot()}) AS slots,
       count(DISTINCT (urn, {_slot()})) FILTER (WHERE ts_ms IS NOT NULL) AS device_slots
FROM event_readings"""

EVENTS_LATE_STATUS_SQL = f"""WITH {EVENT_READINGS_CTE},
w AS (SELECT *, max(ts_ms) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
      FROM event_readings),
s AS (SELECT {_status(3600000, 5400000)} AS status FROM w)
SELECT count(*) FILTER (WHERE status = 'on_time') AS on_time, count(*) FILTER (WHERE status = 'late') AS late,
       count(*) FILTER (WHERE status = 'dropped') AS dropped FROM s"""

JOB_SQL = {
    "parse_messages": PARSE_MESSAGES_SQL,
    "message_quarantine": MESSAGE_QUARANTINE_SQL,
    "dedupe_messages": DEDUPE_MESSAGES_SQL,
    "delivery_quality_by_queue": DELIVERY_QUALITY_BY_QUEUE_SQL,
    "message_profile_counts": MESSAGE_PROFILE_COUNTS_SQL,
    "device_clock_offset": DEVICE_CLOCK_OFFSET_SQL,
    "top_devices_by_readings": TOP_DEVICES_BY_READINGS_SQL,
    "queue_minute_throughput": QUEUE_MINUTE_THROUGHPUT_SQL,
    "retransmission_report": RETRANSMISSION_REPORT_SQL,
    "stale_devices": STALE_DEVICES_SQL,
    "reading_watermarks": READING_WATERMARKS_SQL,
    "late_data_status": LATE_DATA_STATUS_SQL,
    "late_data_status_short": LATE_DATA_STATUS_SHORT_SQL,
    "late_data_counts": LATE_DATA_COUNTS_SQL,
    "dedupe_archive": DEDUPE_ARCHIVE_SQL,
    "floor_timestamp": FLOOR_TIMESTAMP_SQL,
    "floor_timestamp_zoned": FLOOR_TIMESTAMP_ZONED_SQL,
    "archive_window_average": ARCHIVE_WINDOW_AVERAGE_SQL,
    "archive_window_int_mean": ARCHIVE_WINDOW_INT_MEAN_SQL,
    "archive_profile_counts": ARCHIVE_PROFILE_COUNTS_SQL,
    "archive_arrival_window_average": ARCHIVE_ARRIVAL_WINDOW_AVERAGE_SQL,
    "archive_event_window_average": ARCHIVE_EVENT_WINDOW_AVERAGE_SQL,
    "reading_quality_by_device": READING_QUALITY_BY_DEVICE_SQL,
    "device_gaps": DEVICE_GAPS_SQL,
    "batch_profile_printed_lines": BATCH_PROFILE_PRINTED_LINES_SQL,
    "events_window_average": EVENTS_WINDOW_AVERAGE_SQL,
    "events_profile_counts": EVENTS_PROFILE_COUNTS_SQL,
    "events_late_status": EVENTS_LATE_STATUS_SQL,
}

# --- floating-point aggregates ------------------------------------------------
# Means and variances depend on summation order; these agree with the jobs
# within a relative tolerance rather than bit for bit.


def _slot_stats(source: str, slot: str) -> str:
    return f"""SELECT urn, {slot} AS slot, count(*) AS n, avg(value) AS value, min(value) AS minimum,
       max(value) AS maximum, sum(value) AS total,
       CASE WHEN count(*) = 1 THEN 0.0 ELSE var_samp(value) END AS variance,
       sqrt(CASE WHEN count(*) = 1 THEN 0.0 ELSE var_samp(value) END) AS stddev
FROM {source} GROUP BY urn, {slot}"""


ARCHIVE_WINDOW_MEAN_SQL = f"""SELECT urn, make_timestamp({_slot('ts_ms', 300000)} * 1000) AS window_start,
       avg(value) AS value, arg_min(ts_ms, seq) AS ts_ms, count(*) AS n
FROM reading_archive GROUP BY urn, {_slot('ts_ms', 300000)}"""

ARCHIVE_SLOT_SUMMARY_SQL = _slot_stats("reading_archive", _slot())

BATCH_PROFILE_SLOTS_SQL = f"""WITH {CSV_LINES_CTE}
{_slot_stats("csv_readings", _slot())}"""

_HISTORY_CTE = f"""kept AS ({DEDUPE_ARCHIVE_SQL}),
history AS (SELECT *, CAST(((ts_ms // 3600000) % 24 + 24) % 24 AS INTEGER) AS hour FROM kept WHERE ts_ms > 0),
profile AS (
  SELECT urn, hour, count(value) FILTER (WHERE isfinite(value)) AS n,
         avg(value) FILTER (WHERE isfinite(value)) AS mean,
         stddev_samp(value) FILTER (WHERE isfinite(value)) AS stddev
  FROM history GROUP BY urn, hour
)"""

HOUR_OF_DAY_PROFILE_SQL = f"""WITH {_HISTORY_CTE} SELECT urn, hour, n, mean, stddev FROM profile"""

SLOT_BASELINE_OUTLIERS_SQL = f"""WITH {_HISTORY_CTE}
SELECT h.seq, h.urn, h.ts_ms, h.value, (h.value - p.mean) / p.stddev AS score
FROM history h JOIN profile p ON h.urn = p.urn AND h.hour = p.hour
WHERE isfinite(h.value) AND p.n >= 30 AND p.stddev > 0 AND abs(h.value - p.mean) > 3 * p.stddev"""

DEVICE_DAILY_SUMMARY_SQL = f"""WITH {DEDUPED_MESSAGES_CTE},
msg_fields AS (SELECT *, string_split(regexp_replace(payload, ',+$', ''), ',') AS f FROM deduped),
r AS (SELECT f[1] AS urn, COALESCE({_strict_double('f[2]')}, 0.0) AS value,
             COALESCE({_strict_long('f[3]')}, 0) AS ts_ms FROM msg_fields WHERE len(f) >= 3)
SELECT urn, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, count(*) AS n,
       count(value) FILTER (WHERE isfinite(value)) AS finite_n,
       avg(value) FILTER (WHERE isfinite(value)) AS mean,
       min(value) FILTER (WHERE isfinite(value)) AS minimum,
       max(value) FILTER (WHERE isfinite(value)) AS maximum
FROM r GROUP BY 1, 2"""

TOLERANT_SQL = {
    "archive_window_mean": ARCHIVE_WINDOW_MEAN_SQL,
    "archive_slot_summary": ARCHIVE_SLOT_SUMMARY_SQL,
    "hour_of_day_profile": HOUR_OF_DAY_PROFILE_SQL,
    "slot_baseline_outliers": SLOT_BASELINE_OUTLIERS_SQL,
    "device_daily_summary": DEVICE_DAILY_SUMMARY_SQL,
}

# --- streaming jobs run over the whole table ---------------------------------


def _event_windows(source: str) -> str:
    return f"""w AS ({_watermarked(source)}),
kept AS (SELECT * FROM w WHERE {_status(300000, 864000000000)} <> 'dropped')
SELECT urn, make_timestamp({_slot('ts_ms', 300000)} * 1000) AS window_start,
       make_timestamp(({_slot('ts_ms', 300000)} + 300000) * 1000) AS window_end,
       {_slot('ts_ms', 300000)} AS ts_ms, {_fold('value', 'seq')} AS value, count(*) AS n
FROM kept GROUP BY urn, {_slot('ts_ms', 300000)}"""


EVENT_WINDOW_AVERAGE_SQL = f"""WITH {PARSED_MESSAGES_CTE},
{_event_windows('parsed')}"""

EVENT_WINDOW_AVERAGE_DEDUPED_SQL = f"""WITH {PARSED_MESSAGES_CTE},
firsts AS (SELECT correlation_id, min(seq) AS s FROM sensor_messages WHERE correlation_id IS NOT NULL GROUP BY 1),
kept_msgs AS (SELECT p.* FROM parsed p LEFT JOIN firsts f ON p.correlation_id = f.correlation_id
              WHERE p.correlation_id IS NULL OR p.seq = f.s),
{_event_windows('kept_msgs')}"""

ARRIVAL_WINDOW_AVERAGE_SQL = f"""WITH {PARSED_MESSAGES_CTE},
a AS (SELECT *, epoch_us(arrival_time) // 1000 - (epoch_us(arrival_time) // 1000) % 10000 AS w FROM parsed)
SELECT urn, make_timestamp(w * 1000) AS window_start, make_timestamp((w + 10000) * 1000) AS window_end,
       {_fold('value', 'seq')} AS value, min(ts_ms) AS ts_ms, count(*) AS n
FROM a GROUP BY urn, w"""

RUNNING_PAIRWISE_AVERAGE_SQL = f"""WITH {PARSED_MESSAGES_CTE},
r AS (SELECT seq, urn, {_slot('ts_ms', 300000)} AS window_start,
             count(*) OVER (PARTITION BY urn, {_slot('ts_ms', 300000)} ORDER BY seq) AS k,
             list(value) OVER (PARTITION BY urn, {_slot('ts_ms', 300000)} ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS xs
      FROM parsed)
SELECT seq, urn, window_start, k, list_reduce(xs, lambda a, x: (a + x) / 2) AS running FROM r"""

DEVICE_LATEST_READING_SQL = f"""WITH {PARSED_MESSAGES_CTE}
SELECT urn, arg_max(seq, (ts_ms, seq)) AS seq, max(ts_ms) AS ts_ms, arg_max(value, (ts_ms, seq)) AS value,
       count(*) AS readings
FROM parsed GROUP BY urn"""

MESSAGE_LANDING_SQL = """SELECT seq, queue, correlation_id, redelivered, payload, arrival_time,
       CAST(timezone('UTC', arrival_time) AS DATE) AS arrival_day
FROM sensor_messages"""

STREAM_SQL = {
    "event_window_average": EVENT_WINDOW_AVERAGE_SQL,
    "event_window_average_deduped": EVENT_WINDOW_AVERAGE_DEDUPED_SQL,
    "arrival_window_average": ARRIVAL_WINDOW_AVERAGE_SQL,
    "running_pairwise_average": RUNNING_PAIRWISE_AVERAGE_SQL,
    "device_latest_reading": DEVICE_LATEST_READING_SQL,
    "message_landing": MESSAGE_LANDING_SQL,
}

WINDOW_ETL_INT_MEAN_PUBLISH_SQL = f"""WITH {PARSED_MESSAGES_CTE},
w AS ({_watermarked('parsed')}),
kept AS (SELECT * FROM w WHERE {_status(300000, 864000000000)} <> 'dropped'),
m AS (SELECT urn, {_slot('ts_ms', 300000)} AS ts_ms,
             CAST(trunc({_int_mean_sum('value', 'seq')} / count(*)) AS DOUBLE) AS value
      FROM kept GROUP BY urn, {_slot('ts_ms', 300000)})
SELECT 'window-results' AS exchange, 'window-results' AS routing_key, urn, ts_ms, value,
       encode(urn || ',' || printf('%.6f', value) || ',' || CAST(ts_ms AS VARCHAR)) AS body
FROM m"""

WINDOW_REDUCE_PEAK_SQL = f"""SELECT urn, {_slot('ts_ms', 300000)} AS window_start, max(value) AS value, count(*) AS n
FROM reading_archive GROUP BY urn, {_slot('ts_ms', 300000)}"""

STREAM_SQL["window_etl_int_mean_publish"] = WINDOW_ETL_INT_MEAN_PUBLISH_SQL
JOB_SQL["window_reduce_peak"] = WINDOW_REDUCE_PEAK_SQL

EVENT_WINDOW_AVERAGE_APPEND_SQL = f"""WITH {PARSED_MESSAGES_CTE},
w AS ({_watermarked('parsed')}),
kept AS (SELECT * FROM w WHERE {_status(300000, 5400000)} <> 'dropped'),
t AS (SELECT max(ts_ms) AS top FROM parsed)
SELECT urn, {_slot('ts_ms', 300000)} AS ts_ms, {_fold('value', 'seq')} AS value, count(*) AS n
FROM kept, t
GROUP BY urn, {_slot('ts_ms', 300000)}, t.top
HAVING {_slot('ts_ms', 300000)} <= t.top - 5400000 - 300000 + 1"""

STREAM_SQL["event_window_average_append"] = EVENT_WINDOW_AVERAGE_APPEND_SQL


def _six_decimals(v: str) -> str:
    """Text of a double with six decimals: half-up rounding of its shortest decimal form.

    Stated exactly for magnitudes below 1e17 (the decimal arithmetic's range);
    larger values fall back to C formatting of the binary value.
    """
    small = f"CASE WHEN abs({v}) < 1e17 THEN {v} ELSE 0 END"
    rounded = f"ROUND(CAST(CAST({small} AS VARCHAR) AS DECIMAL(38,20)), 6)"
    text = f"CAST(CAST({rounded} AS DECIMAL(38,6)) AS VARCHAR)"
    negative_zero = f"(({v} < 0 OR ({v} = 0 AND 1 / {v} < 0)) AND {rounded} = 0)"
    return (
        f"CASE WHEN isnan({v}) THEN 'NaN' WHEN {v} = 'Infinity'::DOUBLE THEN 'Infinity' "
        f"WHEN {v} = '-Infinity'::DOUBLE THEN '-Infinity' "
        f"WHEN abs({v}) >= 1e17 THEN printf('%.6f', {v}) "
        f"WHEN {negative_zero} THEN '-' || {text} ELSE {text} END"
    )


WINDOW_ETL_PUBLISH_SQL = f"""WITH {PARSED_MESSAGES_CTE},
w AS ({_watermarked('parsed')}),
kept AS (SELECT * FROM w WHERE {_status(300000, 864000000000)} <> 'dropped'),
m AS (SELECT urn, {_slot('ts_ms', 300000)} AS ts_ms, {_fold('value', 'seq')} AS value
      FROM kept GROUP BY urn, {_slot('ts_ms', 300000)})
SELECT 'window-results' AS exchange, 'window-results' AS routing_key, urn, ts_ms,
       encode(urn || ',' || {_six_decimals('value')} || ',' || CAST(ts_ms AS VARCHAR)) AS body
FROM m"""

STREAM_SQL["window_etl_publish"] = WINDOW_ETL_PUBLISH_SQL

ENCODE_MESSAGES_SQL = f"""SELECT seq, urn || ',' || {_six_decimals('value')} || ',' || CAST(ts_ms AS VARCHAR) AS body
FROM reading_archive"""

JOB_SQL["encode_messages"] = ENCODE_MESSAGES_SQL


def _double_text(v: str) -> str:
    """A double as printed readings show it: plain between 1e-3 and 1e7, else ``d.dddE<exp>``."""
    shortest = f"CAST(abs({v}) AS VARCHAR)"
    # significant digits of the shortest form, without sign, point, exponent or padding zeros
    digits = (
        f"rtrim(ltrim(regexp_replace(regexp_replace({shortest}, 'e.*$', ''), '\\.', ''), '0'), '0')"
    )
    exponent = (
        f"(CASE WHEN {shortest} LIKE '%e%' THEN CAST(regexp_extract({shortest}, 'e(.*)$', 1) AS INTEGER) "
        f"+ length(regexp_extract({shortest}, '^([0-9]*)', 1)) - 1 "
        f"ELSE length(regexp_extract({shortest}, '^([0-9]*)', 1)) - 1 END)"
    )
    small_exponent = (
        f"(CASE WHEN {shortest} LIKE '%e%' THEN CAST(regexp_extract({shortest}, 'e(.*)$', 1) AS INTEGER) "
        f"ELSE -1 - length(regexp_extract({shortest}, '^0\\.(0*)', 1)) END)"
    )
    sci_exp = f"(CASE WHEN abs({v}) >= 1 THEN {exponent} ELSE {small_exponent} END)"
    mantissa = f"substr({digits}, 1, 1) || '.' || CASE WHEN length({digits}) > 1 THEN substr({digits}, 2) ELSE '0' END"
    sign = f"CASE WHEN {v} < 0 THEN '-' ELSE '' END"
    return (
        f"CASE WHEN isnan({v}) THEN 'NaN' WHEN {v} = 'Infinity'::DOUBLE THEN 'Infinity' "
        f"WHEN {v} = '-Infinity'::DOUBLE THEN '-Infinity' "
        f"WHEN {v} = 0 THEN CASE WHEN 1 / {v} < 0 THEN '-0.0' ELSE '0.0' END "
        f"WHEN abs({v}) >= 0.001 AND abs({v}) < 10000000 THEN CAST({v} AS VARCHAR) "
        f"ELSE {sign} || {mantissa} || 'E' || CAST({sci_exp} AS VARCHAR) END"
    )


RENDER_READINGS_SQL = f"""SELECT seq, 'SensorData{{urn=''' || urn || ''', value=' || {_double_text('value')} ||
       ', time=' || strftime(make_timestamp(ts_ms * 1000), '%a %b %d %H:%M:%S UTC %Y') || '}}' AS line
FROM reading_archive"""

JOB_SQL["render_readings"] = RENDER_READINGS_SQL

LISTEN_READINGS_SQL = f"""WITH {PARSED_MESSAGES_CTE}
SELECT seq, correlation_id, urn, value, ts_ms,
       urn || ',' || {_six_decimals('value')} || ',' || CAST(ts_ms AS VARCHAR) AS body,
       'SensorData{{urn=''' || urn || ''', value=' || {_double_text('value')} ||
       ', time=' || strftime(make_timestamp(ts_ms * 1000), '%a %b %d %H:%M:%S UTC %Y') || '}}' AS printed
FROM parsed"""

STREAM_SQL["listen_readings"] = LISTEN_READINGS_SQL

FREQUENT_DEVICES_SQL = f"""WITH {PARSED_MESSAGES_CTE},
c AS (SELECT urn, count(*) AS readings FROM parsed GROUP BY urn)
SELECT urn, readings FROM c WHERE readings >= 0.01 * (SELECT count(*) FROM parsed)"""

DEVICE_READING_COUNTS_SQL = f"""WITH {PARSED_MESSAGES_CTE}
SELECT urn, count(*) AS readings FROM parsed GROUP BY urn"""

PUBLISHED_READINGS_SQL = f"""WITH {PARSED_MESSAGES_CTE}
SELECT 'window-results' AS exchange, 'window-results' AS routing_key,
       encode(urn || ',' || {_six_decimals('value')} || ',' || CAST(ts_ms AS VARCHAR)) AS body
FROM parsed"""

PRINTED_READINGS_SQL = f"""WITH {PARSED_MESSAGES_CTE}
SELECT 'SensorData{{urn=''' || urn || ''', value=' || {_double_text('value')} ||
       ', time=' || strftime(make_timestamp(ts_ms * 1000), '%a %b %d %H:%M:%S UTC %Y') || '}}' AS line
FROM parsed"""

JOB_SQL["frequent_devices"] = FREQUENT_DEVICES_SQL
JOB_SQL["device_reading_counts"] = DEVICE_READING_COUNTS_SQL
STREAM_SQL["publish_sink"] = PUBLISHED_READINGS_SQL
STREAM_SQL["print_sink"] = PRINTED_READINGS_SQL
