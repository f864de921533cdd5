"""Reference SQL (DuckDB dialect) of the jobs on stored history, devices and places."""

from .reference_sql import CSV_LINES_CTE, DEDUPE_ARCHIVE_SQL, DEDUPED_MESSAGES_CTE, PARSED_MESSAGES_CTE, _fold, _slot, _watermarked

_WINDOW = _slot("ts_ms", 300000)
_HOUR = _slot("ts_ms", 3600000)
_FINITE = "NOT isnan(value) AND NOT isinf(value)"
_DEVICE = r"nfc_normalize(lower(regexp_replace(urn, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g')))"

WINDOW_RESULTS_REFRESH_SQL = f"""WITH w AS (
  SELECT urn, {_WINDOW} AS ts_ms, {_fold('value', 'seq')} AS value, count(*) AS n,
         count(*) FILTER (WHERE arrival_time < TIMESTAMPTZ '2025-03-24 00:00:00+00') AS n_before
  FROM reading_archive GROUP BY urn, {_WINDOW})
SELECT *, CASE WHEN n = n_before THEN 'kept' WHEN n_before = 0 THEN 'new' ELSE 'revised' END AS change FROM w"""

UNIFIED_HISTORY_SQL = f"""WITH {PARSED_MESSAGES_CTE}, {CSV_LINES_CTE},
every AS (
  SELECT urn, ts_ms, value, 1 AS m, 0 AS e, 0 AS a FROM parsed
  UNION ALL SELECT urn, ts_ms, value, 0, 1, 0 FROM csv_readings
  UNION ALL SELECT urn, ts_ms, value, 0, 0, 1 FROM reading_archive)
SELECT urn, ts_ms, CASE WHEN value = 0 THEN 0.0 ELSE value END AS value, sum(m), sum(e), sum(a) FROM every GROUP BY 1, 2, 3"""

_TIMED_CTE = f"kept AS ({DEDUPE_ARCHIVE_SQL}), timed AS (SELECT * FROM kept WHERE ts_ms > 0)"

STUCK_SENSORS_SQL = f"""WITH {_TIMED_CTE},
turns AS (
  SELECT *, lag(seq) OVER o IS NULL OR value <> lag(value) OVER o AS turn FROM timed
  WINDOW o AS (PARTITION BY urn ORDER BY ts_ms, seq)),
runs AS (SELECT *, count(*) FILTER (WHERE turn) OVER (PARTITION BY urn ORDER BY ts_ms, seq) AS run FROM turns),
sizes AS (SELECT urn, run, any_value(value) AS value, count(*) AS n, min(ts_ms) AS run_start, max(ts_ms) AS run_end FROM runs GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY urn ORDER BY n DESC, run) AS place, sum(n) OVER (PARTITION BY urn) AS readings FROM sizes)
SELECT urn, CASE WHEN value = 0 THEN 0.0 ELSE value END, n, run_start, run_end, readings FROM ranked WHERE place = 1"""

HOURLY_TIME_WEIGHTED_MEAN_SQL = f"""WITH {_TIMED_CTE},
single AS (SELECT urn, ts_ms, arg_max(value, seq) AS value FROM timed WHERE {_FINITE} GROUP BY 1, 2),
held AS (
  SELECT *, least(lead(ts_ms) OVER (PARTITION BY urn ORDER BY ts_ms), ts_ms::HUGEINT + 3600000) AS until, {_HOUR} AS hour FROM single),
parts AS (
  SELECT urn, hour, value, least(until, hour + 3600000) - ts_ms AS ms FROM held
  UNION ALL SELECT urn, hour + 3600000, value, until - hour - 3600000 FROM held WHERE until > hour + 3600000)
SELECT urn, hour, sum(ms), sum(value * ms) / sum(ms) FROM parts GROUP BY 1, 2"""

DEVICE_HOT_WINDOW_FOLD_SQL = f"""WITH {PARSED_MESSAGES_CTE},
w AS (SELECT urn, {_WINDOW} AS start, count(*) AS n, {_fold('value', 'seq')} AS value FROM parsed GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY urn ORDER BY n DESC, start) AS place FROM w)
SELECT urn, start, n, value FROM ranked WHERE place = 1"""

LATENESS_COST_SQL = f"""WITH {PARSED_MESSAGES_CTE}, marked AS ({_watermarked('parsed')}),
late AS (
  SELECT urn, {_WINDOW} AS start, L AS lateness_ms, coalesce(wm >= {_WINDOW} + 299999 + L, false) AS dropped FROM marked,
         unnest([0, 300000, 5400000, 21600000, 86400000, 259200000, 864000000000]) AS choice(L)),
windows AS (SELECT lateness_ms, count(*) FILTER (WHERE dropped) AS d, count(*) AS n FROM late GROUP BY urn, start, lateness_ms)
SELECT lateness_ms, sum(d), count(*) FILTER (WHERE d = n), count(*) FILTER (WHERE d > 0 AND d < n) FROM windows GROUP BY 1"""

URN_DIRECTORY_SQL = f"""WITH {PARSED_MESSAGES_CTE},
urns AS (SELECT urn, {_DEVICE} AS device, count(*) AS readings FROM parsed GROUP BY urn)
SELECT *, first_value(urn) OVER (PARTITION BY device ORDER BY readings DESC, urn) AS main_urn FROM urns"""

_KINDS = ("temperature", "humidity", "luminosity", "power", "noise", "co2", "motion", "pressure")

PLACE_CONDITIONS_SQL = f"""WITH {DEDUPED_MESSAGES_CTE}, {PARSED_MESSAGES_CTE.replace('FROM sensor_messages', 'FROM deduped')},
named AS (SELECT *, {_DEVICE} AS device FROM parsed WHERE ts_ms > 0 AND {_FINITE}),
placed AS (
  SELECT *, regexp_replace(device, ':[^:]*$', '') AS place, regexp_extract(device, '/([^/]*)$', 1) AS kind FROM named
  WHERE contains(device, ':') AND contains(device, '/'))
SELECT place, {_HOUR}, count(DISTINCT device), count(*), {', '.join(f"avg(value) FILTER (WHERE kind = '{k}')" for k in _KINDS)}
FROM placed WHERE kind IN {_KINDS} GROUP BY 1, 2"""

REPAIRED_HISTORY_SQL = f"""WITH kept AS ({DEDUPE_ARCHIVE_SQL}),
timed AS (SELECT *, epoch_us(arrival_time) // 1000 AS arrival_ms,
                 CASE WHEN ts_ms BETWEEN 1 AND 99999999999 THEN ts_ms * 1000 ELSE ts_ms END AS t FROM kept),
clocks AS (
  SELECT *, min(arrival_ms - t) FILTER (WHERE ts_ms > 0) OVER d AS off, count(*) FILTER (WHERE ts_ms > 0) OVER d AS timed FROM timed
  WINDOW d AS (PARTITION BY urn, arrival_ms // 86400000))
SELECT seq, urn, value, ts_ms,
       CASE WHEN ts_ms <= 0 THEN arrival_ms WHEN timed >= 5 AND abs(off) >= 1800000 THEN t + off ELSE t END,
       CASE WHEN ts_ms <= 0 THEN 'arrival' WHEN timed >= 5 AND abs(off) >= 1800000 THEN 'clock' WHEN t <> ts_ms THEN 'seconds' ELSE 'none' END
FROM clocks"""

HISTORY_TIERS_SQL = f"""WITH kept AS ({DEDUPE_ARCHIVE_SQL}),
today AS (SELECT max(epoch_us(arrival_time)) // 86400000000 AS day FROM kept),
aged AS (SELECT *, day - {_slot('ts_ms', 86400000)} // 86400000 AS age FROM kept, today),
wide AS (SELECT *, CASE WHEN age < 7 THEN 1 WHEN age < 21 THEN 300000 ELSE 3600000 END AS width FROM aged)
SELECT urn, ts_ms - ((ts_ms % width + width) % width) AS start_ms, width, count(*), count(*) FILTER (WHERE {_FINITE}),
       avg(value) FILTER (WHERE {_FINITE}), min(value) FILTER (WHERE {_FINITE}), max(value) FILTER (WHERE {_FINITE})
FROM wide GROUP BY 1, 2, 3"""

HISTORY_SQL = {
    "repaired_history": REPAIRED_HISTORY_SQL,
    "window_results_refresh": WINDOW_RESULTS_REFRESH_SQL,
    "unified_history": UNIFIED_HISTORY_SQL,
    "stuck_sensors": STUCK_SENSORS_SQL,
    "device_hot_window_fold": DEVICE_HOT_WINDOW_FOLD_SQL,
    "lateness_cost": LATENESS_COST_SQL,
    "urn_directory": URN_DIRECTORY_SQL,
}

#: Jobs whose means may differ in the last digits, as sums have no fixed order.
HISTORY_MEANS_SQL = {
    "history_tiers": HISTORY_TIERS_SQL,
    "hourly_time_weighted_mean": HOURLY_TIME_WEIGHTED_MEAN_SQL,
    "place_conditions": PLACE_CONDITIONS_SQL,
}
