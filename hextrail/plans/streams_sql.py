"""DuckDB batch reference queries for the streaming jobs' output tables after all input has been processed."""

from hextrail.plans.inputs_sql import (
    CONTEXT_COUNTS,
    DISTINCT_TRIPS,
    PREDICTION_LOG,
    PINGS,
    TRACKS,
    trip_points_sql,
)

PREPROCESSED_TRIPS = f"""
WITH {trip_points_sql(DISTINCT_TRIPS)}
SELECT trip_id, string_agg(cell, ' ' ORDER BY pos) AS trajectory_sequence,
       list(coalesce(token_id, 1) ORDER BY pos)[:128] AS input_ids, (count(*) - count(token_id))::INT AS n_unknown
FROM points LEFT JOIN saved_vocab ON token = cell
GROUP BY trip_id
"""

HOURLY_CELL_COUNTS = f"""
WITH {PINGS}
SELECT date_trunc('hour', ts) AS hour_start, cell, count(*) AS n_pings, count(*) - count(trip_id) AS n_vacant
FROM usable GROUP BY hour_start, cell
"""

TAXI_SESSIONS = f"""
WITH {PINGS},
marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY taxi_id ORDER BY ts) + INTERVAL 300 SECONDS AS opens_session FROM pings)
SELECT taxi_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_pings,
       count(*) FILTER (NOT is_usable) AS n_unusable
FROM (SELECT *, count(*) FILTER (opens_session) OVER (PARTITION BY taxi_id ORDER BY ts) AS session_no FROM marked)
GROUP BY taxi_id, session_no
"""

TRACK_GAPS = f"""
WITH {TRACKS}
SELECT trip_id, ts AS gap_start, next_ts AS gap_end, cell AS from_cell, next_cell AS to_cell
FROM track_hops WHERE duration_s > 30
"""

UNKNOWN_CELL_ALERTS = f"""
WITH {PINGS}
SELECT cell, min(earliest) AS first_ts, list(earliest ORDER BY earliest)[3] AS confirmed_ts,
       sum(n)::BIGINT AS n_pings, count(*) AS n_taxis
FROM (SELECT cell, taxi_id, min(ts) AS earliest, count(*) AS n
      FROM usable WHERE cell NOT IN (SELECT token FROM saved_vocab) GROUP BY ALL)
GROUP BY cell HAVING count(*) >= 3
"""

BETWEEN_NEIGHBOURS_MODEL = f"""
WITH {CONTEXT_COUNTS}
SELECT split_part(context, ' ', 1)::BIGINT AS left_id, split_part(context, ' ', 2)::BIGINT AS right_id,
       first(token_id ORDER BY n DESC, token_id) AS best_id, max(n) AS n_best, n_total
FROM context_counts WHERE backoff_level = 1
GROUP BY context, n_total
"""

SLIDING_METRICS = f"""
WITH {PREDICTION_LOG}
SELECT model_name, date_trunc('hour', logged_at) - to_hours(hours_back) AS period_start, count(*) AS n_scored,
       count(*) - count(pred_id) AS n_failed, count(*) FILTER (is_right) AS n_correct, n_correct / n_scored AS accuracy
FROM (SELECT *, unnest(range(6)) AS hours_back FROM log)
GROUP BY model_name, period_start
"""
