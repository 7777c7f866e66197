"""DuckDB reference queries for the plans over the stored position feed."""

from hextrail.plans.inputs_sql import TRACKS

ASSEMBLE_TRIPS = f"""
WITH {TRACKS}
SELECT trip_id, arg_min(taxi_id, ts) AS taxi_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*)::INT AS n_points,
       string_agg(cell, ' ' ORDER BY ts) AS trajectory_sequence
FROM tracks GROUP BY trip_id
"""

INTERPOLATE_TRACK_GAPS = f"""
WITH {TRACKS}
SELECT trip_id, gap_start + to_seconds(elapsed) AS ts, gap_start, next_ts AS gap_end,
       lon + elapsed / duration_s * (next_lon - lon) AS lon, lat + elapsed / duration_s * (next_lat - lat) AS lat
FROM (SELECT *, ts AS gap_start, unnest(range(15, 600, 15)) AS elapsed
      FROM track_hops WHERE duration_s > 30 AND duration_s <= 600)
WHERE elapsed < duration_s
"""

SIGNAL_LOSS_BY_CELL = f"""
WITH {TRACKS},
usual AS (
    SELECT trip_id, list(duration_s ORDER BY duration_s)[(count(*) + 1) // 2] AS usual_s
    FROM track_hops GROUP BY trip_id)
SELECT cell, count(*) AS n_hops, count(*) FILTER (is_loss) AS n_losses, n_losses / n_hops AS loss_share,
       sum(duration_s) FILTER (is_loss) AS lost_seconds, count(DISTINCT taxi_id) FILTER (is_loss) AS n_taxis
FROM (SELECT *, duration_s > 2 * usual_s AS is_loss FROM track_hops JOIN usual USING (trip_id))
GROUP BY cell HAVING n_losses > 0
"""

CELL_SPEED_BY_HOUR = f"""
WITH {TRACKS}
SELECT cell, hour(ts)::INT AS hour_of_day, count(*) AS n_hops, count(DISTINCT trip_id) AS n_trips,
       3.6 * sum(hop_m) / sum(duration_s) AS speed_kmh
FROM track_hops WHERE duration_s <= 30 AND hop_m / duration_s <= 50
GROUP BY cell, hour_of_day
"""
