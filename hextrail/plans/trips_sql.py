"""DuckDB SQL reference queries for the plans over the raw trip export."""

from hextrail.plans.inputs_sql import (
    RAW_TRIPS,
    DISTINCT_TRIPS,
    TOKENS,
    TRIP_HOPS,
    assign_cells_sql,
    parse_polylines_sql,
    trip_points_sql,
)

PARSE_POLYLINES = f"""
SELECT trip_id, status,
       CASE status WHEN 'valid' THEN [p[1] FOR p IN points] WHEN 'empty' THEN [] END AS lons,
       CASE status WHEN 'valid' THEN [p[2] FOR p IN points] WHEN 'empty' THEN [] END AS lats
FROM {parse_polylines_sql(RAW_TRIPS)}
"""

DROP_EMPTY_TRIPS = (
    f"WITH {trip_points_sql(RAW_TRIPS)} SELECT trip_id, length AS n_points FROM valid"
)

ASSIGN_CELLS = (
    f"WITH {trip_points_sql(RAW_TRIPS)} SELECT trip_id, pos, cell FROM points"
)

EXPLODE_CELLS = f"""
WITH {trip_points_sql(RAW_TRIPS)}
SELECT trip_id, taxi_id, start_ts + to_seconds(15 * pos) AS visit_ts, cell FROM points
"""

CELLS_TO_SEQUENCE = f"""
WITH {trip_points_sql(RAW_TRIPS)}
SELECT trip_id, string_agg(cell, ' ' ORDER BY pos) AS trajectory_sequence FROM points GROUP BY row_no, trip_id
"""

CELL_COUNTS = f"WITH {trip_points_sql(RAW_TRIPS)} SELECT cell, count(*) AS n_points FROM points GROUP BY cell"

TRIP_COUNT = f"""
SELECT count(*) AS n_trips, count(*) FILTER (status = 'empty') AS n_empty,
       count(*) FILTER (status = 'invalid') AS n_invalid
FROM {parse_polylines_sql(RAW_TRIPS)}
"""

LENGTH_STATS = f"""
WITH {trip_points_sql(RAW_TRIPS)}
SELECT avg(length) AS mean_len, min(length) AS min_len, max(length) AS max_len FROM valid
"""

FINE_CELL_IDS = f"""
WITH {trip_points_sql(RAW_TRIPS, "[14]")}
SELECT trip_id, list(token_id ORDER BY pos)[:128] AS input_ids, length AS n_tokens
FROM (SELECT *, dense_rank() OVER (ORDER BY cell) + 4 AS token_id FROM points) GROUP BY row_no, trip_id, length
"""

VOCAB_STATS = (
    f"SELECT count(*) AS n_cells, count(*) + 5 AS vocab_size FROM ({CELL_COUNTS})"
)

CORPUS_STATS = f"""
SELECT * FROM ({TRIP_COUNT})
POSITIONAL JOIN (SELECT count(*) AS n_points FROM ({ASSIGN_CELLS}))
POSITIONAL JOIN ({VOCAB_STATS})
POSITIONAL JOIN ({LENGTH_STATS})
"""

BUILD_VOCAB = f"""
SELECT unnest(['[PAD]', '[UNK]', '[CLS]', '[SEP]', '[MASK]']) AS token, unnest(range(5)) AS token_id, true AS is_special
UNION ALL
SELECT cell, 4 + row_number() OVER (ORDER BY cell), false FROM ({CELL_COUNTS})
"""

EXTEND_VOCAB = f"""
SELECT token, token_id, token_id AS saved_id, false AS is_new FROM saved_vocab
UNION ALL
SELECT cell, (SELECT max(token_id) FROM saved_vocab) + row_number() OVER (ORDER BY cell), NULL, true
FROM ({CELL_COUNTS}) WHERE cell NOT IN (SELECT token FROM saved_vocab)
"""

RESOLUTION_SWEEP = f"""
WITH {trip_points_sql(RAW_TRIPS, "[7, 8, 9, 10, 11]")}, {TRIP_HOPS}
SELECT resolution, count(DISTINCT cell) AS n_cells, count(*) FILTER (n_in_cell = 1) AS n_single_cells,
       avg((n_steps = 0)::INT) AS stay_share, avg((n_steps >= 2)::INT) AS jump_share,
       avg(sqrt(pow(x - centre_x, 2) + pow(y - centre_y, 2))) AS mean_offset_m
FROM (SELECT unnest([7, 8, 9, 10, 11]) AS resolution)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY cell) AS n_in_cell FROM hops) USING (resolution)
GROUP BY resolution
"""

VOCAB_COVERAGE_BY_DAY = f"""
WITH {trip_points_sql(RAW_TRIPS)}
SELECT start_ts::DATE AS trip_date, count(DISTINCT row_no) AS n_trips, count(*) AS n_points,
       count(*) FILTER (token IS NULL) AS n_unknown_points,
       count(DISTINCT cell) FILTER (token IS NULL) AS n_unknown_cells,
       count(DISTINCT row_no) FILTER (token IS NULL) AS n_affected_trips,
       n_unknown_points / n_points AS unknown_share
FROM points LEFT JOIN saved_vocab ON token = cell
GROUP BY trip_date
"""

WEEKLY_CELL_DRIFT = f"""
WITH {trip_points_sql(DISTINCT_TRIPS)}, {TOKENS},
weekly AS (
    SELECT *, n / sum(n) OVER (PARTITION BY week_start) AS p
    FROM (SELECT date_trunc('week', start_ts)::DATE AS week_start, cell, count(*) AS n
          FROM points WHERE start_ts IS NOT NULL GROUP BY ALL)),
corpus AS (SELECT token AS cell, count(*) / sum(count(*)) OVER () AS q FROM tokens GROUP BY token)
SELECT week_start, sum(n)::BIGINT AS n_points, count(*) FILTER (q IS NULL) AS n_unseen_cells,
       (sum(abs(p - coalesce(q, 0))) + 1 - coalesce(sum(q), 0)) / 2 AS drift
FROM weekly LEFT JOIN corpus USING (cell)
GROUP BY week_start
"""

TRIP_MEASURES = f"""
WITH {trip_points_sql(DISTINCT_TRIPS)}, {TRIP_HOPS}
SELECT trip_id, (15 * count(hop_m))::INT AS duration_s, coalesce(sum(hop_m), 0) AS length_m,
       coalesce(max(hop_m), 0) AS max_hop_m,
       sqrt(pow(arg_max(x, pos) - arg_min(x, pos), 2) + pow(arg_max(y, pos) - arg_min(y, pos), 2)) AS direct_m,
       length_m / nullif(direct_m, 0) AS detour_ratio
FROM hops GROUP BY trip_id
"""

MASK_GPS_SPIKES = f"""
WITH {trip_points_sql(DISTINCT_TRIPS)}, {TRIP_HOPS}
SELECT trip_id, (count(*) FILTER (is_spike))::INT AS n_spikes,
       string_agg(if(is_spike, '[MASK]', cell), ' ' ORDER BY pos) AS masked_sequence
FROM (SELECT *, length > 1 AND coalesce(hop_m > 750, true)
                AND coalesce(lag(hop_m) OVER (PARTITION BY trip_id ORDER BY pos) > 750, true) AS is_spike
      FROM hops)
GROUP BY trip_id
"""

DETECT_CELL_JUMPS = f"""
WITH {trip_points_sql(DISTINCT_TRIPS)}, {TRIP_HOPS}
SELECT trip_id, pos, cell AS from_cell, next_cell AS to_cell, n_steps, hop_m AS distance_m,
       coalesce(missing_data, false) AS was_flagged
FROM hops WHERE n_steps >= 2
"""

DETECT_SWAPPED_AXES = f"""
WITH {trip_points_sql(DISTINCT_TRIPS)},
swapped AS {assign_cells_sql("(SELECT trip_id, pos, point[2] AS lon, point[1] AS lat FROM points)")}
SELECT trip_id, length AS n_points, count(given.token)::INT AS n_known, count(other.token)::INT AS n_known_if_swapped
FROM points JOIN swapped USING (trip_id, pos)
LEFT JOIN saved_vocab given ON given.token = points.cell
LEFT JOIN saved_vocab other ON other.token = swapped.cell
GROUP BY trip_id, length HAVING n_known_if_swapped > n_known
"""

DETECT_STOPS = f"""
WITH {trip_points_sql(DISTINCT_TRIPS)}
SELECT trip_id, min(pos) AS start_pos, cell, count(*)::INT AS n_points, start_ts + to_seconds(15 * min(pos)) AS stop_ts
FROM (SELECT *, pos - row_number() OVER (PARTITION BY trip_id, cell ORDER BY pos) AS run FROM points)
GROUP BY trip_id, start_ts, cell, run HAVING count(*) >= 13
"""

ORIGIN_DESTINATION_FLOWS = f"""
WITH {trip_points_sql(DISTINCT_TRIPS, "[8]")}
SELECT origin_cell, destination_cell, count(*) AS n_trips, count(DISTINCT taxi_id) AS n_taxis,
       list(15 * (length - 1) ORDER BY length)[(count(*) + 1) // 2] AS median_seconds
FROM (SELECT trip_id, taxi_id, length, arg_min(cell, pos) AS origin_cell, arg_max(cell, pos) AS destination_cell
      FROM points WHERE length >= 2 GROUP BY ALL)
GROUP BY origin_cell, destination_cell
"""

CELL_GRAPH_COMPONENTS = f"""
WITH RECURSIVE {trip_points_sql(RAW_TRIPS)}, {TRIP_HOPS},
links AS MATERIALIZED (
    SELECT DISTINCT unnest([cell, next_cell]) AS one, unnest([next_cell, cell]) AS other FROM hops WHERE n_steps = 1),
reached(cell, origin) AS (
    SELECT cell, cell FROM points WHERE cell NOT IN (SELECT one FROM links WHERE other < one)
    UNION
    SELECT other, origin FROM reached JOIN links ON one = cell WHERE other > origin)
SELECT cell, min(origin) AS component, count(*) OVER (PARTITION BY min(origin)) AS n_cells FROM reached GROUP BY cell
"""

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'

_CSV_LINES = rf"""
lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN
                  [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
                   FOR field IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)] END AS fields
    FROM trip_csv_lines WHERE file_name LIKE '%.csv')"""

INGEST_TRIP_FILES = f"""
WITH {_CSV_LINES},
headers AS (
    SELECT file_name, line_text AS header, [lower(name) FOR name IN fields] AS names FROM lines WHERE line_no = 1),
records AS (
    SELECT file_name, line_no, coalesce(len(fields) = len(names), false) AS is_well_formed,
           if(is_well_formed, fields[list_position(names, 'trip_id')], NULL) AS given_id,
           if(is_well_formed, fields[list_position(names, 'polyline')], NULL) AS polyline
    FROM lines LEFT JOIN headers USING (file_name)
    WHERE line_no > 1 AND line_text <> '' AND line_text IS DISTINCT FROM header)
SELECT file_name, line_no, if(is_well_formed, status, 'malformed') AS status,
       if(regexp_full_match(given_id, '[0-9]{{1,18}}'), given_id, NULL)::BIGINT AS trip_id,
       (CASE status WHEN 'valid' THEN len(points) WHEN 'empty' THEN 0 END)::INT AS n_points
FROM {parse_polylines_sql("records")}
"""

_INFER_TYPE_EXPR = r"""
CASE WHEN count(value) = 0 THEN 'void'
     WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+')) AND count(TRY_CAST(value AS BIGINT)) = count(value)
          THEN if(count(TRY_CAST(value AS INT)) = count(value), 'int', 'bigint')
     WHEN bool_and(regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
     WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
     ELSE 'string' END"""

INFERRED_TYPES = f"""
WITH {_CSV_LINES},
columns AS (
    SELECT file_name, line_text AS header, len(fields) AS n_fields, unnest(range(len(fields)))::INT AS column_no,
           translate(coalesce(unnest(fields), ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS column_name
    FROM lines WHERE line_no = 1 AND line_text <> ''),
cells AS (
    SELECT c.file_name, column_no, column_name, fields[column_no + 1] AS value
    FROM columns c LEFT JOIN lines l
      ON l.file_name = c.file_name AND line_no > 1 AND line_text NOT IN ('', header) AND len(fields) = n_fields),
merged AS (SELECT column_name, {_INFER_TYPE_EXPR} AS merged_type FROM cells GROUP BY column_name)
SELECT file_name, column_no, column_name, count(value) AS n_values, {_INFER_TYPE_EXPR} AS file_type, merged_type
FROM cells JOIN merged USING (column_name) GROUP BY file_name, column_no, column_name, merged_type
"""

_REVISED_TRIPS = """(
    SELECT trip_id, revision_id, if(is_deleted, NULL, polyline) AS polyline FROM trip_revisions
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY revised_at DESC, revision_id DESC) = 1
    UNION
    SELECT trip_id, NULL, polyline FROM trips WHERE trip_id NOT IN (SELECT trip_id FROM trip_revisions))"""

MERGE_TRIP_REVISIONS = f"""
WITH {trip_points_sql(_REVISED_TRIPS)}
SELECT trip_id, revision_id, string_agg(cell, ' ' ORDER BY pos) AS trajectory_sequence FROM points GROUP BY ALL
"""

REFRESH_CELL_COUNTS = f"""
SELECT cell, count(*) FILTER (NOT is_after) AS n_before, count(*) FILTER (is_after) AS n_after
FROM ((WITH {trip_points_sql(DISTINCT_TRIPS)} SELECT cell, false AS is_after FROM points)
      UNION ALL
      (WITH {trip_points_sql(_REVISED_TRIPS)} SELECT cell, true FROM points))
GROUP BY cell HAVING n_before <> n_after
"""
