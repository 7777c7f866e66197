"""DuckDB SQL fragments shared by the other ``*_sql`` modules.

Each uses the simplest formulation, such as cube rounding for cells and ``lag`` for neighbours,
and deliberately differs from the Spark implementation.
"""

_NUMBER = r"[ \t\n\r]*-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?[ \t\n\r]*"
_POINT = rf"[ \t\n\r]*\[{_NUMBER}(,{_NUMBER})+\][ \t\n\r]*"
_POLYLINE = rf"[ \t\n\r]*\[{_POINT}(,{_POINT})*\][ \t\n\r]*"

RAW_TRIPS = "trips"
DISTINCT_TRIPS = "(SELECT DISTINCT * FROM trips)"


def parse_polylines_sql(source: str) -> str:
    """Build a subquery that adds a validation ``status`` and the parsed ``points`` as a list of coordinate lists."""
    return rf"""(
    SELECT *,
           CASE WHEN regexp_full_match(polyline, '[\[\]]*') THEN 'empty'
                WHEN list_bool_and([abs(p[1]) <= 180 AND abs(p[2]) <= 90 FOR p IN points]) THEN 'valid'
                ELSE 'invalid' END AS status
    FROM (SELECT *, TRY_CAST(CASE WHEN regexp_full_match(polyline, '{_POLYLINE}') THEN polyline END
                             AS DOUBLE[][]) AS points
          FROM {source}))"""


def assign_cells_sql(source: str, resolution: str = "9") -> str:
    """Build a subquery that adds ``x``, ``y``, ``q``, ``r``, ``cell`` and its centre from ``lon`` and ``lat``."""
    return f"""(
    SELECT *, concat({resolution}, '_', q, '_', r) AS cell,
           edge * sqrt(3) * (q + r / 2) AS centre_x, 1.5 * edge * r AS centre_y
    FROM (SELECT *,
                 CAST(if(off_q > greatest(off_r, off_s), round(fq + fr) - round(fr), round(fq)) AS BIGINT) AS q,
                 CAST(if(off_r >= off_q AND off_r > off_s, round(fq + fr) - round(fq), round(fr)) AS BIGINT) AS r
          FROM (SELECT *, abs(round(fq) - fq) AS off_q, abs(round(fr) - fr) AS off_r,
                       abs(round(fq + fr) - fq - fr) AS off_s
                FROM (SELECT *, lon * (111320 * 0.753::DOUBLE) AS x, lat * 111320 AS y,
                             201 * pow(7, (9 - {resolution}) / 2) AS edge,
                             (x / sqrt(3) - y / 3) / edge AS fq, y / 1.5 / edge AS fr
                      FROM {source}))))"""


def trip_points_sql(source: str, resolutions: str = "[9]") -> str:
    """Build the CTEs ``valid`` (trips keyed by ``row_no``) and ``points`` (one row per point and resolution)."""
    unnested = f"""(
        SELECT *, point[1] AS lon, point[2] AS lat, unnest({resolutions}) AS resolution
        FROM (SELECT * EXCLUDE (points), unnest(points) AS point,
                     CAST(generate_subscripts(points, 1) - 1 AS INT) AS pos
              FROM valid))"""
    return f"""
valid AS MATERIALIZED (
    SELECT * EXCLUDE (polyline), CAST(len(points) AS INT) AS length, row_number() OVER () AS row_no
    FROM {parse_polylines_sql(source)} WHERE status = 'valid'),
points AS {assign_cells_sql(unnested, "resolution")}"""


def steps(cell_a: str, cell_b: str) -> str:
    """Build an expression for the hex grid distance between two cells given by name."""
    dq, dr = (
        f"(TRY_CAST(split_part({cell_a}, '_', {part}) AS INT) - TRY_CAST(split_part({cell_b}, '_', {part}) AS INT))"
        for part in (2, 3)
    )
    return f"greatest(abs({dq}), abs({dr}), abs({dq} + {dr}))"


def tokenise_sql(source: str, key_col: str, text_col: str) -> str:
    """Build a subquery with one row per token, including ``pos``, ``length`` and ``token_id``."""
    return f"""(
    SELECT t.*, coalesce(v.token_id, 1) AS token_id
    FROM (SELECT {key_col}, unnest(pieces) AS token, CAST(generate_subscripts(pieces, 1) - 1 AS INT) AS pos,
                 CAST(len(pieces) AS INT) AS length
          FROM (SELECT {key_col}, string_split({text_col}, ' ') AS pieces FROM {source} WHERE {text_col} <> '')) t
    LEFT JOIN saved_vocab v USING (token))"""


def token_contexts_sql(source: str, key_col: str) -> str:
    """Build a subquery with one row per token and ``backoff_level``, including its ``context``."""
    return f"""(
    SELECT *, unnest([0, 1, 2, 3, 4]) AS backoff_level,
           unnest([concat_ws(' ', l2, l1, r1, r2), concat_ws(' ', l1, r1), l1::VARCHAR, r1::VARCHAR, '']) AS context
    FROM (SELECT *, lag(token_id, 2, 2) OVER w AS l2, lag(token_id, 1, 2) OVER w AS l1,
                 lead(token_id, 1, 3) OVER w AS r1, lead(token_id, 2, 3) OVER w AS r2
          FROM {source} WINDOW w AS (PARTITION BY {key_col} ORDER BY pos)))"""


TRIP_HOPS = f"""
hops AS (
    SELECT *, {steps("cell", "next_cell")} AS n_steps
    FROM (SELECT *, lead(cell) OVER w AS next_cell,
                 sqrt(pow(lead(x) OVER w - x, 2) + pow(lead(y) OVER w - y, 2)) AS hop_m
          FROM points WINDOW w AS (PARTITION BY resolution, row_no ORDER BY pos)))"""

TOKENS = f"tokens AS {tokenise_sql('cell_sequences', 'seq_id', 'trajectory_sequence')}"

REQUEST_TOKENS = f"""
requests AS (SELECT DISTINCT * FROM mask_requests),
request_tokens AS {tokenise_sql("requests", "request_id", "masked_sequence")}"""

CONTEXT_COUNTS = f"""{TOKENS},
context_counts AS (
    SELECT backoff_level, context, token_id, count(*) AS n,
           CAST(sum(count(*)) OVER (PARTITION BY backoff_level, context) AS BIGINT) AS n_total
    FROM {token_contexts_sql("tokens", "seq_id")} WHERE token_id >= 5 GROUP BY backoff_level, context, token_id)"""

PREDICTION_LOG = """
log AS (SELECT DISTINCT *, pred_id IS NOT DISTINCT FROM label_id AS is_right FROM prediction_log)"""

PINGS = f"""
pings AS (
    SELECT DISTINCT *, coalesce(abs(lon) <= 180 AND abs(lat) <= 90, false) AS is_usable FROM gps_pings),
usable AS {assign_cells_sql("(SELECT * FROM pings WHERE is_usable)")}"""

TRACKS = f"""{PINGS},
tracks AS (
    SELECT * FROM usable WHERE trip_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id, ts ORDER BY ping_id) = 1),
track_hops AS (
    SELECT *, lead(ts) OVER w AS next_ts, lead(lon) OVER w AS next_lon, lead(lat) OVER w AS next_lat,
           lead(cell) OVER w AS next_cell, (epoch_us(lead(ts) OVER w) - epoch_us(ts)) / 1e6 AS duration_s,
           sqrt(pow(lead(x) OVER w - x, 2) + pow(lead(y) OVER w - y, 2)) AS hop_m
    FROM tracks WINDOW w AS (PARTITION BY trip_id ORDER BY ts) QUALIFY next_ts IS NOT NULL)"""
