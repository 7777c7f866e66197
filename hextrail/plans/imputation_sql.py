"""DuckDB reference queries for the imputation plans that do not depend on unspecified search or tie-breaking."""

from hextrail.plans.corpus_sql import CELL_TRANSITIONS
from hextrail.plans.inputs_sql import (
    CONTEXT_COUNTS,
    REQUEST_TOKENS,
    TOKENS,
    token_contexts_sql,
    steps,
)
from hextrail.plans.trips_sql import DETECT_CELL_JUMPS

FILL_MASK_TOPK = f"""
WITH {CONTEXT_COUNTS}, {REQUEST_TOKENS},
masks AS (
    SELECT request_id, pos AS mask_pos, backoff_level, context
    FROM {token_contexts_sql("request_tokens", "request_id")} WHERE token = '[MASK]'),
candidates AS (
    SELECT request_id, mask_pos, token_id, min(backoff_level) AS backoff_level,
           arg_min(n, backoff_level) AS n, arg_min(n_total, backoff_level) AS n_total
    FROM masks JOIN context_counts USING (backoff_level, context) GROUP BY request_id, mask_pos, token_id)
SELECT request_id, mask_pos,
       (row_number() OVER (PARTITION BY request_id, mask_pos ORDER BY backoff_level, n DESC, token_id))::INT AS rank_no,
       token AS cell, backoff_level, n / n_total AS score
FROM candidates JOIN saved_vocab USING (token_id)
QUALIFY rank_no <= 5
"""

BEST_FILLS = f"SELECT * EXCLUDE (rank_no) FROM ({FILL_MASK_TOPK}) WHERE rank_no = 1"

IMPUTE_MASKED = f"""
WITH {REQUEST_TOKENS}
SELECT r.request_id, (count(*) FILTER (token = '[MASK]'))::INT AS n_masks,
       coalesce(string_agg(coalesce(cell, token), ' ' ORDER BY pos), masked_sequence) AS filled_sequence
FROM requests r
LEFT JOIN request_tokens t ON t.request_id = r.request_id
LEFT JOIN ({BEST_FILLS}) f ON f.request_id = r.request_id AND mask_pos = pos
GROUP BY r.request_id, masked_sequence
"""

FILLED_REQUESTS = f"SELECT request_id, filled_sequence FROM ({IMPUTE_MASKED})"

ENCLOSED_SPANS = f"""
WITH {REQUEST_TOKENS},
runs AS (
    SELECT request_id, min(pos) AS start_pos, count(*)::INT AS span_len
    FROM (SELECT *, pos - row_number() OVER (PARTITION BY request_id ORDER BY pos) AS run
          FROM request_tokens WHERE token = '[MASK]')
    GROUP BY request_id, run)
SELECT runs.*, a.token AS from_cell, b.token AS to_cell
FROM runs
JOIN request_tokens a ON a.request_id = runs.request_id AND a.pos = start_pos - 1
JOIN request_tokens b ON b.request_id = runs.request_id AND b.pos = start_pos + span_len
"""

FILL_SPANS_FROM_HISTORY = f"""
WITH {TOKENS}, spans AS MATERIALIZED ({ENCLOSED_SPANS}),
places AS MATERIALIZED (
    SELECT seq_id, pos, from_cell, span_len, pos + span_len + 1 AS end_pos
    FROM tokens JOIN (SELECT DISTINCT from_cell, span_len FROM spans) ON token = from_cell),
fillings AS (
    SELECT from_cell, span_len, token AS to_cell,
           array_to_string(string_split(trajectory_sequence, ' ')[p.pos + 2 : end_pos], ' ') AS filling, count(*) AS n
    FROM places p
    JOIN tokens t ON t.seq_id = p.seq_id AND t.pos = end_pos
    JOIN cell_sequences s ON s.seq_id = p.seq_id
    GROUP BY ALL)
SELECT request_id, start_pos, span_len, first(filling ORDER BY n DESC, filling) AS filling,
       coalesce(max(n), 0) AS n_best, coalesce(sum(n), 0)::BIGINT AS n_matches
FROM spans LEFT JOIN fillings USING (from_cell, span_len, to_cell)
GROUP BY request_id, start_pos, span_len
"""

UNROUTABLE_JUMPS = f"""
WITH RECURSIVE
jumps AS MATERIALIZED (SELECT from_cell, to_cell, count(*) AS n_jumps FROM ({DETECT_CELL_JUMPS}) GROUP BY ALL),
roads AS MATERIALIZED (SELECT * FROM ({CELL_TRANSITIONS}) WHERE {steps("from_cell", "to_cell")} = 1),
reached(origin, cell) AS (
    SELECT from_cell, to_cell FROM roads WHERE from_cell IN (SELECT unnest([from_cell, to_cell]) FROM jumps)
    UNION
    SELECT origin, to_cell FROM reached JOIN roads ON from_cell = cell)
SELECT jumps.*, back.cell IS NOT NULL AS has_way_back
FROM jumps
ANTI JOIN reached there ON there.origin = from_cell AND there.cell = to_cell
LEFT JOIN reached back ON back.origin = to_cell AND back.cell = from_cell
"""
