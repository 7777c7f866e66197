"""DuckDB reference queries for the count-based model plans."""

from hextrail.plans.inputs_sql import (
    CONTEXT_COUNTS,
    DISTINCT_TRIPS,
    TOKENS,
    token_contexts_sql,
    steps,
    trip_points_sql,
)

FIT_CONTEXT_MODEL = f"WITH {CONTEXT_COUNTS} SELECT * FROM context_counts"

CONTEXT_MODEL_SIZE = f"""
SELECT 'context' AS kind, backoff_level, count(DISTINCT context) AS n_contexts, count(*) AS n_counts,
       sum(n)::BIGINT AS n_positions
FROM ({FIT_CONTEXT_MODEL}) GROUP BY backoff_level
"""

CROSS_VALIDATE_CONTEXT_MODEL = f"""
WITH {TOKENS},
contexts AS MATERIALIZED (SELECT *, ((seq_id % 5 + 5) % 5)::INT AS fold_no FROM {token_contexts_sql("tokens", "seq_id")}),
commonest AS (
    SELECT scored_fold AS fold_no, backoff_level, context, token_id AS candidate_id, count(*) AS n
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS scored_fold FROM contexts WHERE token_id >= 5) c
    WHERE scored_fold <> c.fold_no
    GROUP BY scored_fold, backoff_level, context, token_id
    QUALIFY row_number() OVER (PARTITION BY scored_fold, backoff_level, context ORDER BY n DESC, token_id) <= 10),
candidates AS (
    SELECT fold_no, seq_id, pos, token_id, candidate_id,
           row_number() OVER (PARTITION BY seq_id, pos
                              ORDER BY min(backoff_level), arg_min(n, backoff_level) DESC, candidate_id) AS place
    FROM contexts JOIN commonest USING (fold_no, backoff_level, context)
    GROUP BY fold_no, seq_id, pos, token_id, candidate_id),
ranks AS (
    SELECT fold_no, place AS rank_no
    FROM (SELECT * FROM contexts WHERE backoff_level = 0)
    LEFT JOIN (SELECT * FROM candidates WHERE candidate_id = token_id AND place <= 5) USING (fold_no, seq_id, pos))
SELECT fold_no, count(*) AS n_scored, count(*) FILTER (rank_no = 1) AS n_first, count(rank_no) AS n_in_five,
       avg(coalesce(1 / rank_no, 0)) AS mean_reciprocal_rank
FROM ranks GROUP BY fold_no
"""

TUNE_CONTEXT_MODEL = f"""
WITH {TOKENS}, contexts AS MATERIALIZED {token_contexts_sql("tokens", "seq_id")},
guesses AS (
    SELECT backoff_level, context, first(token_id ORDER BY n DESC, token_id) AS guess_id, sum(n) AS n_total
    FROM (SELECT backoff_level, context, token_id, count(*) AS n
          FROM contexts WHERE seq_id % 20 <> 0 AND token_id >= 5 GROUP BY ALL)
    GROUP BY ALL),
settings AS (SELECT first_level, unnest([1, 3, 10]) AS min_total FROM (SELECT unnest([0, 1, 2]) AS first_level)),
answers AS (
    SELECT first_level, min_total, arg_min(guess_id, backoff_level) = token_id AS is_right
    FROM contexts JOIN guesses USING (backoff_level, context)
    JOIN settings ON backoff_level >= first_level AND (n_total >= min_total OR backoff_level = 4)
    WHERE seq_id % 20 = 0 GROUP BY first_level, min_total, seq_id, pos, token_id)
SELECT first_level, min_total, (SELECT count(*) FROM tokens WHERE seq_id % 20 = 0) AS n_scored,
       count(*) FILTER (is_right) AS n_correct,
       row_number() OVER (ORDER BY n_correct DESC, first_level DESC, min_total DESC) = 1 AS is_best
FROM settings LEFT JOIN answers USING (first_level, min_total)
GROUP BY first_level, min_total
"""

BASELINE_ACCURACY = f"""
WITH {TOKENS},
commonest AS (
    SELECT token_id FROM tokens WHERE token_id >= 5 GROUP BY token_id ORDER BY count(*) DESC, token_id LIMIT 1),
guessed AS (
    SELECT seq_id, token_id, unnest(['previous', 'next', 'commonest']) AS baseline, unnest(guesses) AS guess_id
    FROM (SELECT *, [lag(token_id) OVER w, lead(token_id) OVER w, (SELECT * FROM commonest)] AS guesses
          FROM tokens WINDOW w AS (PARTITION BY seq_id ORDER BY pos))),
per_sequence AS (
    SELECT baseline, count(*) AS n, count(*) FILTER (guess_id = token_id AND token_id >= 5) AS n_right
    FROM guessed GROUP BY baseline, seq_id)
SELECT baseline, coalesce(sum(n), 0)::BIGINT AS n_scored, coalesce(sum(n_right), 0)::BIGINT AS n_correct,
       avg(n_right / n) AS trip_accuracy
FROM (SELECT unnest(['previous', 'next', 'commonest']) AS baseline) LEFT JOIN per_sequence USING (baseline)
GROUP BY baseline
"""

ACCURACY_BY_SPARSITY = f"""
WITH {TOKENS},
positions AS MATERIALIZED (
    SELECT t.*, a.token_id AS left_id, b.token_id AS right_id
    FROM (SELECT *, unnest([1, 2, 4, 8, 16]) AS reach FROM tokens) t
    JOIN tokens a ON a.seq_id = t.seq_id AND a.pos = t.pos - reach
    JOIN tokens b ON b.seq_id = t.seq_id AND b.pos = t.pos + reach),
guesses AS (
    SELECT reach, left_id, right_id, first(token ORDER BY n DESC, token_id) AS guess
    FROM (SELECT reach, left_id, right_id, token_id, token, count(*) AS n
          FROM positions WHERE seq_id % 20 <> 0 AND token_id >= 5 GROUP BY ALL)
    GROUP BY ALL),
scored AS (SELECT * FROM positions LEFT JOIN guesses USING (reach, left_id, right_id) WHERE seq_id % 20 = 0)
SELECT reach, count(pos) AS n_scored, count(guess) AS n_guessed, count(*) FILTER (token = guess) AS n_correct,
       count(*) FILTER (token_id >= 5 AND {steps("token", "guess")} <= 1) AS n_near
FROM (SELECT unnest([1, 2, 4, 8, 16]) AS reach) LEFT JOIN scored USING (reach)
GROUP BY reach
"""

ACCURACY_BY_RESOLUTION = f"""
WITH {trip_points_sql(DISTINCT_TRIPS, "[8, 9, 10]")},
inner_points AS MATERIALIZED (
    SELECT trip_id, resolution, x, y, cell, lag(cell) OVER w AS left_cell, lead(cell) OVER w AS right_cell
    FROM points WINDOW w AS (PARTITION BY resolution, trip_id ORDER BY pos)
    QUALIFY left_cell IS NOT NULL AND right_cell IS NOT NULL),
guesses AS (
    SELECT left_cell, right_cell, first(cell ORDER BY n DESC, cell) AS guess
    FROM (SELECT left_cell, right_cell, cell, count(*) AS n FROM inner_points WHERE trip_id % 20 <> 0 GROUP BY ALL)
    GROUP BY ALL),
scored AS (
    SELECT resolution, guess, p.cell = c.cell AS is_right, sqrt(pow(x - centre_x, 2) + pow(y - centre_y, 2)) AS error_m
    FROM inner_points p LEFT JOIN guesses USING (left_cell, right_cell)
    JOIN (SELECT DISTINCT cell, centre_x, centre_y FROM points) c ON c.cell = coalesce(guess, left_cell)
    WHERE trip_id % 20 = 0)
SELECT resolution, count(error_m) AS n_scored, count(error_m) - count(guess) AS n_unseen,
       count(*) FILTER (is_right) AS n_correct, list(error_m ORDER BY error_m)[(count(*) + 1) // 2] AS median_error_m
FROM (SELECT unnest([8, 9, 10]) AS resolution) LEFT JOIN scored USING (resolution)
GROUP BY resolution
"""
