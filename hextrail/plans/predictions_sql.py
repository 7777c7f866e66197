"""DuckDB reference queries for the prediction log plans."""

from hextrail.plans.inputs_sql import PREDICTION_LOG, TOKENS, steps

DECODE_IDS = f"""
WITH {PREDICTION_LOG}
SELECT example_id, model_name, coalesce(l.token, '[UNK]') AS label_token,
       if(pred_id IS NULL, NULL, coalesce(p.token, '[UNK]')) AS pred_token
FROM log LEFT JOIN saved_vocab l ON l.token_id = label_id LEFT JOIN saved_vocab p ON p.token_id = pred_id
"""

PER_CLASS_METRICS = f"""
WITH {PREDICTION_LOG},
labels AS (
    SELECT model_name, label_id AS token_id, count(*) AS support, count(*) FILTER (is_right) AS hits
    FROM log GROUP BY ALL),
guesses AS (SELECT model_name, pred_id AS token_id, count(*) AS guessed FROM log WHERE pred_id IS NOT NULL GROUP BY ALL)
SELECT model_name, token_id, coalesce(token, '[UNK]') AS token, coalesce(support, 0) AS n_labelled,
       coalesce(guessed, 0) AS n_predicted, coalesce(hits, 0) AS n_correct,
       coalesce(hits / guessed, 0) AS class_precision, coalesce(hits / support, 0) AS class_recall,
       2 * n_correct / (n_labelled + n_predicted) AS class_f1
FROM (SELECT * FROM labels FULL JOIN guesses USING (model_name, token_id)) LEFT JOIN saved_vocab USING (token_id)
"""

PREDICTION_METRICS = f"""
WITH {PREDICTION_LOG}
SELECT model_name, count(*) AS n_scored, count(*) FILTER (pred_id IS NULL) AS n_failed, avg(is_right::INT) AS accuracy,
       avg(class_precision) AS weighted_precision, avg(class_recall) AS weighted_recall, avg(class_f1) AS weighted_f1
FROM log JOIN (SELECT *, token_id AS label_id FROM ({PER_CLASS_METRICS})) USING (model_name, label_id)
GROUP BY model_name
"""

ACCURACY = f"SELECT model_name, accuracy FROM ({PREDICTION_METRICS})"
WEIGHTED_PRECISION = (
    f"SELECT model_name, weighted_precision FROM ({PREDICTION_METRICS})"
)
WEIGHTED_RECALL = f"SELECT model_name, weighted_recall FROM ({PREDICTION_METRICS})"
WEIGHTED_F1 = f"SELECT model_name, weighted_f1 FROM ({PREDICTION_METRICS})"

_LOG_WITH_CELLS = f"""{PREDICTION_LOG},
cells AS (
    SELECT *, TRY_CAST(split_part(token, '_', 3) AS INT) AS r,
           201 * sqrt(3) * (TRY_CAST(split_part(token, '_', 2) AS INT) + r / 2) AS x, 301.5::DOUBLE * r AS y
    FROM saved_vocab WHERE token_id >= 5),
located AS (
    SELECT log.*, l.token AS label_cell, p.token AS pred_cell, {steps("l.token", "p.token")} AS n_steps,
           sqrt(pow(l.x - p.x, 2) + pow(l.y - p.y, 2)) AS error_m,
           count(*) OVER (PARTITION BY model_name, label_id) AS n_labelled
    FROM log LEFT JOIN cells l ON l.token_id = label_id LEFT JOIN cells p ON p.token_id = pred_id)"""

TOP_CONFUSIONS = f"""
WITH {_LOG_WITH_CELLS}
SELECT model_name,
       (row_number() OVER (PARTITION BY model_name ORDER BY count(*) DESC, label_id, pred_id))::INT AS rank_no,
       label_cell, pred_cell, count(*) AS n_errors, n_steps, count(*) / n_labelled AS label_share
FROM located WHERE label_cell <> pred_cell
GROUP BY model_name, label_id, pred_id, label_cell, pred_cell, n_steps, n_labelled
QUALIFY rank_no <= 50
"""

ERROR_DISTANCE = f"""
WITH {_LOG_WITH_CELLS}
SELECT model_name, count(error_m) AS n_located, count(*) - count(error_m) AS n_unlocated, avg(error_m) AS mean_m,
       list(error_m ORDER BY error_m)[(90 * n_located + 99) // 100] AS p90_m,
       list(error_m ORDER BY error_m)[(99 * n_located + 99) // 100] AS p99_m,
       avg((n_steps <= 1)::INT) AS near_share
FROM located GROUP BY model_name
"""

COMPARE_MODELS = f"""
WITH {PREDICTION_LOG}
SELECT a.model_name AS model_a, b.model_name AS model_b,
       count(*) FILTER (a.is_right AND b.is_right) AS n_both,
       count(*) FILTER (a.is_right AND NOT b.is_right) AS n_only_a,
       count(*) FILTER (NOT a.is_right AND b.is_right) AS n_only_b,
       count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS n_neither,
       (n_only_a - n_only_b) / sqrt(nullif(n_only_a + n_only_b, 0)) AS z_score
FROM log a JOIN log b ON a.example_id = b.example_id AND a.model_name < b.model_name
GROUP BY model_a, model_b
"""

SCORE_CALIBRATION = f"""
WITH {PREDICTION_LOG}
SELECT model_name, score_bin, count(*) AS n_scored, avg(score) AS mean_score, avg(is_right::INT) AS accuracy,
       sum(count(*)) OVER accepted / sum(count(*)) OVER (PARTITION BY model_name) AS accepted_share,
       sum(sum(is_right::INT)) OVER accepted / sum(count(*)) OVER accepted AS accepted_accuracy
FROM (SELECT *, least(floor(10 * score), 9)::INT AS score_bin
      FROM log WHERE pred_id IS NOT NULL AND score BETWEEN 0 AND 1)
GROUP BY model_name, score_bin
WINDOW accepted AS (PARTITION BY model_name ORDER BY score_bin DESC)
"""

ACCURACY_BY_POSITION = f"""
WITH {PREDICTION_LOG}
SELECT model_name, (floor(mask_pos / 32) * 32)::INT AS from_pos, count(*) AS n_scored,
       count(*) FILTER (is_right) AS n_correct, n_correct / n_scored AS accuracy, trained_accuracy
FROM (SELECT *, avg(is_right::INT) FILTER (mask_pos < 128) OVER (PARTITION BY model_name) AS trained_accuracy FROM log)
GROUP BY model_name, from_pos, trained_accuracy
"""

ACCURACY_BY_CELL_FREQUENCY = f"""
WITH {PREDICTION_LOG}, {TOKENS},
frequencies AS (SELECT token_id AS label_id, count(*) AS n FROM tokens WHERE token_id >= 5 GROUP BY ALL)
SELECT model_name, coalesce(pow(10, floor(log10(n + 0.5))), 0)::BIGINT AS min_frequency,
       count(DISTINCT label_id) AS n_labels, count(*) AS n_scored, count(*) FILTER (is_right) AS n_correct,
       n_correct / n_scored AS accuracy
FROM log LEFT JOIN frequencies USING (label_id)
GROUP BY model_name, min_frequency
"""
