"""DuckDB reference queries for the corpus plans whose results do not depend on random sampling."""

from hextrail.plans.inputs_sql import TOKENS

TOKENIZE_SEQUENCES = f"WITH {TOKENS} SELECT seq_id, pos, token FROM tokens"

ENCODE_TOKENS = f"WITH {TOKENS} SELECT seq_id, pos, token, token_id FROM tokens"

ENCODE_DATASET = f"""
WITH {TOKENS}
SELECT seq_id, list(token_id ORDER BY pos) AS input_ids, length AS n_tokens
FROM tokens WHERE pos < 128 GROUP BY seq_id, length
"""

SPLIT_SIZES = """
SELECT * FROM (
    SELECT unnest(['train', 'eval', 'test']) AS split_name, unnest([n - held, held - test, test]) AS n_sequences
    FROM (SELECT count(*) AS n, (n + 19) // 20 AS held, (held + 4) // 5 AS test
          FROM cell_sequences WHERE trajectory_sequence <> ''))
WHERE n_sequences > 0
"""

TRUNCATION_LOSS = f"""
WITH {TOKENS},
marked AS (
    SELECT *, min(pos) OVER (PARTITION BY token) AS earliest_pos, unnest([64, 128, 256, 500]) AS max_len FROM tokens)
SELECT max_len, count(DISTINCT seq_id) AS n_sequences, count(pos) AS n_tokens,
       count(*) FILTER (pos = max_len) AS n_cut, count(*) FILTER (pos >= max_len) AS n_lost_tokens,
       count(DISTINCT token) FILTER (token_id >= 5 AND earliest_pos >= max_len) AS n_lost_cells
FROM (SELECT unnest([64, 128, 256, 500]) AS max_len) LEFT JOIN marked USING (max_len)
GROUP BY max_len
"""

CELL_TRANSITIONS = f"""
WITH {TOKENS}
SELECT a.token AS from_cell, b.token AS to_cell, count(*) AS n_transitions, count(DISTINCT a.seq_id) AS n_sequences,
       count(*) / sum(count(*)) OVER (PARTITION BY a.token) AS probability
FROM tokens a JOIN tokens b ON b.seq_id = a.seq_id AND b.pos = a.pos + 1
WHERE a.token_id >= 5 AND b.token_id >= 5
GROUP BY a.token, b.token
"""

FREQUENT_SUBROUTES = f"""
WITH RECURSIVE {TOKENS},
routes AS MATERIALIZED (
    SELECT seq_id, token, token_id, row_number() OVER (PARTITION BY seq_id ORDER BY pos) AS place
    FROM (SELECT * FROM tokens QUALIFY token IS DISTINCT FROM lag(token) OVER (PARTITION BY seq_id ORDER BY pos))
    QUALIFY token_id >= 5),
threshold AS MATERIALIZED (SELECT greatest(2, count(DISTINCT seq_id) / 100) AS n FROM tokens),
grown(seq_id, last_place, subroute, n_cells) AS (
    SELECT seq_id, place, token, 1 FROM routes
    UNION ALL
    SELECT g.seq_id, place, subroute || ' ' || token, n_cells + 1
    FROM grown g JOIN routes r ON r.seq_id = g.seq_id AND place = last_place + 1
    QUALIFY count(DISTINCT g.seq_id) OVER (PARTITION BY subroute, token) >= (SELECT n FROM threshold))
SELECT subroute, n_cells, count(DISTINCT seq_id) AS n_sequences FROM grown WHERE n_cells >= 3 GROUP BY ALL
"""
