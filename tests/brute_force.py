"""Brute-force Python reference implementations for logic that cannot be expressed in SQL."""

import math
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np

from tests.support import fetch_sql_rows


def vocabulary(tables_dir: str) -> dict[str, int]:
    return dict(fetch_sql_rows(tables_dir, "SELECT token, token_id FROM saved_vocab"))


def read_known_cells(tables_dir: str) -> set[str]:
    return {
        token for token, token_id in vocabulary(tables_dir).items() if token_id >= 5
    }


def sequences(tables_dir: str) -> dict[int, list[str]]:
    return {
        key: text.split(" ")
        for key, text in fetch_sql_rows(tables_dir, "SELECT * FROM cell_sequences")
        if text
    }


def read_requests(tables_dir: str) -> dict[int, list[str]]:
    rows = fetch_sql_rows(
        tables_dir, "SELECT request_id, masked_sequence FROM mask_requests"
    )
    return {request_id: text.split(" ") for request_id, text in rows if text}


def encode_sequences(
    tables_dir: str, token_sequences: dict[int, list[str]] | None = None
) -> dict[int, list[int]]:
    vocab = vocabulary(tables_dir)
    return {
        key: [vocab.get(token, 1) for token in tokens]
        for key, tokens in (token_sequences or sequences(tables_dir)).items()
    }


def find_nearest_cell(lon: float, lat: float, resolution: int = 9) -> str:
    edge = 201 * 7 ** ((9 - resolution) / 2)
    x = lon * 111320 * 0.753
    y = lat * 111320
    approx_r = round(y / 1.5 / edge)
    approx_q = round(x / math.sqrt(3) / edge - approx_r / 2)
    candidates = product(
        range(approx_q - 2, approx_q + 3), range(approx_r - 2, approx_r + 3)
    )
    q, r = min(
        candidates,
        key=lambda c: math.dist(
            (x, y), (edge * math.sqrt(3) * (c[0] + c[1] / 2), 1.5 * edge * c[1])
        ),
    )
    return f"{resolution}_{q}_{r}"


def steps(cell_a: str, cell_b: str) -> int:
    dq, dr = (
        int(a) - int(b)
        for a, b in zip(cell_a.split("_")[1:], cell_b.split("_")[1:], strict=True)
    )
    return max(abs(dq), abs(dr), abs(dq + dr))


def count_transitions(tables_dir: str) -> Counter:
    return Counter(
        pair for tokens in sequences(tables_dir).values() for pair in pairwise(tokens)
    )


def compute_transition_costs(
    counts: dict[tuple[str, str], int],
) -> dict[str, dict[str, float]]:
    outgoing_counts = Counter()
    costs = defaultdict(dict)
    for (source, _), n in counts.items():
        outgoing_counts[source] += n
    for (source, target), n in counts.items():
        costs[source][target] = -math.log(n / outgoing_counts[source])
    return costs


def compute_min_path_costs(
    costs: dict[str, dict[str, float]], source: str, n_hops: int
) -> dict[str, float]:
    """Return the minimum cost of reaching each cell in exactly ``n_hops`` hops."""
    path_costs = {source: 0.0}
    for _ in range(n_hops):
        next_costs: dict[str, float] = {}
        for cell, cost in path_costs.items():
            for target, edge_cost in costs.get(cell, {}).items():
                next_costs[target] = min(
                    next_costs.get(target, math.inf), cost + edge_cost
                )
        path_costs = next_costs
    return path_costs


def least_costs(costs: dict[str, dict[str, float]], source: str) -> dict[str, float]:
    settled, frontier = {}, {source: 0.0}
    while frontier:
        cell = min(frontier, key=frontier.get)
        settled[cell] = frontier.pop(cell)
        for target, edge_cost in costs.get(cell, {}).items():
            if target not in settled:
                frontier[target] = min(
                    frontier.get(target, math.inf), settled[cell] + edge_cost
                )
    return settled


def get_backoff_contexts(ids: list[int], pos: int) -> list[tuple]:
    far_left, left, _, right, far_right = [2, 2, *ids, 3, 3][pos : pos + 5]
    return [
        (0, far_left, left, right, far_right),
        (1, left, right),
        (2, left),
        (3, right),
        (4,),
    ]


def fit_context_predictor(examples: list[list[int]]):
    """Return a predictor mapping token IDs and a position to (backoff level, negated count, position, token ID)."""
    counts = defaultdict(Counter)
    for ids in examples:
        for pos, token_id in enumerate(ids):
            for context in get_backoff_contexts(ids, pos) if token_id >= 5 else ():
                counts[context][token_id] += 1

    def predict(ids: list[int], pos: int) -> tuple:
        context = next(
            context for context in get_backoff_contexts(ids, pos) if context in counts
        )
        return min(
            (context[0], -n, pos, token_id) for token_id, n in counts[context].items()
        )

    return predict


def compute_stepwise_fills(tables_dir: str) -> list[tuple]:
    predict = fit_context_predictor(list(encode_sequences(tables_dir).values()))
    id_to_token = {
        token_id: token for token, token_id in vocabulary(tables_dir).items()
    }
    fills = []
    for request_id, ids in encode_sequences(
        tables_dir, read_requests(tables_dir)
    ).items():
        for step in range(1, ids.count(4) + 1):
            level, _, pos, token_id = min(
                predict(ids, pos) for pos, value in enumerate(ids) if value == 4
            )
            ids[pos] = token_id
            fills.append((request_id, pos, step, id_to_token[token_id], level))
    return fills


def load_encoder_predictor(tables_dir: str):
    """Return a predictor mapping token IDs and a position to cell IDs (most likely first) and all token probabilities."""
    token_rows = fetch_sql_rows(
        tables_dir, "SELECT embedding, bias FROM encoder_tokens ORDER BY token_id"
    )
    embeddings, bias = (np.array(column) for column in zip(*token_rows, strict=True))
    matrix_rows = fetch_sql_rows(
        tables_dir, "SELECT matrix_name, weights FROM encoder_matrices ORDER BY row_no"
    )
    p, q, k, v = (
        np.array([weights for name, weights in matrix_rows if name == matrix_name])
        for matrix_name in "PQKV"
    )

    def predict(ids: list[int], pos: int) -> tuple[list[int], np.ndarray]:
        x = embeddings[ids] + p[: len(ids)]
        attention = np.exp((x @ k) @ (x[pos] @ q) / math.sqrt(32))
        exp_logits = np.exp(
            embeddings @ (x[pos] + attention / attention.sum() @ (x @ v)) + bias
        )
        return (
            5 + np.argsort(-exp_logits[5:], kind="stable")
        ).tolist(), exp_logits / exp_logits.sum()

    return predict


def metrics(
    labels: list[int], predictions: list[int | None]
) -> tuple[float, float, float, float]:
    support = Counter(labels)
    predicted = Counter(predictions)
    true_positives = Counter(
        label
        for label, prediction in zip(labels, predictions, strict=True)
        if label == prediction
    )
    sums = (
        true_positives.total(),
        sum(
            support[label] * n / predicted[label] for label, n in true_positives.items()
        ),
        sum(support[label] * n / support[label] for label, n in true_positives.items()),
        sum(
            support[label] * 2 * n / (support[label] + predicted[label])
            for label, n in true_positives.items()
        ),
    )
    return tuple(value / len(labels) for value in sums)
