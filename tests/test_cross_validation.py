"""Test context model cross-validation against a brute-force ranking of each position."""

import random
from collections import Counter, defaultdict

import pytest

from hextrail.broadcasts import BROADCAST_BYTES_SETTING
from hextrail.functions.tokens import END_ID, FIRST_CELL_ID, START_ID, UNKNOWN_ID
from hextrail.models import studies
from hextrail.session import temporary_settings
from tests.support import assert_same_rows

SCHEMA = "seq_id bigint, ids array<bigint>"


def _get_position_contexts(
    ids: list[int | None] | None,
) -> list[tuple[int | None, list[tuple]]]:
    """Return each token ID with its contexts, widest first. A null or empty sequence counts as one null token."""
    ids = ids or [None]
    left_padded = [
        START_ID,
        START_ID,
        *(START_ID if token_id is None else token_id for token_id in ids),
    ]
    right_padded = [
        *(END_ID if token_id is None else token_id for token_id in ids),
        END_ID,
        END_ID,
    ]
    positions = []
    for pos, token_id in enumerate(ids):
        (far_left, left), (right, far_right) = (
            left_padded[pos : pos + 2],
            right_padded[pos + 1 : pos + 3],
        )
        contexts = [
            (0, far_left, left, right, far_right),
            (1, left, right),
            (2, left),
            (3, right),
            (4,),
        ]
        positions.append((token_id, contexts))
    return positions


def _brute_force_cross_validate(examples: list[tuple], n_folds: int) -> list[tuple]:
    folds = defaultdict(list)
    for seq_id, ids in examples:
        folds[None if seq_id is None else seq_id % n_folds] += _get_position_contexts(
            ids
        )
    report = []
    for fold, positions in folds.items():
        counts, ranks = defaultdict(Counter), []
        for train_fold in folds.keys() - {fold, None} if fold is not None else ():
            for token_id, contexts in folds[train_fold]:
                for context in contexts if (token_id or 0) >= FIRST_CELL_ID else ():
                    counts[context][token_id] += 1
        for token_id, contexts in positions:
            candidates = (
                cell_id
                for context in contexts
                for _, cell_id in sorted(
                    (-n, cell_id) for cell_id, n in counts[context].items()
                )
            )
            if token_id in (top_five := list(dict.fromkeys(candidates))[:5]):
                ranks.append(top_five.index(token_id) + 1)
        report.append(
            (
                fold,
                len(positions),
                ranks.count(1),
                len(ranks),
                sum(1 / r for r in ranks) / len(positions),
            )
        )
    return report


@pytest.mark.parametrize(("n_folds", "broadcast_bytes"), [(5, 64 << 20), (3, 0)])
def test_cross_validation_matches_separate_model_per_fold(
    spark, n_folds, broadcast_bytes
):
    rng = random.Random(0)
    ids = [UNKNOWN_ID, *range(5, 17)]
    examples = [
        (seq_id, rng.choices(ids, range(13, 0, -1), k=seq_id % 9 + 1))
        for seq_id in range(-20, 150)
    ]
    shared_context_examples = [
        (seq_id, [5, 5, rng.choice(ids), 6, 6]) for seq_id in range(60)
    ]
    edge_cases = [
        (None, [5, 5, 7, 6, 6]),
        (None, None),
        (1, []),
        (2, None),
        (3, [5, None, 6]),
        (4, [99]),
        *examples[:9],
    ]
    examples += shared_context_examples + edge_cases
    with temporary_settings(spark, {BROADCAST_BYTES_SETTING: str(broadcast_bytes)}):
        report_df = studies.cross_validate(
            spark.createDataFrame(examples, SCHEMA), n_folds
        )
        assert_same_rows(report_df, _brute_force_cross_validate(examples, n_folds))


def test_looks_up_only_positions_unresolved_by_widest_context(spark, monkeypatch):
    original_with_candidates = studies.with_candidates
    lookup_dfs = []
    monkeypatch.setattr(
        studies,
        "with_candidates",
        lambda *args, **kwargs: lookup_dfs.append(args[0])
        or original_with_candidates(*args, **kwargs),
    )
    examples = [(seq_id, list(range(5, 105))) for seq_id in range(10)] + [(10, [7])]
    assert_same_rows(
        studies.cross_validate(spark.createDataFrame(examples, SCHEMA)),
        _brute_force_cross_validate(examples, 5),
    )
    assert [(row.fold_no, row.token_id) for row in lookup_dfs[0].collect()] == [(0, 7)]
