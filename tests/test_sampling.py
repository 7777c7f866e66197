"""Test splitting, batching and masking for exact sizes, unbiased sampling and independence from row order."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hextrail.operators.masking import apply_mlm_masking, mask_one_word
from hextrail.operators.sampling import assign_splits, assign_batches
from hextrail.plans import corpus, inputs
from hextrail.sources import files
from hextrail.sources.splits import read_splits
from tests import brute_force
from tests.support import as_tuples, fetch_sql_rows


def _assert_within_binomial_bounds(
    observed: int, trials: int, probability: float
) -> None:
    assert abs(observed - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


def _assert_padded_batches(rows, pad_values: dict[str, int]) -> None:
    batches = defaultdict(list)
    for row in rows:
        batches[row.batch_id].append(row)
    n_full, remainder = divmod(len(rows), 32)
    assert [len(batches[batch_id]) for batch_id in range(len(batches))] == [
        32
    ] * n_full + [remainder] * bool(remainder)
    for batch in batches.values():
        max_length = max(row.n_ids for row in batch)
        for row in batch:
            assert row.attention_mask == [1] * row.n_ids + [0] * (
                max_length - row.n_ids
            )
            assert all(
                row[name][row.n_ids :] == [pad_value] * (max_length - row.n_ids)
                for name, pad_value in pad_values.items()
            )


def _assert_corruption_rates(rows, tables: str) -> None:
    originals = brute_force.encode_sequences(tables)
    vocab_size = len(brute_force.vocabulary(tables))
    outcomes = Counter()
    for row in rows:
        aligned_tokens = zip(
            originals[row.seq_id][:128],
            row.input_ids[: row.n_ids],
            row.labels[: row.n_ids],
            strict=True,
        )
        for original_id, input_id, label in aligned_tokens:
            outcomes["cells"] += original_id >= 5
            if label == -100:
                assert input_id == original_id
            else:
                assert label == original_id >= 5 and 0 <= input_id < vocab_size
                outcomes.update(
                    [
                        "picked",
                        (
                            "masked"
                            if input_id == 4
                            else "kept" if input_id == original_id else "replaced"
                        ),
                    ]
                )
    _assert_within_binomial_bounds(outcomes["picked"], outcomes["cells"], 0.15)
    _assert_within_binomial_bounds(
        outcomes["masked"], outcomes["picked"], 0.8 + 0.1 / vocab_size
    )
    _assert_within_binomial_bounds(
        outcomes["kept"], outcomes["picked"], 0.1 + 0.1 / vocab_size
    )


@pytest.mark.parametrize(
    "sizes",
    [
        (0, 0, 0),
        (0, 0, 1),
        (19, 0, 1),
        (19, 1, 1),
        (95, 4, 1),
        (95, 4, 2),
        (285, 12, 3),
        (95_000, 4000, 1000),
    ],
)
def test_splits_have_exact_sizes(spark, sizes):
    splits_df, reported_sizes = assign_splits(spark.range(sum(sizes)).toDF("seq_id"))
    actual_sizes = dict(splits_df.groupBy("split_name").count().collect())
    assert (
        reported_sizes
        == sizes
        == tuple(actual_sizes.get(name, 0) for name in ("train", "eval", "test"))
    )


def test_splits_and_batches_are_independent_of_id_order(spark):
    ids_df = spark.range(100_000).toDF("seq_id")
    splits_df, _ = assign_splits(ids_df)
    _assert_within_binomial_bounds(
        splits_df.filter("split_name <> 'train' AND seq_id < 50000").count(), 5000, 0.5
    )
    assert abs(assign_batches(ids_df).corr("seq_id", "batch_id")) < 0.02


@pytest.mark.parametrize(
    "step",
    [
        lambda df, _, seed: assign_splits(df, seed=seed)[0],
        lambda df, _, seed: assign_batches(df, seed=seed),
        lambda df, _, seed: mask_one_word(df, seed=seed),
        lambda df, vocabulary, seed: apply_mlm_masking(
            vocabulary.encode_texts(df), vocabulary, seed=seed
        ),
        lambda df, vocabulary, epoch: apply_mlm_masking(
            vocabulary.encode_texts(df), vocabulary, epoch=epoch
        ),
    ],
    ids=["split", "batch", "mask", "corrupt", "epoch"],
)
def test_sampling_depends_on_seed_but_not_partitioning(spark, awkward_tables, step):
    df = inputs.read_corpus(spark, awkward_tables)
    vocabulary = inputs.read_saved_vocabulary(spark, awkward_tables)
    baseline = sorted(as_tuples(step(df, vocabulary, 42)))
    assert baseline == sorted(
        as_tuples(
            step(
                df.repartition(5).sortWithinPartitions(F.desc("seq_id")), vocabulary, 42
            )
        )
    )
    assert baseline != sorted(as_tuples(step(df, vocabulary, 43)))


def test_saved_splits_can_be_read_independently(spark, awkward_tables, tmp_path):
    rows = corpus.split_dataset(spark, awkward_tables, str(tmp_path)).collect()
    sequences = brute_force.sequences(awkward_tables)
    assert sorted((row.seq_id, row.n_tokens) for row in rows) == sorted(
        (seq_id, len(tokens)) for seq_id, tokens in sequences.items()
    )
    assert files.read_json(spark, f"{tmp_path}/split_sizes.json") == {
        "n_train": 95,
        "n_eval": 4,
        "n_test": 2,
    }
    expected_test_rows = {
        (str(row.seq_id), " ".join(sequences[row.seq_id]))
        for row in rows
        if row.split_name == "test"
    }
    assert (
        set(as_tuples(spark.read.parquet(f"{tmp_path}/splits/*/split_name=test")))
        == expected_test_rows
    )
    assert read_splits(spark, f"{tmp_path}/splits", "test", "eval").count() == 6


def test_batches_are_padded_to_longest_example(spark, tables):
    rows = corpus.pad_batches(spark, tables).collect()
    expected = {
        seq_id: ids[:128]
        for seq_id, ids in brute_force.encode_sequences(tables).items()
    }
    assert {row.seq_id: row.input_ids[: row.n_ids] for row in rows} == expected
    _assert_padded_batches(rows, {"input_ids": 0})


def test_mlm_corruption_matches_expected_rates(spark, tables):
    rows = corpus.mlm_corrupt(spark, tables).collect()
    assert sorted(row.seq_id for row in rows) == sorted(brute_force.sequences(tables))
    assert all(len(row.input_ids) == len(row.labels) == row.n_ids for row in rows)
    _assert_corruption_rates(rows, tables)


def test_exported_batches_are_split_masked_and_padded(spark, tables, tmp_path):
    rows = corpus.export_training_batches(spark, tables, str(tmp_path)).collect()
    sequences = brute_force.sequences(tables)
    rows_by_split = {
        name: [row for row in rows if row.split_name == name]
        for name in ("train", "eval", "test")
    }
    n_held_out = math.ceil(len(sequences) / 20)
    expected_lengths = sorted(
        (seq_id, min(len(tokens), 128)) for seq_id, tokens in sequences.items()
    )
    assert sorted((row.seq_id, row.n_ids) for row in rows) == expected_lengths
    assert (len(rows_by_split["train"]), len(rows_by_split["test"])) == (
        len(sequences) - n_held_out,
        math.ceil(n_held_out / 5),
    )
    for name in ("train", "eval"):
        _assert_padded_batches(rows_by_split[name], {"input_ids": 0, "labels": -100})
    _assert_corruption_rates(rows_by_split["train"] + rows_by_split["eval"], tables)
    assert all(row[3:] == (None,) * 4 for row in rows_by_split["test"])
    saved_rows = spark.read.parquet(f"{tmp_path}/*/test").collect()
    assert [row.trajectory_sequence.split(" ") for row in saved_rows] == [
        sequences[row.seq_id] for row in saved_rows
    ]


def test_masks_one_uniformly_sampled_word(spark, tables):
    rows = corpus.mask_one_token(spark, tables).collect()
    texts = fetch_sql_rows(tables, "SELECT * FROM cell_sequences")
    restored = {}
    for row in rows:
        restored[row.seq_id] = words = row.masked_sequence.split(" ")
        assert (len(words), words[row.mask_pos]) == (row.n_kept, "[MASK]")
        words[row.mask_pos] = row.label_token
    assert restored == {
        seq_id: text.split()[:500] for seq_id, text in texts if text and text.split()
    }
    assert abs(
        np.mean([(row.mask_pos + 0.5) / row.n_kept for row in rows]) - 0.5
    ) < 1.5 / math.sqrt(len(rows))
