"""Test vocabularies too large to inline as a literal in the query plan. The tokens are synthetic."""

import pickle

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hextrail.broadcasts import BROADCAST_BYTES_SETTING
from hextrail.operators.dictionary import ENTRY_BYTES, StaticDictionary
from hextrail.operators.vocabulary import Vocabulary
from hextrail.plans import corpus, corpus_sql
from hextrail.session import temporary_settings
from tests import brute_force
from tests.support import assert_matches_sql, get_physical_plan

TEXTS = st.text("ab\0é", max_size=5)


@settings(deadline=None)
@given(
    st.dictionaries(TEXTS, st.integers(0, 2**62), max_size=300),
    st.lists(TEXTS | st.none(), max_size=50),
)
def test_dictionary_lookup_returns_stored_value_or_null(entries, extra_keys):
    dictionary = StaticDictionary.build(
        pa.array(list(entries), pa.string()), pa.array(entries.values(), pa.int64())
    )
    lookup_keys = [*entries, *extra_keys]
    assert dictionary.look_up(pa.array(lookup_keys, pa.string())).to_pylist() == [
        entries.get(key) for key in lookup_keys
    ]


def test_dictionary_fits_size_estimate_and_rejects_duplicate_keys():
    keys = pa.array(np.arange(10**5, 2 * 10**5)).cast(pa.string())
    dictionary = StaticDictionary.build(keys, pa.array(np.arange(len(keys))))
    assert len(pickle.dumps(tuple(dictionary))) <= len(keys) * (6 + ENTRY_BYTES)
    with pytest.raises(ValueError, match="'a' comes twice"):
        StaticDictionary.build(pa.array(["a", "b", "a"]), pa.array([1, 2, 3]))


def test_million_token_vocabulary_encodes_sequences_without_shuffle(spark):
    vocabulary = Vocabulary(
        spark.range(1_000_000).selectExpr(
            "concat('13_', id, '_7') AS token", "id + 5 AS token_id"
        )
    )
    token_indexes = F.transform(
        F.sequence(F.lit(0), F.lit(54)), lambda pos: F.col("id") * 55 + pos
    )
    text = F.array_join(
        F.transform(token_indexes, lambda index: F.format_string("13_%d_7", index)), " "
    )
    expected = F.transform(
        token_indexes, lambda index: F.when(index < 1_000_000, index + 5).otherwise(1)
    )
    sequences_df = spark.range(20_000).select(
        text.alias("trajectory_sequence"), expected.alias("expected")
    )
    encoded_df = vocabulary.encode_texts(sequences_df)
    assert "Exchange" not in get_physical_plan(
        encoded_df
    ) and "Range" in get_physical_plan(encoded_df)
    assert encoded_df.filter("ids = expected").count() == 20_000

    tokens_df = spark.createDataFrame(
        [("13_0_7",), ("13_0_8",), (None,)], "cell string"
    )
    assert [row.id for row in vocabulary.encode(tokens_df, "cell", "id").collect()] == [
        5,
        1,
        1,
    ]


def test_joins_only_rare_tokens_when_broadcast_limit_is_exceeded(
    spark, city_tables, monkeypatch
):
    original_encode = Vocabulary.encode
    joined_row_counts = []
    monkeypatch.setattr(
        Vocabulary,
        "encode",
        lambda *args: joined_row_counts.append(args[1].count())
        or original_encode(*args),
    )
    with temporary_settings(spark, {BROADCAST_BYTES_SETTING: "20000"}):
        assert_matches_sql(
            corpus.encode_dataset(spark, city_tables),
            city_tables,
            corpus_sql.ENCODE_DATASET,
        )
    assert (
        0
        < sum(joined_row_counts)
        < 0.3
        * sum(
            len(tokens[:128]) for tokens in brute_force.sequences(city_tables).values()
        )
    )
