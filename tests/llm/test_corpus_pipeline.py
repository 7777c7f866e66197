"""End-to-end pipeline tests with cases injected for each stage. The toxic term is a made-up word."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from hextrail.scratch import get_scratch_root
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, create_df, generate_text
from tests.llm.test_packing import count_gapless_sequences, compute_expected_chunks
from tests.support import assert_same_rows

CLEAN_DOCUMENTS = [(doc_id, generate_text(doc_id, 80)) for doc_id in range(100, 200)]
TOXIC_DOCUMENTS = [
    (doc_id, f"{generate_text(doc_id, 40)} zaxxo") for doc_id in range(200, 230)
]
INJECTED_DOCUMENTS = [
    (300, generate_text(100, 80).replace("th", "Th")),
    (301, generate_text(301, 4000)),
    (302, generate_text(301, 4000) + " more"),
    (
        303,
        f"{generate_text(303, 40)} {generate_text(999, 12)} {generate_text(304, 40)}",
    ),
]
# Document IDs that each filter stage should drop. IDs below 100 belong to the edge-case documents.
DROPPED_IDS_BY_STAGE = {
    "toxicity": [doc_id for doc_id, _ in TOXIC_DOCUMENTS],
    "exact_dedup": [1, None, 5, 7, None, 100],
    "simhash_near_dedup": [3, 302],
    "decontamination": [303],
}


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, 0) for doc_id, _ in CLEAN_DOCUMENTS[::2]] + [
        (doc_id, 1) for doc_id, _ in TOXIC_DOCUMENTS[::2]
    ]
    create_df(
        spark,
        EDGE_CASE_DOCUMENTS + CLEAN_DOCUMENTS + TOXIC_DOCUMENTS + INJECTED_DOCUMENTS,
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    create_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_df(
        spark, [(0, generate_text(999, 30))], "item_id bigint, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_pipeline_drops_expected_rows_per_stage_and_packs_the_rest(
    spark, tables_dir, tmp_path
):
    scratch_dir = Path(urlparse(get_scratch_root(spark)).path)
    existing_tables = set(scratch_dir.glob("table-*"))
    packed_rows = corpus_pipeline.run(spark, tables_dir, str(tmp_path)).collect()
    assert (
        set(scratch_dir.glob("table-*")) == existing_tables
    ), "a run leaves no scratch table behind"
    input_df = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for stage, dropped_ids in DROPPED_IDS_BY_STAGE.items():
        output_df = spark.read.parquet(f"{tmp_path}/{stage}")
        assert (
            output_df.schema == input_df.schema
            and output_df.exceptAll(input_df).isEmpty()
        )
        assert Counter(
            row.doc_id for row in input_df.exceptAll(output_df).collect()
        ) == Counter(dropped_ids), stage
        input_df = output_df
    assert_same_rows(
        [(*row[:4], bytes(row.ids)) for row in packed_rows],
        compute_expected_chunks(input_df.select("doc_id", "text").collect(), 2048),
    )
    assert count_gapless_sequences(packed_rows, 2048) < len(packed_rows)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, tables_dir, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, create_df(spark, []), tables_dir
        ).collect()
        == []
    )
