"""Store a corpus as a flat array of token ids with Elias-Fano encoded document boundaries.

The array is split into segments of whole documents. Each segment is a row in a Parquet dataset, so Spark
handles the commit on any file system and task retries do not write duplicates:

    part, part_offset   the writer's partition id, and the segment's token offset within that partition
    first_doc_id, last_doc_id, doc_ids
    id_bytes, ids       the token ids, as little-endian unsigned integers of 2 or 4 bytes
    boundaries          0 followed by each document's end offset in ``ids``, as an ``EliasFano``

``index.json`` is written last and holds each partition's starting token offset.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hextrail.llm import buffers
from hextrail.llm.documents import doc_id, text_bytes
from hextrail.llm.elias_fano import EliasFano
from hextrail.llm.tokenizing import ENCODE_BATCH_BYTES, Encoder, broadcast_encoder
from hextrail.operators.ranking import literal_array_element
from hextrail.sources import files

_SEGMENT_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "part_offset": pa.int64(),
        "n_tokens": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "id_bytes": pa.int32(),
        "ids": pa.binary(),
        "boundaries": pa.struct(
            {
                "low_width": pa.int32(),
                "low": pa.binary(),
                "high": pa.binary(),
                "samples": pa.binary(),
            }
        ),
    }
)
_SEGMENT_TOKENS = 1 << 18
# Rows are large, so the writer must check its buffer size after every row, and readers need small row groups.
_WRITER_OPTIONS = {"parquet.block.size": 8 << 20, "parquet.page.size.row.check.min": 1}


def write_token_files(
    documents: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to a new directory in ascending ``doc_id`` order.

    Null or empty texts are encoded as just ``end_id``, and very long texts get their own segment. Every row
    is written: null ids sort first, and rows with the same id are ordered by a hash of their text. Other
    columns are ignored. Empty input produces a readable dataset with no documents.
    """
    spark = documents.sparkSession
    # The last key lets duplicate rows spread across partitions and does not depend on input row order during retries.
    sort_cols = [F.col("doc_id"), F.xxhash64("bytes"), F.col("origin")]
    texts_df = documents.select(
        doc_id(), text_bytes().alias("bytes"), F.spark_partition_id().alias("origin")
    )
    sorted_df = (
        texts_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("origin")
    )
    encode = partial(
        _encode_segments,
        encoder=broadcast_encoder(spark, tokenizer_path),
        end_id=end_id,
    )
    segments_df = sorted_df.withColumn("part", F.spark_partition_id()).mapInArrow(
        encode, from_arrow_schema(_SEGMENT_SCHEMA)
    )
    segments_df.write.options(**_WRITER_OPTIONS).parquet(f"{path}/segments")

    token_counts = dict(
        _scan(spark, path).groupBy("part").agg(F.sum("n_tokens")).collect()
    )
    partition_offsets = accumulate(
        (token_counts.get(part, 0) for part in range(max(token_counts, default=0) + 1)),
        initial=0,
    )
    files.write_json(
        spark,
        f"{path}/index.json",
        {"end_id": end_id, "part_starts": list(partition_offsets)},
    )


def read_token_files(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, global offset ``start``, ``n_tokens`` and ``ids`` (little-endian uint32).

    ``between`` filters to an inclusive ``doc_id`` range and reads only the segments that overlap it.
    No shuffle is required.
    """
    index = files.read_json(
        spark, files.require_path(spark, f"{path}/index.json", "finished token files")
    )
    global_offset = literal_array_element(index["part_starts"], F.col("part")) + F.col(
        "part_offset"
    )
    segments_df = _scan(spark, path).withColumn("start", global_offset)
    if between:
        segments_df = segments_df.where(
            (F.col("last_doc_id") >= between[0]) & (F.col("first_doc_id") <= between[1])
        )
    return segments_df.mapInArrow(
        partial(_unpack_documents, between=between),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SEGMENT_SCHEMA)).parquet(
        f"{path}/segments"
    )


def _encode_segments(
    batches: Iterable[pa.RecordBatch], encoder: Callable[[], Encoder], end_id: int
) -> Iterator[pa.RecordBatch]:
    token_offset = 0
    for batch in (
        input_batch[chunk]
        for input_batch in batches
        for chunk in buffers.slice_by_text_size(
            input_batch["bytes"], ENCODE_BATCH_BYTES
        )
    ):
        batch_token_ids, doc_offsets = encoder().encode(batch["bytes"], end_id)
        for doc_slice in buffers.slice_by_size(np.diff(doc_offsets), _SEGMENT_TOKENS):
            token_ids = batch_token_ids[
                doc_offsets[doc_slice.start] : doc_offsets[doc_slice.stop]
            ]
            doc_ids = batch["doc_id"][doc_slice]
            id_bytes = 2 if token_ids.max() < 1 << 16 else 4
            segment = {
                "part": batch["part"][0].as_py(),
                "part_offset": token_offset,
                "n_tokens": len(token_ids),
                "first_doc_id": pc.min(doc_ids).as_py(),
                "last_doc_id": pc.max(doc_ids).as_py(),
                "doc_ids": doc_ids.to_pylist(),
                "id_bytes": id_bytes,
                "ids": token_ids.astype(f"<u{id_bytes}").tobytes(),
                "boundaries": EliasFano.encode(
                    doc_offsets[doc_slice.start : doc_slice.stop + 1]
                    - doc_offsets[doc_slice.start]
                )._asdict(),
            }
            yield pa.RecordBatch.from_pylist([segment], _SEGMENT_SCHEMA)
            token_offset += len(token_ids)


def _unpack_documents(
    batches: Iterable[pa.RecordBatch], between: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    for segment in (
        batch.slice(row_idx, 1).to_pylist()[0]
        for batch in batches
        for row_idx in range(len(batch))
    ):
        doc_ids = pa.array(segment["doc_ids"], pa.int64())
        start, stop = 0, len(doc_ids)
        if between:
            non_null_ids = doc_ids.drop_null().to_numpy()
            start = doc_ids.null_count + np.searchsorted(non_null_ids, between[0])
            stop = max(
                start,
                doc_ids.null_count + np.searchsorted(non_null_ids, between[1], "right"),
            )
        doc_offsets = EliasFano(**segment["boundaries"]).at(np.arange(start, stop + 1))
        token_ids = np.frombuffer(segment["ids"], f"<u{segment['id_bytes']}")[
            doc_offsets[0] : doc_offsets[-1]
        ].astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start:stop],
                "start": segment["start"] + doc_offsets[:-1],
                "n_tokens": np.diff(doc_offsets),
                "ids": buffers.binary_array(token_ids, doc_offsets - doc_offsets[0]),
            }
        )
