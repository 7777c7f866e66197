"""Microbatches (lots): a few hundred corrupted examples per row, the unit of storage and partitioning in training.

The examples' arrays are serialised as binary, which Spark copies in bulk instead of element by element. Only the
distinct ids and labels remain array columns, for joining a microbatch to its weights.
"""

import numpy as np
import pyarrow as pa

from hextrail.models.neural.batches import Batch, to_list_array, flatten
from hextrail.operators.masking import IGNORED_LABEL

MICROBATCH_SCHEMA = (
    "lot bigint, ids binary, offsets binary, targets binary, labels binary, "
    "distinct_ids array<bigint>, distinct_labels array<bigint>"
)
_PACKED_COLUMNS = (*Batch._fields, "labels")


def pack_lot(examples: pa.Table) -> pa.Table:
    """Pack the ``input_ids`` and ``labels`` of one ``lot``, ordered by ``rank``, into one row with its ``step``."""
    (batch,) = examples.sort_by("rank").combine_chunks().to_batches()
    (ids, offsets), (labels, _) = flatten(batch["input_ids"]), flatten(batch["labels"])
    targets = np.flatnonzero(labels != IGNORED_LABEL)
    arrays = dict(
        zip(_PACKED_COLUMNS, (ids, offsets, targets, labels[targets]), strict=True)
    )
    keys = {name: batch[name][:1].cast(pa.int64()) for name in ("step", "lot")}
    packed = {
        name: pa.array([values.astype("<i8").tobytes()], pa.binary())
        for name, values in arrays.items()
    }
    distinct = {
        f"distinct_{name}": to_list_array(np.unique(arrays[name])[None])
        for name in ("ids", "labels")
    }
    return pa.table(keys | packed | distinct)


def unpack_microbatch(microbatch: pa.RecordBatch) -> tuple[Batch, np.ndarray]:
    """Deserialise a single microbatch row into a ``Batch`` and the labels of its targets."""
    *batch_fields, labels = (
        np.frombuffer(microbatch[name][0].as_py(), "<i8") for name in _PACKED_COLUMNS
    )
    return Batch(*batch_fields), labels
