"""Network weights stored as one table of fixed-width rows, of which each task needs only a subset.

Row ``i`` holds the embedding of token id ``i`` followed by its output bias, and negative row numbers hold
all other weights. Nearby cells form a group. All remaining rows belong to ``SHARED_GROUP``.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hextrail.functions.numbers import integer_divide
from hextrail.functions.tiles import spatial_sort_key
from hextrail.functions.tokens import is_cell_id
from hextrail.models.neural.batches import to_matrix
from hextrail.operators.ranking import with_global_row_number
from hextrail.operators.vocabulary import Vocabulary

WEIGHTS_SCHEMA = "row_no bigint, group_no bigint, values array<float>"
SHARED_GROUP = -1


class Weights(NamedTuple):
    """A task-local subset of the weights table, sorted by row number. Includes all shared rows."""

    row_nos: np.ndarray
    group_nos: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Self:
        """Build from an Arrow table, deduplicating by ``row_no``."""
        table = table.take(np.unique(table["row_no"].to_numpy(), return_index=True)[1])
        return cls(
            table["row_no"].to_numpy(),
            table["group_no"].to_numpy(),
            to_matrix(table["values"]),
        )

    def token_places(self, ids: np.ndarray) -> np.ndarray:
        """Return the index of each id within the token rows."""
        return np.searchsorted(self.row_nos[self.row_nos >= 0], ids)

    def needed_for(self, ids: np.ndarray, labels: np.ndarray) -> Self:
        """Select the shared rows, the rows for ``ids``, and every row in the groups that contain ``labels``."""
        groups = np.append(
            self.group_nos[np.searchsorted(self.row_nos, labels)], SHARED_GROUP
        )
        is_needed = np.isin(self.group_nos, groups) | np.isin(self.row_nos, ids)
        return type(self)(*(column[is_needed] for column in self))


def max_row_bytes(width: int) -> int:
    """Return an upper bound on a row's in-memory size for the given embedding width."""
    return 8 * (width + 3)


def assign_token_groups(vocabulary: Vocabulary, group_size: int) -> DataFrame:
    """Map each token id (``row_no``) to a ``group_no``, splitting spatially sorted cells into groups of ``group_size``."""
    cells = vocabulary.cells.select(
        spatial_sort_key("token").alias("place"), "token_id"
    )
    numbered = with_global_row_number(cells, ["place", "token_id"], "rank")
    special_tokens = vocabulary.table.filter(~is_cell_id("token_id")).select(
        "token_id", F.lit(SHARED_GROUP)
    )
    groups = numbered.select(
        "token_id", integer_divide(F.col("rank"), group_size)
    ).union(special_tokens)
    return groups.toDF("row_no", "group_no")
