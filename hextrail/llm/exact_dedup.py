"""Exact deduplication by a binomial tree merge of sorted digest runs, using only built-in DataFrame operations.

Each input partition produces one run. In round ``k``, every run whose number has bit ``k`` set is sent to its
partner without that bit, and the two are merged in digest order, keeping one identifier and a count per entry.
Each run is itself partitioned by digest, so the root of the tree is as parallel as its leaves, and no task
receives more than two rows per text, however many duplicates it has. Each round is materialized before the next.

At every level, two entries merge only if a second, independent checksum also matches. The texts in each group
are then compared byte for byte, once, so hash collisions cannot affect the result. Texts without duplicates
are filtered out before this comparison.
"""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hextrail.llm.documents import (
    select_retained_rows,
    lower_ascii,
    row_key,
    split_by_bitmap_filter,
    text_or_empty,
)
from hextrail.operators.joins import salted_join
from hextrail.operators.ranking import extract_partition_id
from hextrail.scratch import expiring_tables, new_scratch_table_path, stored

_DEDUP_KEY = ["digest", "checksum"]


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def find_duplicates(
    documents: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    normalize: Callable[[Column], Column] = lower_ascii,
    digest: Callable[[Column], Column] = sha256,
    checksum: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Group rows by normalized text and ``keep`` the smallest or largest id in each group.

    Returns one row per input row with ``doc_id``, ``keep_id``, ``group_size``, ``kept``, the normalized
    text's ``digest``, and the row's ``key``.

    Null text is treated as empty, and long texts are compared in full. Identical rows are counted separately,
    and exactly one row per group is ``kept``, even when ids tie. A null id is kept only if its group has no
    non-null id. Other columns are ignored, and empty input produces an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    keyed = documents.select(row_key().alias("key"), "text")
    text = F.col("text")
    digests = keyed.withColumn("text", normalize(text_or_empty())).select(
        "key", digest(text), checksum(text)
    )
    # Row numbers encode the partition id. Materialize them so that a task retry cannot reassign them.
    entries = stored(
        digests.toDF("key", *_DEDUP_KEY).withColumn(
            "row_no", F.monotonically_increasing_id()
        )
    )
    members = stored(_with_group_stats(entries, _DEDUP_KEY, keep))

    duplicates = members.filter("group_size > 1")
    _, candidates = split_by_bitmap_filter(keyed, "key", duplicates.select("key"))
    texts = candidates.withColumn("text", normalize(text_or_empty()))
    text_hashes = (
        texts.select("text")
        .distinct()
        .select(digest(text), checksum(text))
        .toDF(*_DEDUP_KEY)
    )
    collisions = stored(text_hashes.groupBy(*_DEDUP_KEY).count().filter("count > 1"))
    if not collisions.isEmpty():
        members = _resolve_hash_collisions(
            members, collisions.drop("count"), texts, keep
        )

    is_kept = (F.col("row_no") == F.col("keeper.row_no")).alias("kept")
    keep_id = F.col("keeper.key.doc_id").alias("keep_id")
    return members.select("key.doc_id", keep_id, "group_size", is_kept, "digest", "key")


def drop_duplicates(
    documents: DataFrame, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Return the row that ``find_duplicates`` keeps from each group, preserving all columns."""
    return select_retained_rows(documents, find_duplicates(documents, keep))


def _resolve_hash_collisions(
    members: DataFrame, collisions: DataFrame, texts: DataFrame, keep: str
) -> DataFrame:
    """Rerun the tree merge for groups with hash collisions, using the full text as the key."""
    non_colliding, colliding = (
        salted_join(members, collisions, _DEDUP_KEY, ["row_no"], how)
        for how in ("anti", "semi")
    )
    with_text = colliding.drop("keeper", "group_size").join(texts.distinct(), "key")
    return non_colliding.unionByName(
        _with_group_stats(stored(with_text), ["text"], keep).drop("text")
    )


def _with_group_stats(
    entries: DataFrame, identity: Sequence[str], keep: str
) -> DataFrame:
    """Add ``keeper`` and ``group_size`` to each entry, grouping by the ``identity`` columns."""
    defaults = _singleton_group(keep)
    duplicate_groups = _aggregate_groups(
        entries.withColumns(defaults), identity
    ).filter("group_size > 1")
    joined = salted_join(entries, duplicate_groups, identity, ["row_no"], "left")
    return joined.withColumns(
        {name: F.coalesce(name, default) for name, default in defaults.items()}
    )


def _singleton_group(keep: str) -> dict[str, Column]:
    """Return the columns of a single-entry group. Merges take the minimum ``keeper``, so ids are bit-inverted to keep the largest."""
    sort_key = (
        F.col("key.doc_id") if keep == "smallest" else F.bitwise_not("key.doc_id")
    )
    keeper = F.struct(
        sort_key.isNull().alias("unnamed"),
        sort_key.alias("identifier"),
        "key",
        "row_no",
    )
    return {"keeper": keeper, "group_size": F.lit(1).cast("long")}


def _aggregate_groups(entries: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Aggregate to one row per ``identity``, with its minimum ``keeper`` and total ``group_size``."""
    max_run_id = entries.agg(F.max(extract_partition_id("row_no"))).first()[0] or 0
    runs = entries.groupBy(extract_partition_id("row_no").alias("run"), *identity).agg(
        F.min("keeper").alias("keeper"), F.sum("group_size").alias("group_size")
    )
    result_path = new_scratch_table_path(entries.sparkSession)
    n_rounds = max_run_id.bit_length()
    with expiring_tables(entries.sparkSession):
        for round_idx in range(n_rounds):
            runs = stored(
                _merge_partners(runs, identity, 1 << round_idx),
                result_path if round_idx == n_rounds - 1 else None,
            )
    return runs.drop("run")


def _merge_partners(
    runs: DataFrame, identity: Sequence[str], distance: int
) -> DataFrame:
    """Perform one merge round: sort-merge join each run that has the ``distance`` bit set with ``run - distance``."""
    is_sender = F.col("run").bitwiseAND(distance) > 0
    sent = runs.filter(is_sender).withColumn("run", F.col("run") - distance)
    sent = sent.withColumnsRenamed({"keeper": "sent_keeper", "group_size": "sent_size"})
    return (
        runs.filter(~is_sender)
        .join(sent.hint("merge"), ["run", *identity], "full")
        .withColumn("keeper", F.least("keeper", "sent_keeper"))
        .withColumn(
            "group_size", F.zeroifnull("group_size") + F.zeroifnull("sent_size")
        )
        .drop("sent_keeper", "sent_size")
    )
