"""Column expressions and helpers shared by all operators on document tables."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hextrail.broadcasts import get_max_broadcast_bytes
from hextrail.functions.columns import get_quoted_columns, make_unique_column_name
from hextrail.scratch import stored

_MAX_BITMAP_WORDS = 1 << 21


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is equivalent there and much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def row_key() -> Column:
    """Return a document's join key: its id, plus a text hash to disambiguate null or duplicate ids.

    Null struct fields compare equal, so a plain equi-join on this key drops no rows.
    The key is cast to the type it has once materialized, to avoid an extra shuffle when joining to stored keys.
    """
    return F.struct(doc_id(), F.xxhash64(text_or_empty())).cast(
        "struct<doc_id: bigint, text_hash: bigint>"
    )


def split_by_bitmap_filter(
    df: DataFrame, key_col: str, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key_col`` is definitely not in ``keys`` and possible matches.

    ``keys`` must have a single column. It is broadcast as a bitmap of bounded size, so the false positive
    rate grows with the number of keys.
    """
    n_words = max(
        1, min(_MAX_BITMAP_WORDS, get_max_broadcast_bytes(df.sparkSession) // 16)
    )
    word_idx_col = make_unique_column_name(df, "word_no")
    word_col = make_unique_column_name(df, "word")
    word_idx = F.pmod(F.shiftright(F.xxhash64(key_col), 6), F.lit(n_words))
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.xxhash64(key_col).bitwiseAND(63).cast("int"),
    )
    bitmap = (
        keys.toDF(key_col)
        .groupBy(word_idx.alias(word_idx_col))
        .agg(F.bit_or(bit_mask).alias(word_col))
    )
    joined = df.withColumn(word_idx_col, word_idx).join(
        F.broadcast(bitmap), word_idx_col, "left"
    )
    might_match = F.zeroifnull(word_col).bitwiseAND(bit_mask) != 0
    return joined.filter(~might_match).drop(word_idx_col, word_col), joined.filter(
        might_match
    ).drop(word_idx_col, word_col)


def select_retained_rows(documents: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one full row of ``documents`` for each ``row_key`` flagged as ``kept``.

    ``keep_flags`` has a ``key`` and a ``kept`` flag per document row. Ties between rows with the same id and
    text are broken by the lowest hash of the other columns. Only rows that may be dropped or duplicated are shuffled.
    """
    key_col = make_unique_column_name(documents, "key")
    row_number_col = make_unique_column_name(documents, "copy_no")
    key_stats = keep_flags.groupBy(F.col("key").alias(key_col)).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n")
    )
    affected_keys = stored(key_stats.filter("n > 1 OR NOT kept"))
    unaffected, candidates = split_by_bitmap_filter(
        documents.withColumn(key_col, row_key()), key_col, affected_keys.select(key_col)
    )
    tiebreaker = F.xxhash64(
        F.to_json(F.struct(*get_quoted_columns(documents.drop("text"))))
    )
    retained = (
        candidates.withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
        )
        .filter(F.col(row_number_col) == 1)
        .join(
            affected_keys.filter("NOT kept").select(key_col).hint("merge"),
            key_col,
            "left_anti",
        )
    )
    return unaffected.drop(key_col).union(
        retained.select(*get_quoted_columns(documents))
    )
