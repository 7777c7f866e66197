"""Cell masking for training and evaluation, and mask detection in requests. None of these operations shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hextrail.functions.arrays import (
    projection_barrier,
    truncate_array,
    array_positions,
    replace_at,
)
from hextrail.functions.draws import (
    DEFAULT_SEED,
    hash_to_fraction,
    hash_to_index,
    seeded_hash,
    rehash,
)
from hextrail.functions.tokens import (
    EVALUATION_LENGTH,
    MASK_ID,
    MASK_TOKEN,
    has_words,
    is_cell_id,
    join_tokens,
    tokens_of,
    split_on_whitespace,
)
from hextrail.operators.vocabulary import Vocabulary

# Standard masked language modelling (MLM): 15% of the cells are selected. Of those, 80% are replaced by the
# mask token, 10% are replaced by a random id and 10% are unchanged. Unselected positions are labelled -100.
MLM_PROBABILITY = 0.15
MASK_REPLACE_PROBABILITY = 0.8
RANDOM_REPLACE_PROBABILITY = 0.1
IGNORED_LABEL = -100


def apply_mlm_masking(
    examples: DataFrame,
    vocabulary: Vocabulary,
    key: str = "seq_id",
    seed: int = DEFAULT_SEED,
    epoch: int | Column = 0,
    mlm_probability: float = MLM_PROBABILITY,
) -> DataFrame:
    """Add ``input_ids``, a corrupted copy of ``ids``, and ``labels``, the original ids at the selected positions."""
    if vocabulary.size != vocabulary.id_limit:
        raise ValueError(
            "Random replacements need a vocabulary whose ids have no holes"
        )
    row_hash = F.col("row_draw")

    def get_label(token_id: Column, pos: Column) -> Column:
        is_selected = is_cell_id(token_id) & (
            hash_to_fraction(rehash(row_hash, pos)) < mlm_probability
        )
        return F.when(is_selected, token_id).otherwise(IGNORED_LABEL)

    def corrupt_token(token_id: Column, pos: Column) -> Column:
        sample = hash_to_fraction(rehash(row_hash, pos, 1))
        return (
            F.when(F.get("labels", pos) == IGNORED_LABEL, token_id)
            .when(sample < MASK_REPLACE_PROBABILITY, MASK_ID)
            .when(
                sample < MASK_REPLACE_PROBABILITY + RANDOM_REPLACE_PROBABILITY,
                hash_to_index(rehash(row_hash, pos, 2), vocabulary.size),
            )
            .otherwise(token_id)
        )

    return (
        examples.withColumn(
            "row_draw", rehash(seeded_hash(seed, "corrupt", key), epoch)
        )
        .withColumn("labels", projection_barrier(F.transform("ids", get_label)))
        .withColumn("input_ids", F.transform("ids", corrupt_token))
        .drop("row_draw")
    )


def random_position(
    size: Column, key: str = "seq_id", seed: int = DEFAULT_SEED
) -> Column:
    """Sample a position uniformly from 0 to ``size - 1``, deterministically for each value of ``key``."""
    return hash_to_index(seeded_hash(seed, "mask", key), size).cast("int")


def mask_one_word(
    sequences: DataFrame,
    key: str = "seq_id",
    seed: int = DEFAULT_SEED,
    max_len: int = EVALUATION_LENGTH,
) -> DataFrame:
    """Build text evaluation examples by truncating to ``max_len`` words and masking one, which becomes the label."""
    words = truncate_array(split_on_whitespace("trajectory_sequence"), max_len)
    return (
        sequences.filter(has_words("trajectory_sequence"))
        .select(key, words.alias("words"))
        .withColumn("mask_pos", random_position(F.size("words"), key, seed))
        .select(
            key,
            F.size("words").alias("n_kept"),
            "mask_pos",
            join_tokens(
                replace_at("words", F.col("mask_pos"), F.lit(MASK_TOKEN))
            ).alias("masked_sequence"),
            F.get("words", "mask_pos").alias("label_token"),
        )
    )


def mask_id_at(examples: DataFrame, position: Column) -> DataFrame:
    """Mask ``ids`` at ``position``, and add ``label_id`` and the ``mask_positions`` model input."""
    mask_pos = F.col("hidden_pos")
    columns = {
        "label_id": F.get("ids", mask_pos),
        "ids": replace_at("ids", mask_pos, F.lit(MASK_ID)),
        "mask_positions": F.array(mask_pos),
    }
    return (
        examples.withColumn("hidden_pos", position.cast("int"))
        .withColumns(columns)
        .drop("hidden_pos")
    )


def crop_around_mask(masked: DataFrame, max_len: int | None) -> DataFrame:
    """Crop single-mask rows to at most ``max_len`` ids, keeping the mask as close to the centre as possible."""
    if max_len is None:
        return masked
    position = F.get("mask_positions", 0)
    start = F.greatest(
        F.least(position - max_len // 2, F.size("ids") - max_len), F.lit(0)
    )
    return masked.withColumns(
        {
            "ids": F.slice("ids", start + 1, max_len),
            "mask_positions": F.array(position - start),
        }
    )


def _filter_mask_candidates(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", "masked_sequence").filter(
        F.col("masked_sequence").contains(MASK_TOKEN)
    )


def encode_requests(
    requests: DataFrame, vocabulary: Vocabulary, max_len: int | None = None
) -> DataFrame:
    """Encode masked requests as model inputs: ``request_id``, ``ids`` and ``mask_positions``."""
    encoded = vocabulary.encode_texts(
        _filter_mask_candidates(requests), "masked_sequence", max_len
    )
    return encoded.select(
        "request_id",
        "ids",
        projection_barrier(array_positions("ids", MASK_ID)).alias("mask_positions"),
    )


def find_bounded_mask_spans(requests: DataFrame) -> DataFrame:
    """Return one row per span of consecutive masks with a token on each side, ``from_cell`` and ``to_cell``."""

    def find_span_edges(offset: int) -> Column:
        return F.filter(
            "masks", lambda pos: ~F.get("tokens", pos + offset).eqNullSafe(MASK_TOKEN)
        )

    def build_span(first: Column, last: Column) -> Column:
        return F.struct(
            first.alias("start_pos"),
            (last - first + 1).alias("span_len"),
            F.get("tokens", first - 1).alias("from_cell"),
            F.get("tokens", last + 1).alias("to_cell"),
        )

    return (
        _filter_mask_candidates(requests)
        .withColumn("tokens", tokens_of("masked_sequence"))
        .withColumn("masks", array_positions("tokens", MASK_TOKEN))
        .select(
            "request_id",
            F.inline(F.zip_with(find_span_edges(-1), find_span_edges(1), build_span)),
        )
        .dropna(subset=["from_cell", "to_cell"])
    )
