"""Plans that impute missing cells for masked tokens, masked spans and jumps."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from hextrail.ml import CellImputer
from hextrail.models.base import fill_requests, rank_cells
from hextrail.models.context import ContextModel
from hextrail.models.neural.encoder import SavedEncoder
from hextrail.models.repair import repair_spikes
from hextrail.models.stepwise import fill_stepwise
from hextrail.operators.corpus import count_pairs
from hextrail.operators.history import fill_from_history
from hextrail.operators.masking import find_bounded_mask_spans, encode_requests
from hextrail.operators.routes import decode_spans, densify, unroutable_jumps
from hextrail.plans.inputs import (
    read_corpus,
    read_distinct_valid_trips,
    read_encoded_corpus,
    resolve_output_path,
    read_mask_requests,
    save_and_reload,
    read_saved_vocabulary,
    read_valid_trips,
)
from hextrail.sources.files import VersionedOutput
from hextrail.sources.vocab_json import write_vocab_json


def _load_known_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = count_pairs(read_corpus(spark, tables_dir))
    return read_saved_vocabulary(spark, tables_dir).keep_known(
        pairs, "from_cell", "to_cell"
    )


def fill_mask_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five cells for each mask, ranked by their corpus frequency in the same context."""
    examples, vocabulary = read_encoded_corpus(spark, tables_dir)
    ranked = rank_cells(
        ContextModel.fit(examples), vocabulary, read_mask_requests(spark, tables_dir)
    )
    return ranked.select(
        "request_id", "mask_pos", "rank_no", "cell", "backoff_level", "score"
    )


def impute_masked(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace each mask with its most likely cell and write the filled requests."""
    examples, vocabulary = read_encoded_corpus(spark, tables_dir)
    filled = fill_requests(
        ContextModel.fit(examples), vocabulary, read_mask_requests(spark, tables_dir)
    )
    return save_and_reload(filled, output_dir, "filled_sequences")


def impute_with_pipeline(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a ``pyspark.ml`` pipeline on the corpus, save it, and fill every request with the reloaded model."""
    with VersionedOutput(
        spark, resolve_output_path(spark, output_dir, "pipeline")
    ).new() as path:
        write_vocab_json(read_saved_vocabulary(spark, tables_dir), f"{path}/vocab.json")
        pipeline = Pipeline(stages=[CellImputer(vocabularyPath=f"{path}/vocab.json")])
        pipeline.fit(read_corpus(spark, tables_dir)).save(f"{path}/model")
    filled = PipelineModel.load(f"{path}/model").transform(
        read_mask_requests(spark, tables_dir)
    )
    return filled.select("request_id", "filled_sequence")


def repair_gps_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the most likely reachable cell as a replacement for each GPS spike in the trip export."""
    examples, vocabulary = read_encoded_corpus(spark, tables_dir)
    return repair_spikes(
        ContextModel.fit(examples), vocabulary, read_valid_trips(spark, tables_dir)
    )


def fill_masks_stepwise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill each request's masks one at a time, highest confidence first, using earlier fills as context."""
    examples, vocabulary = read_encoded_corpus(spark, tables_dir)
    masked = encode_requests(read_mask_requests(spark, tables_dir), vocabulary)
    fills = fill_stepwise(ContextModel.fit(examples), vocabulary, masked)
    decoded = vocabulary.decode(fills, "token_id", "cell")
    return decoded.select("request_id", "mask_pos", "round_no", "cell", "backoff_level")


def score_with_encoder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the saved encoder's top five cells and their probabilities for each mask in its context window."""
    vocabulary = read_saved_vocabulary(spark, tables_dir)
    encoder = SavedEncoder.read(spark, tables_dir).checked_against(vocabulary)
    ranked = rank_cells(encoder, vocabulary, read_mask_requests(spark, tables_dir))
    return ranked.select("request_id", "mask_pos", "rank_no", "cell", "score")


def fill_spans_from_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill each masked span with the most frequent historical subroute that has the same endpoints and length."""
    return fill_from_history(
        find_bounded_mask_spans(read_mask_requests(spark, tables_dir)),
        read_corpus(spark, tables_dir),
    )


def decode_mask_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the most likely path for each masked span between known cells, even if no single trip contains it."""
    spans = find_bounded_mask_spans(read_mask_requests(spark, tables_dir))
    known_endpoint_spans = read_saved_vocabulary(spark, tables_dir).keep_known(
        spans, "from_cell", "to_cell"
    )
    return decode_spans(known_endpoint_spans, _load_known_pairs(spark, tables_dir))


def densify_trips(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the most likely path wherever a trip skips cells, and write the densified trips."""
    densified = densify(
        read_distinct_valid_trips(spark, tables_dir),
        _load_known_pairs(spark, tables_dir),
    )
    return save_and_reload(densified, output_dir, "dense_sequences")


def find_unroutable_jumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find jumps with no path in the transition graph, where the corpus lacks a road or has it only in reverse."""
    return unroutable_jumps(
        read_distinct_valid_trips(spark, tables_dir),
        _load_known_pairs(spark, tables_dir),
    )
