"""Plans that fit models on the input tables and evaluate them on held-out data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hextrail.functions.arrays import truncate_array
from hextrail.functions.clock import floor_timestamp
from hextrail.functions.draws import is_held_out
from hextrail.functions.tokens import EVALUATION_LENGTH, TRAINING_LENGTH
from hextrail.models import studies
from hextrail.models.base import StorableModel, predict, rank_cells
from hextrail.models.context import ContextModel
from hextrail.models.continuation import backtest_endings
from hextrail.models.embeddings import train_embeddings
from hextrail.models.neural.encoder import SavedEncoder
from hextrail.models.neural.model import NetworkModel
from hextrail.models.restoration import backtest_thinning
from hextrail.models.store import fit_model, load_model, save_model
from hextrail.operators.history import backtest_spans
from hextrail.operators.masking import (
    crop_around_mask,
    encode_requests,
    mask_id_at,
    random_position,
)
from hextrail.operators.metrics import weighted_metrics
from hextrail.operators.vocabulary import Vocabulary
from hextrail.plans.inputs import (
    read_corpus,
    read_distinct_valid_trips,
    read_encoded_corpus,
    resolve_output_path,
    read_mask_requests,
    save_and_reload,
    read_saved_vocabulary,
)
from hextrail.scratch import checkpoint, new_scratch_path


def _fit_and_reload(
    kind: str, examples: DataFrame, vocabulary: Vocabulary, output_dir: str | None
) -> StorableModel:
    """Fit and save a model, then reload it from storage as a separate run would."""
    spark = examples.sparkSession
    base_dir = output_dir or new_scratch_path(spark, "model")
    model, _ = fit_model(kind, examples, vocabulary, f"{base_dir}/training")
    save_model(model, vocabulary, f"{base_dir}/model")
    model, _ = load_model(spark, f"{base_dir}/model", kind)
    return model


def fit_context_model(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a context model, and return its cell counts per context at five backoff levels."""
    return _fit_and_reload(
        ContextModel.kind, *read_encoded_corpus(spark, tables_dir), output_dir
    ).counts_with_totals()


def model_store(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a context model, reload it by kind, and return its size per backoff level."""
    model = _fit_and_reload(
        ContextModel.kind, *read_encoded_corpus(spark, tables_dir), output_dir
    )
    return model.counts.groupBy(F.lit(model.kind).alias("kind"), "backoff_level").agg(
        F.countDistinct("context").alias("n_contexts"),
        F.count("*").alias("n_counts"),
        F.sum("n").alias("n_positions"),
    )


def model_reads_by_hour(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the fraction of a saved context model that each hour's requests would read, to guide bucket sizing."""
    examples, vocabulary = read_encoded_corpus(spark, tables_dir)
    model = _fit_and_reload(ContextModel.kind, examples, vocabulary, output_dir)
    requests = read_mask_requests(spark, tables_dir)
    request_hours = requests.select(
        "request_id", floor_timestamp("requested_at", 3600).alias("hour_start")
    )
    reads = model.reads_for(
        encode_requests(requests, vocabulary).join(request_hours, "request_id"),
        "hour_start",
    )
    return reads.withColumn(
        "share_read", F.try_divide("n_counts_read", F.lit(model.counts.count()))
    )


def fit_neural_model(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the window network, and score each position of the held-out sequences as if it were masked.

    Training uses the first 128 ids of each sequence and evaluation uses the first 500.
    Rerunning with the same ``output_dir`` resumes interrupted training from the latest checkpoint.
    """
    examples, vocabulary = read_encoded_corpus(spark, tables_dir, EVALUATION_LENGTH)
    training = examples.filter(~is_held_out("seq_id")).withColumn(
        "ids", truncate_array("ids", TRAINING_LENGTH)
    )
    model = _fit_and_reload(NetworkModel.kind, training, vocabulary, output_dir)

    held_out = examples.filter(is_held_out("seq_id")).select("seq_id", "ids")
    with_mask_positions = held_out.withColumn(
        "mask_positions", F.sequence(F.lit(0), F.size("ids") - 1)
    )
    predictions = predict(model, with_mask_positions).select(
        "seq_id", F.col("mask_pos").alias("pos"), "pred_id", "score"
    )
    labels = held_out.select(
        "seq_id", F.posexplode_outer("ids").alias("pos", "label_id")
    )
    return labels.join(predictions.hint("merge"), ["seq_id", "pos"])


def rank_with_network(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a window network's top five cells per mask, their exact probabilities, and the number of logits computed."""
    examples, vocabulary = read_encoded_corpus(spark, tables_dir)
    model = _fit_and_reload(NetworkModel.kind, examples, vocabulary, output_dir)
    ranked = rank_cells(model, vocabulary, read_mask_requests(spark, tables_dir))
    return ranked.select(
        "request_id", "mask_pos", "rank_no", "cell", "score", "n_logits"
    )


def retrain_saved_encoder(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fine-tune the saved encoder for one epoch, save it, and return the reloaded weights.

    Training excludes the fixed holdout set and uses the first 128 ids of each sequence.
    Rerunning with the same ``output_dir`` resumes interrupted training from the latest checkpoint.
    """
    examples, vocabulary = read_encoded_corpus(spark, tables_dir, TRAINING_LENGTH)
    base_dir = output_dir or new_scratch_path(spark, "encoder")
    training = examples.filter(~is_held_out("seq_id"))
    encoder, _ = SavedEncoder.read(spark, tables_dir).trained_further(
        training, vocabulary, f"{base_dir}/training"
    )
    save_model(encoder, vocabulary, f"{base_dir}/model")
    reloaded, _ = load_model(spark, f"{base_dir}/model", SavedEncoder.kind)
    return reloaded.all_weights()


def evaluate_saved_encoder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate the saved encoder on the full corpus, with one cell masked per sequence.

    The mask position is ``seq_id`` modulo the sequence length, so other models can use the same masks.
    """
    examples, vocabulary = read_encoded_corpus(spark, tables_dir, EVALUATION_LENGTH)
    encoder = SavedEncoder.read(spark, tables_dir).checked_against(vocabulary)
    masked = mask_id_at(examples.drop("n_tokens"), F.pmod("seq_id", F.size("ids")))
    return weighted_metrics(predict(encoder, masked)).drop("n_failed")


def compare_model_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate the context model, the window network and the saved encoder on the same masks.

    The first two are trained on full sequences, and any position may be masked. The encoder has a maximum
    sequence length, so its input is cropped to a window around the mask.
    """
    examples, vocabulary = read_encoded_corpus(spark, tables_dir)
    examples = checkpoint(examples)
    training = examples.filter(~is_held_out("seq_id"))
    network, _ = fit_model(
        NetworkModel.kind, training, vocabulary, new_scratch_path(spark, "training")
    )
    models = [
        ContextModel.fit(training),
        network,
        SavedEncoder.read(spark, tables_dir).checked_against(vocabulary),
    ]
    masked = mask_id_at(
        examples.filter(is_held_out("seq_id")), random_position(F.size("ids"))
    )
    prediction_dfs = [
        predict(model, crop_around_mask(masked, model.max_len)).withColumn(
            "kind", F.lit(model.kind)
        )
        for model in models
    ]
    predictions = reduce(
        DataFrame.union,
        (df.select("kind", "label_id", "pred_id") for df in prediction_dfs),
    )
    return weighted_metrics(predictions, "kind").drop("n_failed")


def evaluate_span_filling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mask 30 seconds to 4 minutes of each held-out sequence, impute it from history, and count the correct cells."""
    return backtest_spans(
        read_corpus(spark, tables_dir), read_saved_vocabulary(spark, tables_dir)
    )


def learn_cell_embeddings(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save an embedding for each cell based on cell co-occurrence within trips."""
    examples, vocabulary = read_encoded_corpus(spark, tables_dir)
    embeddings = vocabulary.decode(
        train_embeddings(examples), "token_id", "cell"
    ).select("cell", "n_tokens", "embedding")
    return save_and_reload(embeddings, output_dir, "embeddings")


def restore_thinned_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downsample held-out trips to one point per two minutes and compare reconstruction error with linear interpolation."""
    return backtest_thinning(read_distinct_valid_trips(spark, tables_dir))


def complete_trip_ends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mask the last minute of held-out sequences and predict it from the preceding cells."""
    examples, _ = read_encoded_corpus(spark, tables_dir)
    return backtest_endings(examples)


def cross_validate_context_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the context model, scoring its top-1 and top-5 predictions."""
    examples, _ = read_encoded_corpus(spark, tables_dir)
    return studies.cross_validate(examples)


def tune_context_model(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grid-search context width and minimum support on held-out sequences, and save the best model."""
    examples, vocabulary = read_encoded_corpus(spark, tables_dir)
    report, best_model = studies.tune(examples)
    save_model(best_model, vocabulary, resolve_output_path(spark, output_dir, "model"))
    return report


def baseline_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the accuracy of the naive baselines that any model should outperform."""
    return studies.score_baselines(
        read_corpus(spark, tables_dir), read_saved_vocabulary(spark, tables_dir)
    )


def accuracy_by_sparsity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how imputation accuracy degrades with distance to the nearest known points."""
    return studies.score_by_context_distance(*read_encoded_corpus(spark, tables_dir))


def accuracy_by_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare imputation error in metres at three resolutions, since accuracy alone favours coarse cells."""
    return studies.score_by_resolution(read_distinct_valid_trips(spark, tables_dir))
