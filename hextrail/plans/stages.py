"""Plans that export tables to the pipeline's interchange files and run the stages on them.

``output_dir`` is the workspace directory. Rerunning with the same directory reuses the exports of unchanged tables.
"""

from collections.abc import Callable
from functools import reduce
from itertools import batched
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hextrail.functions.draws import is_held_out
from hextrail.functions.tokens import TRAINING_LENGTH, has_tokens
from hextrail.jobs.runner import (
    ALL,
    EVALUATION,
    PREPROCESSING,
    PRETRAINING,
    run,
    run_with_report,
)
from hextrail.jobs.splitting import read_split_files, split_files
from hextrail.jobs.stages import fit_and_save, read_predictions, read_preprocessed
from hextrail.jobs.workspace import Settings, Workspace
from hextrail.models.base import predict
from hextrail.models.store import load_model
from hextrail.operators.masking import mask_id_at
from hextrail.operators.metrics import METRIC_NAMES
from hextrail.operators.sampling import EVAL, TEST, assign_splits
from hextrail.operators.trips import count_cells
from hextrail.operators.vocabulary import Vocabulary
from hextrail.plans.inputs import read_corpus, read_saved_vocabulary, read_valid_trips
from hextrail.scratch import new_scratch_path
from hextrail.sources import csv_files
from hextrail.sources.files import VersionedOutput, fingerprint
from hextrail.sources.splits import read_splits, write_splits
from hextrail.sources.tables import Tables
from hextrail.sources.vocab_json import read_vocab_json, write_vocab_json

_CORPUS_STATS_SCHEMA = (
    "n_cells bigint, vocab_size bigint, mean_len double, min_len int, max_len int"
)
_SPLIT_COUNTS_SCHEMA = "n_train bigint, n_eval bigint, n_test bigint"
_METRICS_SCHEMA = ", ".join(f"{name} double" for name in METRIC_NAMES)


def _resolve_workspace_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_scratch_path(spark, "workspace")


def _export_table(
    tables: Tables,
    table_name: str,
    export_dir: str,
    write_fn: Callable[[DataFrame, str], Any],
) -> str:
    """Export a table under ``export_dir`` with ``write_fn`` unless an up-to-date export exists, and return its path."""
    spark = tables.spark
    versioned_output = VersionedOutput(
        spark, f"{export_dir}/{fingerprint(spark, tables.path(table_name))}"
    )
    if not versioned_output.exists():
        with versioned_output.new() as path:
            write_fn(tables.read(table_name), path)
    return versioned_output.current()


def _create_trips_workspace(
    spark: SparkSession, tables_dir: str, output_dir: str | None
) -> Workspace:
    workspace_dir = _resolve_workspace_dir(spark, output_dir)
    trips_path = _export_table(
        Tables(spark, tables_dir),
        "trips",
        f"{workspace_dir}/exports/trips",
        csv_files.write_csv,
    )
    return Workspace(spark, workspace_dir, trips_path)


def _create_corpus_workspace(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None,
    with_holdout: bool = False,
) -> Workspace:
    """Create a workspace from the corpus and its vocabulary, optionally with the fixed holdout set in a separate file."""
    tables = Tables(spark, tables_dir)
    workspace_dir = _resolve_workspace_dir(spark, output_dir)

    def export_sequences(
        export_name: str, write_fn: Callable[[DataFrame, str], Any]
    ) -> str:
        return _export_table(
            tables, "cell_sequences", f"{workspace_dir}/exports/{export_name}", write_fn
        )

    def write_vocabulary(df: DataFrame, path: str) -> None:
        write_vocab_json(Vocabulary(df), path)

    def write_holdout(df: DataFrame, path: str) -> None:
        csv_files.write_one_csv(
            _select_sequence_text(df.filter(is_held_out("seq_id"))),
            f"{path}/held_out.csv",
        )

    vocabulary_path = _export_table(
        tables, "saved_vocab", f"{workspace_dir}/exports/vocabulary", write_vocabulary
    )
    if not with_holdout:
        return Workspace(
            spark,
            workspace_dir,
            sequences=export_sequences("corpus", csv_files.write_csv),
            vocabulary=vocabulary_path,
        )
    train_path = export_sequences(
        "train",
        lambda df, path: csv_files.write_csv(
            _select_sequence_text(df.filter(~is_held_out("seq_id"))), path
        ),
    )
    holdout_path = f"{export_sequences('holdout', write_holdout)}/held_out.csv"
    return Workspace(
        spark,
        workspace_dir,
        sequences=train_path,
        vocabulary=vocabulary_path,
        holdout=holdout_path,
    )


def _select_sequence_text(sequences: DataFrame) -> DataFrame:
    """Select only the sequence text, without ids, to match the format used by external tools."""
    return sequences.select("trajectory_sequence").toDF(csv_files.SEQUENCE_HEADER)


def _read_sequences_with_ids(spark: SparkSession, path: str) -> DataFrame:
    return csv_files.read_sequences_csv(spark, path).withColumn(
        "seq_id", F.col("seq_id").cast("bigint")
    )


def _create_report_df(
    spark: SparkSession, report: dict[str, Any], schema: str
) -> DataFrame:
    columns = [
        F.lit(report[field.name]).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(1, numPartitions=1).select(*columns)


def read_trips_csv(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the trips table to CSV and read it back with the preprocessing reader."""
    return csv_files.read_trips_csv(
        spark, _create_trips_workspace(spark, tables_dir, output_dir).trips
    )


def write_sequences(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as CSV files with headers, superseding any previous version, and read it back."""
    with VersionedOutput(
        spark, f"{_resolve_workspace_dir(spark, output_dir)}/corpus"
    ).new() as path:
        csv_files.write_csv(read_corpus(spark, tables_dir), path)
    return _read_sequences_with_ids(spark, path)


def read_sequences(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the corpus to CSV and read it back as training does: by column name, keeping only rows with tokens."""
    sequences = _read_sequences_with_ids(
        spark, _create_corpus_workspace(spark, tables_dir, output_dir).sequences
    )
    return sequences.filter(has_tokens("trajectory_sequence"))


def split_sequence_files(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the corpus to CSV without ids, split it into training files and a holdout file, and return their rows."""
    tables = Tables(spark, tables_dir)
    workspace_dir = _resolve_workspace_dir(spark, output_dir)

    def write_sequence_text(df: DataFrame, path: str) -> None:
        csv_files.write_csv(_select_sequence_text(df), path)

    source_path = _export_table(
        tables, "cell_sequences", f"{workspace_dir}/exports/texts", write_sequence_text
    )
    split_files(spark, source_path, f"{workspace_dir}/split_files")
    splits = read_split_files(spark, f"{workspace_dir}/split_files")
    return reduce(
        DataFrame.union,
        (df.withColumn("split_name", F.lit(name)) for name, df in splits.items()),
    )


def vocab_store(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a vocabulary from the trips table, write it as one JSON object, and return the reloaded tokens and ids."""
    path = Workspace(spark, _resolve_workspace_dir(spark, output_dir)).vocabulary
    write_vocab_json(
        Vocabulary.build(count_cells(read_valid_trips(spark, tables_dir))), path
    )
    return read_vocab_json(spark, path).table


def holdout_store(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus partitioned by split, then read back only the test split's files, as evaluation does."""
    splits_dir = Workspace(spark, _resolve_workspace_dir(spark, output_dir)).splits
    with_splits, split_sizes = assign_splits(
        read_corpus(spark, tables_dir).filter(has_tokens("trajectory_sequence"))
    )
    write_splits(with_splits, split_sizes, splits_dir)
    return read_splits(spark, splits_dir, TEST).select(
        F.col("seq_id").cast("bigint"), "trajectory_sequence"
    )


def preprocess(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run preprocessing on the exported trips and return the stage report."""
    report = run(PREPROCESSING, _create_trips_workspace(spark, tables_dir, output_dir))
    return _create_report_df(
        spark,
        report,
        f"n_trips bigint, n_empty bigint, n_invalid bigint, {_CORPUS_STATS_SCHEMA}",
    )


def preprocess_trips(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run preprocessing on the exported trips and return the saved cell sequences."""
    workspace = _create_trips_workspace(spark, tables_dir, output_dir)
    run(PREPROCESSING, workspace)
    return read_preprocessed(workspace)


def pretrain(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run training on the corpus and return the stage report."""
    return _create_report_df(
        spark,
        run(PRETRAINING, _create_corpus_workspace(spark, tables_dir, output_dir)),
        _SPLIT_COUNTS_SCHEMA,
    )


def pretrain_model(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the corpus and return split assignments, with the saved model's midpoint prediction per eval sequence."""
    workspace = _create_corpus_workspace(spark, tables_dir, output_dir)
    run(PRETRAINING, workspace)
    model, vocabulary = load_model(spark, workspace.model)
    examples = vocabulary.encode_texts(
        read_splits(spark, workspace.splits), max_len=TRAINING_LENGTH
    ).select(
        F.col("seq_id").cast("bigint"),
        "split_name",
        F.least("n_tokens", F.lit(TRAINING_LENGTH)).alias("n_ids"),
        "ids",
    )
    is_eval = F.col("split_name") == EVAL
    predictions = predict(
        model, mask_id_at(examples.filter(is_eval), F.floor(F.col("n_ids") / 2))
    )
    result = predictions.unionByName(
        examples.filter(~is_eval), allowMissingColumns=True
    )
    return result.select("seq_id", "split_name", "n_ids", "label_id", "pred_id")


def _run_evaluation(
    spark: SparkSession, tables_dir: str, output_dir: str | None
) -> tuple[Workspace, dict[str, Any]]:
    workspace = _create_corpus_workspace(spark, tables_dir, output_dir)
    run(PRETRAINING, workspace)
    return workspace, run(EVALUATION, workspace)


def evaluate(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run training and evaluation on the corpus and return the imputed cell for each test sequence."""
    workspace, _ = _run_evaluation(spark, tables_dir, output_dir)
    return (
        read_predictions(workspace)
        .withColumn("seq_id", F.col("seq_id").cast("bigint"))
        .drop("kept_sequence")
    )


def evaluate_model(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run training and evaluation on the corpus and return test accuracy and weighted precision, recall and F1."""
    _, report = _run_evaluation(spark, tables_dir, output_dir)
    return _create_report_df(
        spark, report, f"n_scored bigint, {_METRICS_SCHEMA}"
    ).withColumnRenamed("n_scored", "n_test")


def run_all_stages(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all three stages, starting from the exported raw trip files, and return their reports as one row."""
    report = run(ALL, _create_trips_workspace(spark, tables_dir, output_dir))
    return _create_report_df(
        spark,
        report,
        f"n_trips bigint, {_CORPUS_STATS_SCHEMA}, {_SPLIT_COUNTS_SCHEMA}, {_METRICS_SCHEMA}",
    )


def run_global_stages(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all three stages on the global H3 grid and return each trip's cells and split, with test trip predictions."""
    workspace = _create_trips_workspace(spark, tables_dir, output_dir)
    run(ALL, workspace, Settings(grid="h3"))
    splits = read_splits(spark, workspace.splits)
    is_test = F.col("split_name") == TEST
    predictions = splits.filter(is_test).join(read_predictions(workspace), "seq_id")
    result = predictions.unionByName(splits.filter(~is_test), allowMissingColumns=True)
    return result.select(
        F.col("trip_id").cast("bigint"),
        "trajectory_sequence",
        "split_name",
        "mask_pos",
        "pred_cell",
    )


def evaluate_holdout_file(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on an existing sequence directory and vocabulary, and predict one masked cell per sequence in a holdout CSV."""
    workspace = _create_corpus_workspace(
        spark, tables_dir, output_dir, with_holdout=True
    )
    run(ALL, workspace)
    return read_predictions(workspace).select(
        "kept_sequence", "mask_pos", "label_id", "pred_id"
    )


def report_training_loss(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the network for one epoch, reporting training loss and loss on the fixed holdout set after each tenth."""
    workspace = Workspace(spark, _resolve_workspace_dir(spark, output_dir))
    settings = Settings("neural", epochs=1, loss_reports=10)
    sequences = read_corpus(spark, tables_dir).filter(has_tokens("trajectory_sequence"))
    training = sequences.filter(~is_held_out("seq_id"))
    held_out = sequences.filter(is_held_out("seq_id"))

    def run_training(workspace: Workspace, settings: Settings) -> dict[str, Any]:
        losses = fit_and_save(
            workspace,
            settings,
            read_saved_vocabulary(spark, tables_dir),
            training,
            held_out,
        )
        return {
            "n_train": training.count(),
            "n_eval": held_out.count(),
            "n_test": 0,
            **losses,
        }

    cycles = run_with_report(
        PRETRAINING, run_training, workspace, settings, origin={"tables": tables_dir}
    )["losses"]
    rows, n_seen = [], 0
    for interval_no, interval_cycles in enumerate(
        batched(cycles, len(cycles) // settings.loss_reports), 1
    ):
        n_seen += sum(cycle["n_sequences"] for cycle in interval_cycles)
        n_masked = sum(cycle["n_picked"] for cycle in interval_cycles)
        total_loss = sum(
            cycle["n_picked"] * (cycle["train_loss"] or 0.0)
            for cycle in interval_cycles
        )
        rows.append(
            (
                interval_no,
                n_seen,
                n_masked,
                total_loss / n_masked if n_masked else None,
                interval_cycles[-1]["eval_loss"],
            )
        )
    return spark.createDataFrame(
        rows,
        "tenth_no int, n_seen bigint, n_picked bigint, train_loss double, eval_loss double",
    )
