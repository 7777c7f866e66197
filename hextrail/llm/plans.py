"""Predefined queries that run each text operator on a directory of Parquet tables and summarise the result.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hextrail.llm.decontamination import find_overlaps
from hextrail.llm.documents import doc_id, text_bytes
from hextrail.llm.exact_dedup import find_duplicates
from hextrail.llm.packing import tokenize_into_pieces, pack_pieces
from hextrail.llm.periodic import find_runs
from hextrail.llm.pii import PATTERN_KINDS, Tagger, find_personal_data
from hextrail.llm.pii_examples import generate_training_examples
from hextrail.llm.repeats import remove_repeats
from hextrail.llm.secret_scan import scan_secrets
from hextrail.llm.sharding import assign_shards
from hextrail.llm.simhash import find_near_duplicates
from hextrail.llm.token_files import read_token_files, write_token_files
from hextrail.llm.tokenizing import resolve_tokenizer_path
from hextrail.llm.toxicity import SeverityModel
from hextrail.llm.url_examples import generate_training_urls
from hextrail.llm.url_filter import Rule, UrlModel, classify_urls
from hextrail.scratch import new_scratch_path

SEQUENCE_TOKENS = 2048
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def read_table(
    spark: SparkSession, tables_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and list each document's secrets as ``kind:start:end``, with a hash of the pattern matches only."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def count_findings(kind: str) -> Column:
        return F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")

    pattern_kinds = ("assign", "access", "hex")
    return scan_secrets(read_table(spark, tables_dir)).select(
        "doc_id",
        *map(count_findings, pattern_kinds),
        F.sha2(_format_spans(filter_findings(*pattern_kinds)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("findings")).alias("spans"),
        count_findings("novel"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 200 bytes, and summarise each document's removed and remaining text."""
    return remove_repeats(read_table(spark, tables_dir), window=200).select(
        "doc_id",
        "n_bytes",
        _total_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_offsets(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and token id checksum."""
    path = output_dir or new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, tables_dir),
        path,
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        end_id=1,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's benchmark contamination and the matching items, using ten-word windows."""
    overlaps_df = find_overlaps(
        read_table(spark, tables_dir),
        read_table(spark, tables_dir, "benchmark"),
        window=10,
    )
    return overlaps_df.select(
        "doc_id",
        "n_words",
        _total_length("spans").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("longest_match") > 0).alias("contaminated"),
        "longest_match",
    )


def url_verdicts(
    spark: SparkSession, tables_dir: str, labelled_df: DataFrame | None = None
) -> DataFrame:
    """Classify page URLs by rule, falling back to a model trained on ``labelled_df`` (synthetic URLs by default)."""
    model = UrlModel.fit(
        generate_training_urls(spark) if labelled_df is None else labelled_df
    )
    return classify_urls(read_table(spark, tables_dir, "pages"), model, URL_RULES)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the largest id in each group as kept."""
    duplicates_df = find_duplicates(read_table(spark, tables_dir), keep="largest")
    return duplicates_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def fit_severity_model(spark: SparkSession, tables_dir: str) -> SeverityModel:
    """Fit a model with four severity grades, from clean to severe, using the toxicity flags in ``labels``."""
    return SeverityModel.fit_from_flags(
        read_table(spark, tables_dir), read_table(spark, tables_dir, "labels")
    )


def toxicity_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's expected severity and whether it is toxic."""
    return fit_severity_model(spark, tables_dir).predict(read_table(spark, tables_dir))


def hilbert_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partition documents into eight shards with equal row counts, clustered by language, source and size."""
    size = F.octet_length(text_bytes()).cast("long") + 1
    checksum = F.crc32(text_bytes())
    metadata_df = read_table(spark, tables_dir).select(
        doc_id(), "lang", "source", size.alias("size"), checksum.alias("text_crc32")
    )
    shards_df = assign_shards(
        metadata_df,
        ["lang", "source", "size"],
        n_shards=8,
        tie_breakers=["text_crc32", "doc_id"],
    )
    balance_mode = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return shards_df.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_mode,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each document's SimHash over three-word shingles, and cluster fingerprints within Hamming distance 3."""
    clusters_df = find_near_duplicates(
        read_table(spark, tables_dir), shingle_words=3, max_distance=3
    )
    return clusters_df.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents with byte-level BPE (end token 0) into pieces that fit a sequence, each with a checksum."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    pieces_df = tokenize_into_pieces(
        documents, tokenizer_path, end_id=0, capacity=SEQUENCE_TOKENS
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece a position in a packed training sequence of 2,048 tokens."""
    return pack_pieces(
        training_pieces(read_table(spark, tables_dir), tokenizer_dir).drop("ids"),
        SEQUENCE_TOKENS,
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and hash each document's PII pattern matches, and list them together with the tagger's spans."""
    matches = F.filter("spans", lambda span: span["matched"])

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(matches, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(
        read_table(spark, tables_dir), Tagger.fit(generate_training_examples(spark))
    ).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        F.sha2(_format_spans(matches), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
        F.size(F.array_remove("spans.tagged", False)).cast("long").alias("n_tagged"),
    )


def summarise_runs(documents: DataFrame) -> DataFrame:
    """Return each document's periodic run count, its first longest run, and hashes of its runs and collapsed text."""
    max_length = F.array_max("runs.length")
    longest_run = F.get(
        "runs", F.array_position("runs.length", max_length).cast("int") - 1
    )
    run_lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return (
        find_runs(documents, min_length=6, min_exponent=4)
        .withColumn("longest", longest_run)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "longest.*",
            F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
            F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
            "n_words",
        )
    )


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
        ",",
    )


def _total_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
