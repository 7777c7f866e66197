"""Read and write a vocabulary as a token-to-id JSON object, the format that tokenizers use."""

import json
from collections.abc import Iterator
from itertools import batched

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from hextrail.operators.vocabulary import Vocabulary
from hextrail.scratch import checkpoint
from hextrail.sources import files

_ENTRIES_PER_WRITE = 10_000
_ESCAPED_COMMA = r"\u002c"


def write_vocab_json(vocabulary: Vocabulary, path: str) -> None:
    """Write the vocabulary in chunks to avoid holding the whole JSON object in memory."""

    def generate_chunks() -> Iterator[str]:
        prefix = "{\n"
        for entries in batched(vocabulary.entries(), _ENTRIES_PER_WRITE):
            yield prefix + ",\n".join(
                f"{_quote_token(token)}: {token_id}" for token, token_id in entries
            )
            prefix = ",\n"
        yield "\n}\n"

    files.write_text(vocabulary.table.sparkSession, path, generate_chunks())


def _quote_token(token: str) -> str:
    return json.dumps(token).replace(",", _ESCAPED_COMMA)


def read_vocab_json(spark: SparkSession, path: str) -> Vocabulary:
    """Read and validate a vocabulary, preserving its ids.

    The file is split on commas, so a large one is parsed in parallel even if it is a single line.
    Cell names contain no commas, and ``write_vocab_json`` escapes those in other tokens. If a token
    contains an unescaped comma, this falls back to parsing the file as a whole.
    """
    fragments_df = spark.read.text(
        files.require_path(spark, path, "vocabulary"), lineSep=","
    )
    entry_text = F.regexp_replace("value", r"\A\s*\{|\}\s*\z", "")
    entry = F.from_json(
        F.concat(F.lit("{"), entry_text, F.lit("}")), "map<string, bigint>"
    )
    parse_metrics = Observation()
    n_closing_braces = F.count_if(F.col("value").rlike(r"\}\s*\z")).alias("n_closing")
    n_malformed = F.count_if(F.isnull("entry")).alias("n_broken")
    fragments_df = fragments_df.withColumn("entry", entry).observe(
        parse_metrics, n_closing_braces, n_malformed
    )
    vocab_df = checkpoint(
        fragments_df.select(F.explode_outer("entry").alias("token", "token_id"))
    )
    try:
        if parse_metrics.get["n_broken"]:
            all_entries = F.explode_outer(
                F.from_json("value", "map<string, bigint>")
            ).alias("token", "token_id")
            vocab_df = checkpoint(
                spark.read.text(path, wholetext=True).select(all_entries)
            )
        elif parse_metrics.get["n_closing"] != 1:
            raise ValueError("It is cut off, or holds more than one object")
        return Vocabulary(vocab_df).validated()
    except ValueError as error:
        raise ValueError(
            f"{path} is not a usable JSON object of token to id. {error}"
        ) from error
