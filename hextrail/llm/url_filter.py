"""Allow or block URLs using explicit rules, falling back to a character n-gram classifier when no rule matches."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple, Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hextrail.llm.documents import lower_ascii
from hextrail.scratch import checkpoint

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (3, 4, 5)


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression on the hashed character 3- to 5-grams of host and path.

    Only the fitted coefficients and intercept are stored. The MLlib model object references the session,
    which cannot always be serialized for tasks.
    """

    weights: tuple[float, ...]
    intercept: float

    @classmethod
    def fit(
        cls,
        labelled_urls: DataFrame,
        max_examples: int = 100_000,
        n_features: int = 1 << 16,
        reg_param: float = 1e-3,
    ) -> Self:
        """Train on ``url`` and the boolean ``blocked``, using at most ``max_examples`` rows sampled by hash.

        Duplicates and rows with a null in either column are dropped, and class weights are balanced. With only
        one class in the training data the model always predicts that class, and with no data it allows every URL.
        """
        examples = (
            labelled_urls.select("url", F.col("blocked").cast("double").alias("label"))
            .dropna()
            .distinct()
        )
        examples = checkpoint(
            examples.orderBy(F.xxhash64("url"), "url", "label").limit(max_examples)
        )
        positive_rate = examples.agg(F.avg("label")).first()[0] or 0.0
        if positive_rate in (0, 1):
            return cls((0.0,), math.inf if positive_rate else -math.inf)
        class_weight = (
            F.when(F.col("label") == 1, 1 - positive_rate)
            .otherwise(positive_rate)
            .alias("weight")
        )
        estimator = LogisticRegression(
            regParam=reg_param, standardization=False, weightCol="weight", maxIter=30
        )
        with_ngrams = examples.select(
            *_parse_host_and_path(), "label", class_weight
        ).withColumn("grams", _ngram_hashes())
        hashing_tf = HashingTF(
            numFeatures=n_features, binary=True, inputCol="grams", outputCol="features"
        )
        model = estimator.fit(hashing_tf.transform(with_ngrams))
        return cls(tuple(model.coefficients.toArray().tolist()), model.intercept)

    def score(self, urls: DataFrame) -> DataFrame:
        """Add ``block_probability`` to a DataFrame with ``host`` and ``path`` columns."""
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")
        # Reproduce the feature index that ``HashingTF`` assigns to an integer term.
        features = F.array_distinct(
            F.transform(
                _ngram_hashes(), lambda ngram: F.pmod(F.hash(ngram), len(self.weights))
            )
        )
        margin = F.aggregate(
            features, F.lit(self.intercept), lambda acc, feature: acc + weights[feature]
        )
        return urls.withColumn("block_probability", 1 / (1 + F.exp(-margin)))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each ``url``, returning ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The longest matching rule takes precedence, with ties broken by list order; ``rule`` is its host and path.
    If no rule matches, ``rule`` is null and the URL is blocked if its probability exceeds ``threshold``.

    URLs that are null or lack ``://`` are classified with an empty host and path. Long URLs are not
    truncated. Rows are classified independently, so null ids and duplicate rows are preserved, and empty
    input gives empty output. Other columns are ignored, and no shuffle is needed.
    """
    scored = model.score(pages.select("page_id", *_parse_host_and_path()))
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    model_verdict = F.when(F.col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    classified = scored.withColumn(
        "decision", F.coalesce(*rule_matches, F.array(F.lit(None), model_verdict))
    )
    rule = F.col("decision")[0].alias("rule")
    verdict = F.col("decision")[1].alias("verdict")
    return classified.select(
        "page_id", "host", "path", rule, verdict, "block_probability"
    )


def _parse_host_and_path() -> list[Column]:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return [lower_ascii(host).alias("host"), path.alias("path")]


def _ngram_hashes() -> Column:
    """Return hashed character n-grams of host and path, including boundary markers and namespaced by column name."""

    def hash_ngrams(col_name: str) -> Column:
        padded = F.concat(F.lit("^"), F.lower(col_name), F.lit("$"))
        ngrams = (
            F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{length}}}))"))
            for length in _NGRAM_LENGTHS
        )
        return F.transform(
            F.concat(*ngrams), lambda ngram: F.hash(F.lit(col_name), ngram)
        )

    return F.concat(hash_ngrams("host"), hash_ngrams("path"))
