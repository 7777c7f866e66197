"""Grade the toxicity of documents with ordinal regression on word and stem features.

Every term in the labelled texts is a feature, but L1 regularization leaves nearly all weights at zero, so training
uses only an active set. After each fit, a distributed scan finds the remaining terms whose gradient exceeds the
penalty and adds them to the set. This repeats until there are none, which gives the optimum over all terms.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, compress
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hextrail.llm import buffers
from hextrail.llm.documents import doc_id, text_or_empty
from hextrail.llm.ordinal import fit_cumulative_link, tail_probabilities
from hextrail.llm.simhash import shingle_hashes
from hextrail.operators.joins import prepare_lookup_table
from hextrail.operators.ranking import first_per_group
from hextrail.scratch import stored

# Stems let a rare inflection share the weight of a common one.
_STEM_LENGTHS = range(4, 9)
_SLICE_BYTES = 4 << 20
_WHITE_SPACE = re.compile(rb"\s")
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_MAX_EXAMPLES = 30_000
_L1_PENALTY = 0.5
# A gradient that exceeds the penalty by no more than this is within the solver's error.
_TOLERANCE = 0.05
_TERMS_PER_PASS = 2048
_ABUSIVE_SHARE = 0.8
_UNAMBIGUOUS_SHARE = 0.97
# Synthetic examples per abusive term: enough to overcome the L1 penalty, too few to outweigh clean texts.
_LONE_EXAMPLES = 2
_N_BANDS = 4


class _Examples(NamedTuple):
    """A sparse document-term matrix over the active set, in COO format, with each example's grade."""

    terms: list[str]
    rows: np.ndarray
    term_nos: np.ndarray
    grades: np.ndarray

    def with_terms(self, postings: pa.Table) -> "_Examples":
        """Add each ``term`` in ``postings`` to the active set; ``rows`` indexes the examples that contain it."""
        rows = postings["rows"].combine_chunks()
        return self._replace(
            terms=self.terms + postings["term"].to_pylist(),
            rows=np.append(self.rows, rows.flatten()),
            term_nos=np.append(
                self.term_nos, rows.value_parent_indices().to_numpy() + len(self.terms)
            ),
        )

    def with_lone_terms(
        self, is_selected: np.ndarray, is_ambiguous: np.ndarray
    ) -> "_Examples":
        """Add synthetic single-term examples of grade 1 for each selected term, unless it or a stem is ambiguous."""
        texts = [
            term.removesuffix("*") for term in compress(self.terms, is_selected)
        ] * _LONE_EXAMPLES
        rows, term_nos = _find_terms(pa.array(texts, pa.string()), self.terms)
        keep_mask = ~np.isin(rows, rows[is_ambiguous[term_nos]])
        added_rows, rows = np.unique(rows[keep_mask], return_inverse=True)
        return self._replace(
            rows=np.append(self.rows, rows + len(self.grades)),
            term_nos=np.append(self.term_nos, term_nos[keep_mask]),
            grades=np.append(self.grades, np.ones_like(added_rows)),
        )


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model that scores a text by summing its term ``weights``; ``thresholds`` separate ascending ``grades``."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]
    grades: tuple[int, ...]

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_examples: int = _MAX_EXAMPLES
    ) -> Self:
        """Train on ``labels`` with ``doc_id`` and an integer ``grade``, where 0 is clean.

        Samples at most ``max_examples`` labelled documents by id hash and uses all their terms, with no limit on
        count or length. Labels with a null or no matching document are skipped, and an id with multiple labels
        keeps its highest grade. Exact duplicate texts are removed, as are most near-duplicates. With only one
        grade in the training data the model always predicts that grade, and with no data it predicts 0.
        """
        index = _TermIndex(_sample_training_examples(documents, labels, max_examples))
        return cls._fit(index, index.no_terms())[0]

    @classmethod
    def fit_from_flags(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        steps: Sequence[int] = (2, 4),
        max_examples: int = _MAX_EXAMPLES,
    ) -> Self:
        """Train like ``fit``, but on ``labels`` that only have a binary ``toxic`` flag.

        A term is abusive if it is common in flagged texts and rare in clean ones. A flagged document gets grade 1,
        plus one for each cutoff in ``steps`` reached by its count of the abusive terms selected by an initial fit.

        Abusive terms tend to co-occur, so a few of them explain all flags and a sparse model drops the rest.
        To compensate, each abusive term whose stems almost never occur in clean texts is added as a synthetic example.
        """
        flags = labels.select(
            "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("grade")
        )
        index = _TermIndex(_sample_training_examples(documents, flags, max_examples))
        initial_model, examples = cls._fit(
            index, index.no_terms().with_terms(index.abusive())
        )
        if not initial_model.thresholds:
            return initial_model
        doc_freq = np.bincount(examples.term_nos, minlength=len(examples.terms))
        n_flagged = np.bincount(
            examples.term_nos, examples.grades[examples.rows], len(examples.terms)
        )
        is_abusive = n_flagged >= _ABUSIVE_SHARE * (doc_freq + 2)
        is_selected = is_abusive & np.isin(examples.terms, list(initial_model.weights))
        n_abusive = np.bincount(
            examples.rows, is_selected[examples.term_nos], len(examples.grades)
        )
        graded = examples._replace(
            grades=examples.grades * (1 + np.searchsorted(steps, n_abusive, "right"))
        )
        is_ambiguous = n_flagged < _UNAMBIGUOUS_SHARE * doc_freq
        return cls._fit(index, graded.with_lone_terms(is_abusive, is_ambiguous))[0]

    @classmethod
    def _fit(cls, index: "_TermIndex", examples: _Examples) -> tuple[Self, _Examples]:
        """Return the optimal model over all indexed terms, and the examples with the final active set."""
        grades, ranks = np.unique(examples.grades, return_inverse=True)
        if len(grades) < 2:
            return cls({}, (), tuple(grades.tolist()) or (0,)), examples
        while True:
            terms, rows, term_nos, _ = examples
            weights, thresholds = fit_cumulative_link(
                rows, term_nos, ranks, len(terms), _L1_PENALTY
            )
            p_lower, p_higher = tail_probabilities(
                np.bincount(rows, weights[term_nos], len(ranks)), thresholds, ranks
            )
            if not len(
                candidates := index.pulled_by(p_lower - p_higher, except_for=terms)
            ):
                break
            examples = examples.with_terms(candidates)
        nonzero_weights = {
            term: weight
            for term, weight in zip(terms, weights.tolist(), strict=True)
            if weight > 0
        }
        return (
            cls(nonzero_weights, tuple(thresholds.tolist()), tuple(grades.tolist())),
            examples,
        )

    def predict(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``expected_severity``, the median ``grade``, ``toxic_probability`` and ``toxic`` per row.

        A document is toxic if the probability of a grade above 0 exceeds ``threshold``. Null or empty
        texts have no terms and get the lowest score; long texts are not truncated. Rows are scored
        independently, so null ids and duplicate rows are preserved, and empty input gives empty output.
        Other columns are ignored, and no shuffle is needed.
        """
        score = F.col("score")
        increments = list(
            zip(np.diff(self.grades).tolist(), self.thresholds, strict=True)
        )
        expected = sum(
            (
                delta * _exceedance_probability(score, cutoff)
                for delta, cutoff in increments
            ),
            F.lit(float(self.grades[0])),
        )
        median = sum(
            (delta * (score > cutoff).cast("int") for delta, cutoff in increments),
            F.lit(self.grades[0]),
        )
        return documents.select(doc_id(), self._score().alias("score")).select(
            "doc_id",
            expected.alias("expected_severity"),
            median.alias("grade"),
            self._toxic_probability(score).alias("toxic_probability"),
            (self._toxic_probability(score) > threshold).alias("toxic"),
        )

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter out the rows that ``predict`` classifies as toxic, preserving all columns."""
        return documents.filter(self._toxic_probability(self._score()) <= threshold)

    def _toxic_probability(self, score: Column) -> Column:
        n_clean = sum(grade <= 0 for grade in self.grades)
        if 0 < n_clean < len(self.grades):
            return _exceedance_probability(score, self.thresholds[n_clean - 1])
        return F.lit(0.0 if n_clean else 1.0)

    def _score(self) -> Column:
        terms = list(self.weights)
        weights = np.array(list(self.weights.values()))

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            rows, term_nos = _find_terms(texts, terms)
            return pa.array(
                np.bincount(rows, weights[term_nos], len(texts)), pa.float64()
            )

        return score(F.make_valid_utf8(text_or_empty()))


def _exceedance_probability(score: Column, threshold: float) -> Column:
    return 1 / (1 + F.exp(threshold - score))


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a deduplicated training sample with ``doc_id``, ``text`` and ``grade``."""
    doc_grades = (
        labels.groupBy(doc_id())
        .agg(F.max(F.col("grade").cast("int")).alias("grade"))
        .dropna()
    )
    matched_labels = doc_grades.join(
        documents.select(doc_id()).distinct(), "doc_id", "left_semi"
    )
    sampled_labels = prepare_lookup_table(
        matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    )
    sample = stored(
        documents.select(doc_id(), F.make_valid_utf8(text_or_empty()).alias("text"))
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(F.max("grade").alias("grade"), F.min("doc_id").alias("doc_id"))
    )
    return _deduplicate_examples(sample)


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates: examples that share a MinHash band with a lower-id example of the same grade.

    Otherwise every rare word in a heavily duplicated toxic document would be learned as abusive.
    """
    minhashes = (F.min(F.xxhash64("hash", F.lit(seed))) for seed in range(2 * _N_BANDS))
    bands = [F.xxhash64(*pair) for pair in batched(minhashes, 2)]
    signatures = (
        shingle_hashes(sample, 3)
        .groupBy("doc_id", "grade")
        .agg(F.array(*bands).alias("bands"))
    )
    doc_bands = signatures.select(
        "doc_id", "grade", F.posexplode_outer("bands").alias("band_no", "band")
    )
    first_per_bucket = doc_bands.groupBy("grade", "band_no", "band").agg(
        F.min("doc_id").alias("doc_id")
    )
    canonical_docs = (
        first_per_bucket.groupBy("doc_id").count().filter(F.col("count") == _N_BANDS)
    )
    return sample.join(prepare_lookup_table(canonical_docs), "doc_id", "left_semi")


class _TermIndex:
    """Distributed inverted index from each ``term`` to the ``rows`` of the examples containing it, numbered in id order.

    Weights are non-negative, so terms that occur only in lowest-grade examples always have zero weight and are
    excluded. Terms with identical posting lists, such as a word and its stems, are deduplicated to the longest stem.
    """

    def __init__(self, sample: DataFrame):
        doc_grades = sample.select("doc_id", "grade").toArrow().sort_by("doc_id")
        ids = doc_grades["doc_id"].to_numpy()
        self._grades = doc_grades["grade"].to_numpy()
        build_postings = partial(
            _build_inverted_index,
            ids=ids,
            flagged=self._grades > min(self._grades, default=0),
        )
        postings = (
            sample.mapInArrow(
                build_postings, "term string, rows array<int>, n_flagged bigint"
            )
            .groupBy("term")
            .agg(
                F.sort_array(F.flatten(F.collect_list("rows"))).alias("rows"),
                F.sum("n_flagged").alias("n_flagged"),
            )
            .filter("n_flagged > 0")
            .withColumn("marks", F.xxhash64("rows"))
        )
        self._postings = stored(
            first_per_group(
                postings, ["marks"], [~F.col("term").endswith("*"), F.desc("term")]
            )
        )

    def no_terms(self) -> _Examples:
        return _Examples([], np.empty(0, np.int64), np.empty(0, np.int64), self._grades)

    def abusive(self) -> pa.Table:
        """Return postings for the terms that are common in flagged examples and rare in the others."""
        is_abusive = F.col("n_flagged") >= _ABUSIVE_SHARE * (F.size("rows") + 2)
        return self._postings.filter(is_abusive).toArrow().sort_by("term")

    def pulled_by(self, residuals: np.ndarray, except_for: list[str]) -> pa.Table:
        """Return the next batch of terms whose gradient (summed residuals) exceeds the penalty, most significant first."""

        @F.arrow_udf("double")
        def compute_gradient(terms: pa.Array, rows: pa.Array) -> pa.Array:
            gradients = np.bincount(
                rows.value_parent_indices(),
                residuals[rows.flatten().to_numpy()],
                len(rows),
            )
            return pc.if_else(
                pc.is_in(terms, pa.array(except_for, pa.string())), 0.0, gradients
            )

        scored = self._postings.withColumn(
            "pull", compute_gradient.asNondeterministic()("term", "rows")
        )
        ranked = scored.filter(F.col("pull") > _L1_PENALTY + _TOLERANCE).orderBy(
            -F.expr("pull / sqrt(size(rows))"), "term"
        )
        return ranked.limit(_TERMS_PER_PASS).toArrow()


def _words(chunks: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    lowercased = pc.utf8_lower(chunks.view(pa.string()))
    return buffers.split_words(
        pc.replace_substring_regex(lowercased, _NON_ASCII_PUNCTUATION, " ")
    )


def _extract_term_forms(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Return each word's row and dictionary index, plus arrays of full words and stems aligned with the dictionary.

    Long texts are split into words one chunk at a time, keeping only the distinct words of each chunk.
    """
    chunks, rows = buffers.split_long_texts(texts, _SLICE_BYTES, _WHITE_SPACE)
    if len(chunks) == len(texts):
        words, counts = _words(chunks)
    else:
        distinct_words = [
            _words(chunks.slice(chunk_idx, 1))[0].dictionary
            for chunk_idx in range(len(chunks))
        ]
        words = pa.concat_arrays(distinct_words).dictionary_encode()
        counts = list(map(len, distinct_words))
    full_words = words.dictionary.cast(pa.string())
    stems = [
        pc.if_else(
            pc.greater_equal(pc.utf8_length(full_words), length),
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(full_words, 0, length), "*", ""
            ),
            None,
        )
        for length in _STEM_LENGTHS
    ]
    return np.repeat(rows, counts), words.indices.to_numpy(), [full_words, *stems]


def _distinct_pairs(
    rows: np.ndarray, term_nos: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate (row, term) pairs, dropping unknown terms (index -1)."""
    is_known = term_nos >= 0
    pairs = np.sort(rows[is_known] << 32 | term_nos[is_known])
    pairs = pairs[buffers.is_run_start(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _build_inverted_index(
    batches: Iterable[pa.RecordBatch], ids: np.ndarray, flagged: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield partial postings per batch slice: each term, its documents' indices in ``ids``, and how many are flagged."""
    for batch in (
        source[span]
        for source in batches
        for span in buffers.slice_by_text_size(source["text"], _SLICE_BYTES)
    ):
        word_rows, word_nos, forms = _extract_term_forms(batch["text"])
        word_rows = np.searchsorted(ids, batch["doc_id"])[word_rows]
        for terms in map(pc.dictionary_encode, forms):
            rows, term_nos = _distinct_pairs(
                word_rows, terms.indices.fill_null(-1).to_numpy()[word_nos]
            )
            term_order = np.argsort(term_nos)
            n_terms = len(terms.dictionary)
            posting_lists = buffers.list_array(
                rows[term_order].astype(np.int32), term_nos[term_order], n_terms
            )
            n_flagged = np.bincount(term_nos[flagged[rows]], minlength=n_terms)
            yield pa.record_batch(
                {
                    "term": terms.dictionary,
                    "rows": posting_lists,
                    "n_flagged": n_flagged,
                }
            )


def _find_terms(texts: pa.Array, terms: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (text index, term index) pairs for the ``terms`` that occur in each text."""
    vocabulary = pa.array(terms, pa.string())
    pairs = [np.empty((2, 0), np.int64)]
    for span in buffers.slice_by_text_size(texts, _SLICE_BYTES):
        rows, word_nos, forms = _extract_term_forms(texts[span])
        rows += span.start
        for form in forms:
            if (term_nos := pc.index_in(form, value_set=vocabulary)).null_count < len(
                form
            ):
                pairs.append(
                    _distinct_pairs(rows, term_nos.fill_null(-1).to_numpy()[word_nos])
                )
    return _distinct_pairs(*np.concatenate(pairs, axis=1))
