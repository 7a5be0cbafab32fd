"""Toxicity scoring with positive-unlabelled (PU) learning.

Moderation only labels confirmed toxic examples, and the unlabelled data contains toxic text too. No
document is therefore treated as a negative; training corrects for the corpus's class prior instead.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedmill.functions.sql import columns
from feedmill.llm.batches import sizes_to_offsets, chunk_texts, with_computed_columns
from feedmill.llm.corpus import TEXT
from feedmill.llm.pu_learning import SparseMatrix, fit_non_negative, sigmoid
from feedmill.llm.storage import workspace
from feedmill.llm.totals import sum_batch_counts
from feedmill.llm.word_features import count_features_per_text, extract_word_features
from feedmill.sinks.folders import StagingArea

# A feature's density is 1 if it occurs once in a text of this many words.
_TYPICAL_WORDS = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. All features with enough support, precision and evidence are selected."""

    # Approximate number of features counted per pass over the corpus. Does not affect the model.
    candidates_per_pass: int = 1_000_000
    # Maximum sample size for fitting weights, applied separately to positive and unlabelled texts.
    max_examples: int = 50_000
    # Minimum number of positives containing a feature, and its minimum estimated precision.
    min_support: int = 4
    min_precision: float = 0.6
    # Minimum G-statistic, which filters out features that are enriched by chance.
    min_evidence: float = 10.0
    # Underestimating the prior teaches the model that unlabelled toxic texts are harmless, while
    # overestimating it does little harm. The prior is therefore increased by this fraction or by
    # two standard errors, whichever is larger.
    prior_margin: float = 0.1
    penalty: float = 1e-5


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model over `features`. `weights` holds presence weights, density weights, then bias."""

    features: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(_vectorize(texts, self.features).margins(self.weights))


def train_toxicity(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on the `text` of both DataFrames. `prior` is the toxic fraction of `unlabelled`.

    `unlabelled` is the unfiltered corpus and may include the positives. Both inputs need a
    `doc_id`, which is only used for sampling. Feature selection uses counts over all rows of both.
    Null texts are treated as empty, and rows are not deduplicated. If either input is empty or no
    feature is selected, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must be from 0 to 1")
    unlabelled = unlabelled.select("doc_id", *columns(text=TEXT))
    with workspace(positives.sparkSession) as stage:
        positives = stage(positives.select("doc_id", *columns(text=TEXT)))
        datasets = [(df, df.count()) for df in (positives, unlabelled)]
        features = _select_features(*datasets[0], *datasets[1], prior, config, stage)
        if not len(features):
            return ToxicityModel(
                features, np.log([(prior + 1e-9) / (1 - prior + 1e-9)])
            )
        examples = [
            _sample_vectors(*dataset, features, config.max_examples)
            for dataset in datasets
        ]
    adjusted_prior = min(
        prior * (1 + max(config.prior_margin, 2 / examples[0].count ** 0.5)), 1
    )
    weights = fit_non_negative(
        *examples, 2 * len(features), adjusted_prior, config.penalty
    )
    return ToxicityModel(features, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if `score >= 0.5`), based only on `text`.

    Full texts are scored within their partitions, without a shuffle. Null or empty texts get the
    model's lowest score. Duplicate rows are preserved, and existing `score` and `predicted` columns
    are replaced. Empty input produces empty output.
    """
    scored = with_computed_columns(
        docs, TEXT, lambda texts: {"score": model.scores(texts)}, "score DOUBLE"
    )
    return scored.drop("predicted").select("*", *columns(predicted="int(score >= 0.5)"))


def _select_features(
    positives: DataFrame,
    n_positives: int,
    unlabelled: DataFrame,
    n_unlabelled: int,
    prior: float,
    config: TrainingConfig,
    stage: StagingArea,
) -> np.ndarray:
    """Select features that are much more frequent in the positives than in the corpus."""
    if not n_positives or not n_unlabelled:
        return np.zeros(0, np.int64)
    partial = positives.select("text").mapInArrow(
        _feature_counts, "feature BIGINT, texts BIGINT"
    )
    support = partial.groupBy("feature").agg(*columns(texts="sum(texts)"))
    frequent = stage(support.where(f"texts >= {config.min_support}"))
    n_passes = -(-frequent.count() // config.candidates_per_pass)
    selected = [np.zeros(0, np.int64)]
    for pass_index in range(n_passes):
        bucket = frequent.where(
            f"pmod(xxhash64(feature), {n_passes}) = {pass_index}"
        ).toArrow()
        candidates, observed = (column.to_numpy() for column in bucket.columns)
        expected = (
            _document_frequencies(candidates, unlabelled).clip(1)
            * n_positives
            / n_unlabelled
        )
        lift = observed / expected
        g_statistic = 2 * (observed * np.log(lift) - observed + expected)
        is_selected = (prior * lift >= config.min_precision) & (
            g_statistic >= config.min_evidence
        )
        selected.append(candidates[is_selected])
    return np.sort(np.concatenate(selected))


def _document_frequencies(candidates: np.ndarray, docs: DataFrame) -> np.ndarray:
    """Count the documents that contain each candidate feature."""

    def count_documents(batch: pa.RecordBatch) -> np.ndarray:
        texts, index = batch["text"], pd.Index(candidates)
        codes = (
            _count_occurrences(texts[chunk], index)[1] for chunk in chunk_texts(texts)
        )
        return sum(
            np.bincount(chunk_codes, minlength=len(index)) for chunk_codes in codes
        )

    return sum_batch_counts(docs.select("text"), count_documents, len(candidates))


def _feature_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            features, text_indices, _ = extract_word_features(batch["text"][chunk])
            codes, unique_features = pd.factorize(features)
            doc_counts = np.bincount(count_features_per_text(codes, text_indices)[1])
            yield pa.record_batch({"feature": unique_features, "texts": doc_counts})


def _count_occurrences(texts: pa.Array, index: pd.Index) -> tuple[np.ndarray, ...]:
    """Return `count_features_per_text` for the features in `index`, plus each text's word count."""
    features, text_indices, n_words = extract_word_features(texts)
    codes = index.get_indexer(features)
    return (
        *count_features_per_text(codes[codes >= 0], text_indices[codes >= 0]),
        n_words,
    )


def _vectorize(texts: pa.Array, features: np.ndarray) -> SparseMatrix:
    row_indices, codes, counts, n_words = _count_occurrences(texts, pd.Index(features))
    density = np.minimum(
        2 * _TYPICAL_WORDS * counts / (n_words[row_indices] + _TYPICAL_WORDS), 2
    )
    col_indices = np.column_stack([codes, codes + len(features)]).ravel()
    values = np.column_stack([np.ones(len(codes)), density]).ravel()
    return SparseMatrix(len(texts), row_indices.repeat(2), col_indices, values)


def _sample_vectors(
    docs: DataFrame, n_docs: int, features: np.ndarray, limit: int
) -> SparseMatrix:
    """Return feature vectors for a deterministic, hash-based sample of up to `limit` documents."""

    def build_sparse_columns(texts: pa.Array) -> dict[str, pa.Array]:
        vectors = _vectorize(texts, features)
        offsets = sizes_to_offsets(np.bincount(vectors.rows, minlength=len(texts)))
        arrays = {"places": vectors.columns, "values": vectors.values}
        return {
            field: pa.ListArray.from_arrays(offsets, flat)
            for field, flat in arrays.items()
        }

    hashed = docs.select(
        "text", *columns(draw=f"pmod(xxhash64(doc_id, text), {2**53}) / {2**53}")
    )
    candidates = hashed.where(col("draw") <= 1.2 * limit / n_docs)
    vectors = with_computed_columns(
        candidates,
        "text",
        build_sparse_columns,
        "places ARRAY<BIGINT>, values ARRAY<DOUBLE>",
    )
    sample = vectors.orderBy("draw").select("places", "values").limit(limit).toArrow()
    col_indices, values = (column.combine_chunks() for column in sample.columns)
    coo_arrays = (
        col_indices.value_parent_indices(),
        col_indices.flatten(),
        values.flatten(),
    )
    return SparseMatrix(len(sample), *(array.to_numpy() for array in coo_arrays))
