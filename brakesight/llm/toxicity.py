"""Toxicity scoring with non-negative positive-unlabelled (nnPU) learning (Kiryo et al., 2017).

Unlabelled text is a mixture with a known fraction of toxic documents, the class prior. The negative (non-toxic) risk
can therefore be estimated without negative labels: it is the loss of classifying all unlabelled text as negative,
minus the prior times the same loss on the toxic examples. A flexible model can push this estimate below zero by
overfitting, so nnPU takes a gradient ascent step whenever that happens on a batch.

Spark draws a bounded sample of each input, selects the subwords overrepresented in toxic text (markers), and counts
them per text. NumPy fits a linear classifier on these features. Scoring reads full texts and needs no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, xxhash64

from brakesight.llm.arrays import (
    flatten_lists,
    to_list_column,
    offsets_to_run_ids,
    iter_text_blocks,
)
from brakesight.llm.documents import text_or_empty, uniform_draw
from brakesight.llm.subwords import BLOCK_BYTES, Subwords
from brakesight.sources.workspace import materialise

_SIZES = (4, 6, 8)
_BITS = 22
_MIN_SURPRISE = 2.5
# Added to each word count so that a single marker does not dominate the score of a short text.
_SMOOTHING_WORDS = 15
_STEPS = 600
_BATCH_SIZE_PER_CLASS = 512
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 2e-3


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: marker subword buckets, their weights per occurrence in 100 words, and a log-odds bias."""

    markers: np.ndarray
    weights: np.ndarray
    bias: float


def estimate_toxic_prior(docs_df: DataFrame, labels_df: DataFrame) -> float:
    """Return the fraction of distinct labelled texts with ``toxic`` = 1 on any copy, or 0 if none are labelled."""
    hashes_df = docs_df.select("doc_id", xxhash64(text_or_empty()).alias("digest"))
    doc_labels_df = labels_df.groupBy("doc_id").agg(
        F.max((col("toxic") == 1).cast("int")).alias("toxic")
    )
    text_labels_df = (
        hashes_df.join(doc_labels_df, "doc_id")
        .groupBy("digest")
        .agg(F.max("toxic").alias("toxic"))
    )
    return text_labels_df.agg(avg("toxic")).first()[0] or 0.0


def train_toxicity_model(
    toxic_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    max_toxic: int = 3000,
    max_unlabelled: int = 10_000,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the ``text`` of at most ``max_toxic`` confirmed toxic and ``max_unlabelled`` unlabelled documents.

    Both inputs are deduplicated by text, so ``prior`` is the toxic fraction of the distinct unlabelled texts. If
    either input is empty, or no markers are found, the model predicts the prior for every text.
    """
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    sample_df = materialise(
        _sample_distinct_texts(toxic_df, max_toxic, seed)
        .withColumn("is_toxic", lit(True))
        .union(
            _sample_distinct_texts(unlabelled_df, max_unlabelled, seed).withColumn(
                "is_toxic", lit(False)
            )
        )
    )
    markers = _select_markers(sample_df)
    if not len(markers):
        return ToxicityModel(markers, np.zeros(0), float(np.log(prior / (1 - prior))))
    feature_tables = [
        _marker_densities(sample_df.filter(condition), markers)
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
        for condition, max_rows in (
            ("is_toxic", max_toxic),
            ("NOT is_toxic", max_unlabelled),
        )
    ]
    params = minimise_risk(*map(SparseRows, feature_tables), len(markers), prior, seed)
    return ToxicityModel(markers, params[:-1], float(params[-1]))


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and the toxicity ``score`` of its full ``text``, from 0 to 1.

    Null or empty text has no markers and gets the lowest score. Identical texts get identical scores. Null and
    duplicate ids are preserved, empty input gives empty output, and other columns are ignored.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << _BITS, np.float32)
        weights[model.markers] = model.weights
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            subwords = Subwords(block["text"], _SIZES, _BITS)
            logits = subwords.sums(weights) * _per_hundred_words(subwords) + model.bias
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "score": _sigmoid(logits)}
            )

    return docs_df.selectExpr("bigint(doc_id)", "string(text)").mapInArrow(
        score_batches, "doc_id bigint, score double"
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _per_hundred_words(subwords: Subwords) -> np.ndarray:
    return 100 / (subwords.word_counts() + _SMOOTHING_WORDS)


def _sample_distinct_texts(
    docs_df: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Sample about ``sample_size`` distinct texts uniformly, regardless of how often each is duplicated."""
    texts_df = docs_df.select(text_or_empty().alias("text")).withColumn(
        "draw", uniform_draw("text", lit(seed))
    )
    return texts_df.filter(
        col("draw") * texts_df.select("draw").distinct().count() < sample_size
    ).distinct()


def _select_markers(sample_df: DataFrame) -> np.ndarray:
    """Select buckets that are significantly more frequent in toxic than in unlabelled text, by a factor of 2 or more."""

    def count_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            text_indices, buckets, _ = Subwords(
                block["text"], _SIZES, _BITS
            ).occurrences()
            keys, counts = np.unique(
                2 * buckets + block["is_toxic"].to_numpy(False)[text_indices],
                return_counts=True,
            )
            yield pa.record_batch(
                {
                    "bucket": keys >> 1,
                    "toxic": counts * (keys & 1),
                    "other": counts * (~keys & 1),
                }
            )

    n_toxic, n_unlabelled = sample_df.agg(
        count_if("is_toxic"), count_if(~col("is_toxic"))
    ).first()
    counts_df = sample_df.mapInArrow(
        count_buckets, "bucket int, toxic bigint, other bigint"
    )
    totals_df = counts_df.groupBy("bucket").agg(
        F.sum("toxic").alias("found"),
        ((F.sum("other") + 1) * n_toxic / (n_unlabelled + 1)).alias("expected"),
    )
    # "surprise" is the Poisson log-likelihood ratio of the observed count against the expected count.
    candidates_df = totals_df.filter("found >= 2 * expected").selectExpr(
        "bucket", "found * ln(found / expected) - found + expected AS surprise"
    )
    markers_df = candidates_df.filter(f"surprise >= {_MIN_SURPRISE}").select("bucket")
    return (
        np.sort(markers_df.toArrow()["bucket"].to_numpy())
        if n_toxic and n_unlabelled
        else np.zeros(0, np.int32)
    )


def _marker_densities(sample_df: DataFrame, markers: np.ndarray) -> DataFrame:
    """Return each text's marker densities as a sparse vector: ``columns`` (indices into ``markers``) and ``values``."""

    def compute_densities(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        columns = np.full(1 << _BITS, -1, np.int32)
        columns[markers] = np.arange(len(markers))
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            subwords = Subwords(block["text"], _SIZES, _BITS)
            text_indices, buckets, counts = subwords.occurrences(columns >= 0)
            offsets = np.searchsorted(text_indices, np.arange(len(block) + 1))
            values = (counts * _per_hundred_words(subwords)[text_indices]).astype(
                np.float32
            )
            features = {
                "columns": to_list_column(columns[buckets], offsets),
                "values": to_list_column(values, offsets),
            }
            yield pa.record_batch({"draw": block["draw"], **features})

    return sample_df.mapInArrow(
        compute_densities, "draw double, columns array<int>, values array<float>"
    )


class SparseRows:
    """Sparse feature rows as ``columns`` and ``values`` lists. Parameters are one weight per column, then a bias."""

    def __init__(self, table: pa.Table):
        self._rows = table.select(["columns", "values"]).combine_chunks()
        self._columns, offsets = flatten_lists(table["columns"])
        self._values = flatten_lists(table["values"])[0]
        self._owners = offsets_to_run_ids(offsets)

    def batch(self, rng: np.random.Generator) -> "SparseRows":
        """Sample a mini-batch without replacement."""
        return SparseRows(
            self._rows.take(rng.permutation(len(self._rows))[:_BATCH_SIZE_PER_CLASS])
        )

    def loss(self, params: np.ndarray, label: int) -> tuple[float, np.ndarray]:
        """Return the mean sigmoid loss and its gradient when all rows have ``label`` (1 toxic, -1 non-toxic)."""
        n_rows = len(self._rows)
        logits = (
            np.bincount(self._owners, params[self._columns] * self._values, n_rows)
            + params[-1]
        )
        losses = _sigmoid(-label * logits)
        logit_grads = -label * losses * (1 - losses) / n_rows
        weight_grads = np.bincount(
            self._columns, logit_grads[self._owners] * self._values, len(params) - 1
        )
        return losses.mean(), np.append(weight_grads, logit_grads.sum())


def minimise_risk(
    toxic: SparseRows, unlabelled: SparseRows, n_features: int, prior: float, seed: int
) -> np.ndarray:
    """Fit non-negative weights and a bias by minimising the nnPU risk with mini-batch Adam.

    The risk weights both classes equally so that the rare toxic class is not ignored.
    """
    rng = np.random.default_rng(seed)
    params, moment1, moment2 = np.zeros((3, n_features + 1))
    for step in range(1, _STEPS + 1):
        toxic_batch = toxic.batch(rng)
        _, pos_grad = toxic_batch.loss(params, 1)
        unlabelled_loss, unlabelled_grad = unlabelled.batch(rng).loss(params, -1)
        pos_as_neg_loss, pos_as_neg_grad = toxic_batch.loss(params, -1)
        neg_grad = unlabelled_grad - prior * pos_as_neg_grad
        grad = (
            (1 - prior) * pos_grad + neg_grad
            if unlabelled_loss >= prior * pos_as_neg_loss
            else -neg_grad
        )
        grad[:-1] += _WEIGHT_DECAY * params[:-1]
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        params -= _LEARNING_RATE * (1 - step / _STEPS) * direction
        params[:-1] = np.maximum(params[:-1], 0)
    return params
