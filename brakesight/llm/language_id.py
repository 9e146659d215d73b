"""Language identification with averaged subword embeddings and a linear softmax (Joulin et al., 2017).

Spark draws a bounded sample and converts each text to subword buckets. The model is then fitted in NumPy with
stochastic gradient descent. A holdout set of full texts calibrates the softmax temperature, so that scores can be read
as probabilities, and sets the rejection threshold. Inference uses full texts and requires no shuffle.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from brakesight.functions.blocks import matrix_to_list_column
from brakesight.llm.arrays import flatten_lists, iter_text_blocks
from brakesight.llm.documents import uniform_draw
from brakesight.llm.subwords import BLOCK_BYTES, Subwords

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_SIZES = (2, 3, 4)
_BITS = 17
_DIMENSIONS = 16
_SAMPLES_PER_TEXT = 512
# Each training step averages only a few subwords per text, so that the model also works on short texts.
_SAMPLES_PER_STEP = 48
_TEXTS_PER_STEP = 16
_STEPS = 4000
_LEARNING_RATE = 0.5
_CALIBRATION_FRACTION = 0.2


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with subword bucket embeddings, softmax weights, a temperature and a rejection threshold."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    min_score: float = 0.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return temperature-scaled logits with one row per text and one column per language."""
        subwords = Subwords(texts, _SIZES, _BITS)
        # The model is linear, so with few languages it is cheaper to apply the weights before averaging.
        if len(self.languages) < _DIMENSIONS:
            sums = np.column_stack(
                [subwords.sums(column) for column in self.weights.T @ self.embeddings.T]
            )
        else:
            sums = (
                np.column_stack([subwords.sums(column) for column in self.embeddings.T])
                @ self.weights
            )
        return sums / np.maximum(subwords.counts(), 1)[:, None] / self.temperature


def train_language_model(
    labelled: DataFrame,
    max_examples: int = 10_000,
    max_error: float = 0.002,
    seed: int = 0,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``max_examples`` rows, sampled evenly across languages.

    Rows with a null language or no letters are skipped, and ``doc_id`` only seeds the sampling. The rejection threshold
    accepts as many calibration texts as possible while keeping their error rate at or below ``max_error``.
    With no training examples, the model labels every text as undetermined.
    """
    valid_df = labelled.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    counts = dict(
        sorted(valid_df.groupBy(col("lang").cast("string")).count().collect())
    )
    if not counts:
        return LanguageModel((), np.zeros((0, _DIMENSIONS)), np.zeros((_DIMENSIONS, 0)))
    label = (array_position(lit(list(counts)), col("lang").cast("string")) - 1).cast(
        "int"
    )
    # A uniform draw times the language's row count approximates the row's rank in a random ordering of that language.
    rank = (
        uniform_draw("doc_id", "text", lit(seed))
        * lit([float(count) for count in counts.values()])[label]
    )
    sample = valid_df.select("text", label.alias("label"), rank.alias("place"))
    sample = sample.filter(col("place") < max_examples / len(counts))
    # Split on the text to keep duplicates together. Each language's first rows always go to the training set.
    is_holdout = (uniform_draw("text") < _CALIBRATION_FRACTION) & (col("place") >= 10)
    n_holdout = int(max_examples * _CALIBRATION_FRACTION)

    def sample_subwords(texts: pa.Array) -> np.ndarray:
        return Subwords(texts, _SIZES, _BITS).spread_picks(_SAMPLES_PER_TEXT)

    labels, features = _collect_features(
        sample.filter(~is_holdout), sample_subwords, "int", max_examples - n_holdout
    )
    model = LanguageModel(
        tuple(counts),
        *_fit_sgd(features.reshape(-1, _SAMPLES_PER_TEXT), labels, len(counts), seed),
    )
    labels, logits = _collect_features(
        sample.filter(is_holdout), model.logits, "double", n_holdout
    )
    return (
        _calibrate_model(model, logits.reshape(-1, len(counts)), labels, max_error)
        if len(labels)
        else model
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred``, calibrated ``score`` and ``rejected`` flag.

    Null texts and texts without letters are labelled 'und' with score 0 and rejected. Ties go to the first language by
    name. Null and duplicate ids pass through, empty input returns no rows, and other columns are ignored.
    """

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class_names = pa.array([UNDETERMINED, *model.languages])
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            probs = np.zeros((len(block), len(class_names)))
            if model.languages:
                has_letter = (
                    pc.match_substring_regex(block["text"], _LETTER)
                    .fill_null(False)
                    .to_numpy(False)
                )
                probs[:, 1:] = (
                    _softmax(model.logits(block["text"])) * has_letter[:, None]
                )
            scores = probs.max(axis=1)
            columns = {
                "doc_id": block["doc_id"],
                "lang_pred": class_names.take(probs.argmax(axis=1)),
                "score": scores,
                "rejected": (scores < model.min_score) | (scores == 0),
            }
            yield pa.record_batch(columns)

    texts = docs.selectExpr("bigint(doc_id)", "string(text)")
    return texts.mapInArrow(
        predict_batches,
        "doc_id bigint, lang_pred string, score double, rejected boolean",
    )


def _collect_features(
    sample: DataFrame,
    feature_func: Callable[[pa.Array], np.ndarray],
    element_type: str,
    max_rows: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the labels and flattened ``feature_func`` output of the first ``max_rows`` sampled rows to the driver."""

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            yield block.select(["label", "place"]).append_column(
                "numbers", matrix_to_list_column(feature_func(block["text"]))
            )

    features_df = sample.mapInArrow(
        extract_features, f"label int, place double, numbers array<{element_type}>"
    )
    table = features_df.orderBy("place", "label").limit(max_rows).toArrow()
    return table["label"].to_numpy(), flatten_lists(table["numbers"])[0]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_sgd(
    features: np.ndarray, labels: np.ndarray, n_languages: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit embeddings and weights by SGD on the cross-entropy loss, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    # Initialise embeddings to zero so that subwords unseen in training do not favour any language.
    embeddings = np.zeros((1 << _BITS, _DIMENSIONS), np.float32)
    weights = rng.normal(0, 1, (_DIMENSIONS, n_languages)).astype(np.float32)
    for learning_rate in np.linspace(
        _LEARNING_RATE, 0, _STEPS if len(labels) else 0, dtype=np.float32
    ):
        batch = rng.integers(len(labels), size=_TEXTS_PER_STEP)
        buckets = features[
            batch[:, None],
            rng.integers(_SAMPLES_PER_TEXT, size=(_TEXTS_PER_STEP, _SAMPLES_PER_STEP)),
        ]
        mean_embeddings = embeddings[buckets].mean(axis=1)
        logit_grads = _softmax(mean_embeddings @ weights)
        logit_grads[np.arange(_TEXTS_PER_STEP), labels[batch]] -= 1
        np.subtract.at(
            embeddings,
            buckets,
            (learning_rate / _SAMPLES_PER_STEP * logit_grads @ weights.T)[:, None],
        )
        weights -= learning_rate / _TEXTS_PER_STEP * mean_embeddings.T @ logit_grads
    return embeddings, weights


def _calibrate_model(
    model: LanguageModel, logits: np.ndarray, labels: np.ndarray, max_error: float
) -> LanguageModel:
    # Smooth the targets as in Platt scaling; otherwise a perfectly classified sample would drive all scores to 1.
    n_texts, n_languages = logits.shape
    targets = (np.eye(n_languages)[labels] * n_texts + 1 / n_languages) / (n_texts + 1)
    temperature = min(
        np.geomspace(0.2, 20, 81),
        key=lambda value: -(targets * np.log(_softmax(logits / value) + 1e-300)).sum(),
    )
    probs = _softmax(logits / temperature)
    confidence_order = np.argsort(-probs.max(axis=1), stable=True)
    cumulative_errors = np.cumsum((probs.argmax(axis=1) != labels)[confidence_order])
    accepted = confidence_order[
        cumulative_errors <= max_error * np.arange(1, n_texts + 1)
    ]
    return replace(
        model,
        temperature=float(temperature),
        min_score=float(probs[accepted].max(axis=1).min(initial=1)),
    )
