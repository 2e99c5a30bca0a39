"""Language identification with a small byte-level convolutional network.

Each fixed-length window passes through a byte embedding, convolution filters of several widths, max
pooling and a softmax (Kim, 2014). A text is split into such windows, and their probabilities are
averaged, weighted by length.

A softmax picks a known class even for an unseen language. Each window is therefore also weighted by
its share of byte trigrams known for the predicted language, relative to that language's own texts.
"""

from dataclasses import dataclass, replace
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.llm.arrays import Texts, greedy_fit_mask, expand_run_lengths
from postsieve.llm.tasks import (
    Columns,
    iter_text_chunks,
    encode_utf8,
    with_computed_columns,
)
from postsieve.operators.frames import create_local_df

UNDETERMINED = "und"
WINDOW_BYTES = 128
FILTER_WIDTHS = (1, 2, 3, 5)
_FILTERS_PER_WIDTH = 12
_EMBEDDING_SIZE = 8
_WIDEST = max(FILTER_WIDTHS)
# This byte never occurs in UTF-8.
_PADDING = 0xFF
_WINDOWS_PER_BATCH = 48
_LEARNING_RATE = 0.02
_TRIGRAM_BITS = 16
# A language's vocabulary consists of the most frequent trigrams covering this share of its text.
_FAMILIAR_SHARE = 0.98
# Ratios of observed to expected trigram coverage at which a window's weight is about 0, and 1.
_FOREIGN, _NATIVE = 0.65, 0.85
_HELD_BACK_EVERY = 5
_SURE_SHARE = 0.95
# Non-letter ASCII bytes and padding are treated as whitespace.
_LETTERS = np.array(
    [byte if 97 <= byte <= 122 or 128 <= byte < _PADDING else 0 for byte in range(256)]
)


@dataclass(frozen=True)
class Familiarity:
    """Each language's hashed trigram vocabulary and its expected coverage of unseen text."""

    trigrams: np.ndarray
    usual: np.ndarray

    @classmethod
    def of(cls, samples: list[pa.Array]) -> "Familiarity":
        """Build the vocabularies. Coverage is leave-one-out, so it excludes trigrams seen once."""
        counts = np.zeros((len(samples), 1 << _TRIGRAM_BITS), np.int64)
        for language_counts, texts in zip(counts, samples):
            for chunk_slice in iter_text_chunks(texts):
                hashes = _hash_trigrams(
                    _split_into_windows(Texts.of(texts[chunk_slice]).lower())[0]
                )
                language_counts += np.bincount(
                    hashes[hashes > 0], minlength=len(language_counts)
                )
        totals = counts.sum(axis=1, keepdims=True)
        sorted_counts = -np.sort(-counts)
        cutoff_indices = (
            sorted_counts.cumsum(axis=1) >= _FAMILIAR_SHARE * totals
        ).argmax(axis=1, keepdims=True)
        trigrams = counts >= np.take_along_axis(
            sorted_counts, cutoff_indices, axis=1
        ).clip(min=1)
        return cls(
            trigrams,
            (counts * (trigrams & (counts > 1)) / totals.clip(min=1)).sum(axis=1),
        )

    def weigh(self, windows: np.ndarray, languages: np.ndarray) -> np.ndarray:
        """Return each window's weight for its language, with no penalty if it has no letters."""
        hashes = _hash_trigrams(windows)
        observed = self.trigrams[languages[:, None], hashes].sum(axis=1)
        expected = np.count_nonzero(hashes, axis=1) * self.usual[languages]
        return np.interp(
            (observed + 1) / (expected + 1), (_FOREIGN, _NATIVE), (1e-6, 1)
        )


@dataclass(frozen=True)
class LanguageModel:
    """Network parameters (16 KB) and trigram vocabularies (64 KB per language).

    Filters are stored as columns of one matrix, with narrow filters zero-padded, so that a single
    matrix multiplication applies them all. ``sure_score`` is the confidence threshold reached by
    nearly all correct predictions on held-out texts.
    """

    languages: tuple[str, ...]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    familiarity: Familiarity | None = None
    sure_score: float = 1.0

    def predict(self, column: pa.Array) -> Columns:
        """Return the most likely language of each text and its probability."""
        texts = Texts.of(column).lower()
        lengths = np.diff(texts.bounds)
        scores = np.zeros((len(texts), len(self.languages) + 1))
        if self.languages:
            windows, text_indices, sizes = _split_into_windows(texts)
            probabilities = self._classify(self._pool(windows))
            if self.familiarity:
                sizes = sizes * self.familiarity.weigh(
                    windows, probabilities.argmax(axis=1)
                )
            np.add.at(
                scores[:, 1:],
                text_indices,
                probabilities * (sizes / lengths[text_indices])[:, None],
            )
        language_names = pa.array([UNDETERMINED, *self.languages])
        return {
            "lang_pred": language_names.take(scores.argmax(axis=1)),
            "score": scores.max(1).clip(0, 1),
        }

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy with respect to each parameter."""
        patches = _extract_patches(windows)
        rows = np.arange(len(windows))
        activations = self._convolve(patches)
        pooled = np.maximum(activations.max(axis=0) + self.filter_bias, 0)
        logit_grads = self._classify(pooled)
        logit_grads[rows, labels] -= 1
        logit_grads /= len(windows)
        pooled_grads = logit_grads @ self.output.T * (pooled > 0)
        # Max pooling passes the gradient only to the patch with each filter's highest activation.
        max_patches = patches[activations.argmax(axis=0), rows[:, None]]
        inputs = self.embedding[max_patches].reshape(*pooled.shape, -1)
        input_grads = (pooled_grads[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        embedding_grads = [
            np.bincount(max_patches.ravel(), dim_grads, 256)
            for dim_grads in input_grads.T
        ]
        return {
            "embedding": np.column_stack(embedding_grads),
            "filters": np.einsum("wfi,wf->if", inputs, pooled_grads)
            * _receptive_field_mask(),
            "filter_bias": pooled_grads.sum(axis=0),
            "output": pooled.T @ logit_grads,
            "output_bias": logit_grads.sum(axis=0),
        }

    def _convolve(self, patches: np.ndarray) -> np.ndarray:
        inputs = self.embedding.take(patches, axis=0).reshape(-1, len(self.filters))
        return (inputs @ self.filters).reshape(*patches.shape[:2], -1)

    def _pool(self, windows: np.ndarray) -> np.ndarray:
        max_activations = np.empty(
            (len(windows), len(self.filter_bias)), self.filters.dtype
        )
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            max_activations[batch] = self._convolve(
                _extract_patches(windows[batch])
            ).max(axis=0)
        return np.maximum(max_activations + self.filter_bias, 0)

    def _classify(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def has_letter(text: str = "text") -> Column:
    """Return whether the text contains a letter in any script; false for null."""
    return F.coalesce(F.col(text).cast("string").rlike(r"\p{L}"), F.lit(False))


def train_language_model(
    docs: DataFrame,
    max_examples: int = 8_000,
    max_bytes: int = 8 << 20,
    steps_per_language: int = 200,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, ignoring rows with no label or no letters.

    The model is fitted on a sample of distinct, untruncated texts, capped at ``max_examples`` and
    ``max_bytes``, both split equally among the languages. A text that does not fit its language's
    budget is skipped. Sampling is by content hash, so duplicates and partitioning do not affect the
    model. Raises ``ValueError`` if there are more languages than ``max_examples``.
    """
    sample = _sample_training_data(docs, max_examples, max_bytes)
    texts = sample["text"].combine_chunks()
    labels = np.array(sample["lang"].to_pylist(), object)
    languages, counts = np.unique(labels, return_counts=True)
    is_train = (expand_run_lengths(counts)[1] + 1) % _HELD_BACK_EVERY > 0
    model = fit_network(
        texts.filter(is_train), labels[is_train], steps_per_language * len(languages)
    )
    familiarity = Familiarity.of(
        [texts.filter(is_train & (labels == lang)) for lang in languages]
    )
    return _calibrate_model(
        replace(model, familiarity=familiarity), sample.filter(~is_train)
    )


def _sample_training_data(
    docs: DataFrame, max_examples: int, max_bytes: int
) -> pa.Table:
    """Sample ``lang, text`` by language, using sizes first so only selected texts are shuffled."""
    labelled = docs.select(F.col("lang").cast("string"), "text").filter(
        "lang IS NOT NULL"
    )
    num_languages = max(1, labelled.select("lang").distinct().count())
    if num_languages > max_examples:
        raise ValueError(f"lang has more than {max_examples} distinct values")
    size = F.length(encode_utf8("text"))
    byte_budget = max_bytes // num_languages
    hashed = labelled.withColumn("draw", F.xxhash64("text"))
    bucket = F.pmod("draw", F.lit(max_examples // num_languages)).alias("slot")
    buckets = hashed.filter(has_letter() & (size <= byte_budget)).groupBy(
        "lang", bucket
    )
    candidates = buckets.agg(
        F.min("draw").alias("draw"), F.min_by(size, "draw").alias("size")
    )
    selected_keys = []
    for lang, rows in groupby(sorted(candidates.collect()), lambda row: row.lang):
        _, _, hashes, sizes = zip(*rows)
        selected_keys += [
            (lang, text_hash)
            for text_hash in compress(
                hashes, greedy_fit_mask(np.array(sizes), byte_budget)
            )
        ]
    keys_df = F.broadcast(
        create_local_df(docs.sparkSession, selected_keys, "lang string, draw long")
    )
    texts = hashed.join(keys_df, ["lang", "draw"]).groupBy("lang", "draw")
    sample = texts.agg(F.min(encode_utf8("text")).alias("text")).toArrow()
    return sample.sort_by([("lang", "ascending"), ("draw", "ascending")])


def _calibrate_model(model: LanguageModel, holdout: pa.Table) -> LanguageModel:
    scores = []
    for chunk_slice in iter_text_chunks(texts := holdout["text"].combine_chunks()):
        predictions = model.predict(texts[chunk_slice])
        is_correct = pc.equal(
            predictions["lang_pred"], holdout["lang"][chunk_slice]
        ).to_numpy()
        scores.extend(predictions["score"][is_correct])
    return replace(
        model, sure_score=float(np.quantile(scores or [1.0], 1 - _SURE_SHARE))
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, using the full ``text`` and no other column.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model was
    trained without labels. A text in an unknown language gets the closest known language, with a
    score near 0. Ties are broken by language name. Duplicate rows get identical results, empty
    input gives empty output, and the added columns overwrite existing columns of the same name.
    """
    valid_text = F.when(has_letter(), F.col("text"))
    return with_computed_columns(
        docs, model.predict, "lang_pred string, score double", valid_text
    )


def fit_network(
    sample: pa.Array, language_names: list[str], steps: int
) -> LanguageModel:
    """Train with Adam on randomly positioned windows, sampling all languages equally often.

    A third of the windows are truncated so that the network also learns very short texts.
    """
    rng = np.random.default_rng(0)
    texts = Texts.of(sample).lower()
    languages, labels, counts = np.unique(
        language_names, return_inverse=True, return_counts=True
    )
    model = _init_model(tuple(map(str, languages)), rng)
    if len(languages) < 2:
        return model
    window_view = _sliding_window_view(texts)
    lengths = np.diff(texts.bounds)
    sampling_probs = 1 / (len(languages) * counts[labels])
    first_moments, second_moments = {}, {}
    for step, rows in enumerate(
        rng.choice(len(texts), (steps, _WINDOWS_PER_BATCH), p=sampling_probs)
    ):
        truncated_sizes = rng.integers(4, WINDOW_BYTES // 2, len(rows))
        target_sizes = np.where(
            rng.random(len(rows)) < 1 / 3, truncated_sizes, WINDOW_BYTES
        )
        sizes = np.minimum(target_sizes, lengths[rows])
        starts = texts.bounds[rows] + rng.integers(0, lengths[rows] - sizes + 1)
        bias_correction = np.sqrt(1 - 0.99 ** (step + 1)) / (1 - 0.9 ** (step + 1))
        learning_rate = _LEARNING_RATE * (1 - step / steps) * bias_correction
        for name, gradient in model.gradients(
            _extract_padded_windows(window_view, starts, sizes), labels[rows]
        ).items():
            first_moments[name] = 0.9 * first_moments.get(name, 0) + 0.1 * gradient
            second_moments[name] = (
                0.99 * second_moments.get(name, 0) + 0.01 * gradient**2
            )
            getattr(model, name)[...] -= (
                learning_rate
                * first_moments[name]
                / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return model


def _init_model(languages: tuple[str, ...], rng: np.random.Generator) -> LanguageModel:
    mask = _receptive_field_mask()
    parameters = (
        rng.normal(0, 0.5, (256, _EMBEDDING_SIZE)),
        rng.normal(0, 1, mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
        np.zeros(mask.shape[1]),
        rng.normal(0, 0.1, (mask.shape[1], len(languages))),
        np.zeros(len(languages)),
    )
    return LanguageModel(
        languages, *(values.astype(np.float32) for values in parameters)
    )


def _receptive_field_mask() -> np.ndarray:
    """Return a mask of each filter's receptive field within the widest patch."""
    widths = np.repeat(FILTER_WIDTHS, _FILTERS_PER_WIDTH)
    return np.arange(_WIDEST * _EMBEDDING_SIZE)[:, None] < widths * _EMBEDDING_SIZE


def _split_into_windows(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into padded windows, returning the windows, their text indices and sizes."""
    text_indices, window_indices = expand_run_lengths(
        -(-np.diff(texts.bounds) // WINDOW_BYTES)
    )
    starts = texts.bounds[text_indices] + window_indices * WINDOW_BYTES
    sizes = np.minimum(texts.bounds[text_indices + 1] - starts, WINDOW_BYTES)
    return (
        _extract_padded_windows(_sliding_window_view(texts), starts, sizes),
        text_indices,
        sizes,
    )


def _hash_trigrams(windows: np.ndarray) -> np.ndarray:
    """Hash each byte trigram; trigrams with no letter bytes hash to zero."""
    letters = _LETTERS.astype(np.uint32).take(windows)
    trigrams = letters[:, :-2] << 16 | letters[:, 1:-1] << 8 | letters[:, 2:]
    return trigrams * np.uint32(0x9E3779B1) >> 32 - _TRIGRAM_BITS


def _sliding_window_view(texts: Texts) -> np.ndarray:
    """Return a view of the window starting at each byte offset."""
    return sliding_window_view(np.pad(texts.octets, (0, WINDOW_BYTES)), WINDOW_BYTES)


def _extract_padded_windows(
    window_view: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    return np.where(
        np.arange(WINDOW_BYTES) < sizes[:, None],
        window_view[starts],
        np.uint8(_PADDING),
    )


def _extract_patches(windows: np.ndarray) -> np.ndarray:
    """Return the byte patches covered by the widest filter, indexed by position and window."""
    padded = np.full((WINDOW_BYTES + _WIDEST - 1, len(windows)), _PADDING, np.intp)
    padded[:WINDOW_BYTES] = windows.T
    return np.stack(
        [padded[shift : shift + WINDOW_BYTES] for shift in range(_WIDEST)], axis=-1
    )
