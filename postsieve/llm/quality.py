"""Quality filtering with two heuristic rules and calibrated logistic models on hashed n-grams."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.llm import toxic_words
from postsieve.llm.arrays import (
    WHITESPACE_BYTES,
    Texts,
    Words,
    greedy_fit_mask,
    ngram_hashes,
    offsets,
)
from postsieve.llm.logistic import Example, fit_calibration, fit_weights, sigmoid
from postsieve.llm.tasks import (
    MAX_CHUNK_BYTES,
    Columns,
    iter_text_chunks,
    encode_utf8,
    with_computed_columns,
)
from postsieve.operators.frames import create_local_df
from postsieve.scratch import stashed

SYMBOLS = b"#*$%&|<>"
WORD_GRAMS = (1, 2)
CHARACTER_GRAMS = (2, 4)
_REPEAT_WIDTH = 3
_HASH_BITS = 18
_CALIBRATION_FOLDS = 4

_SIGNALS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "quality_score double, toxic_score double"
)

# Sparse features as (text indices, hash buckets, values), sorted by text index.
type Features = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier with one weight per hashed word (8 MB total) and linear calibration."""

    weights: np.ndarray
    slope: float
    shift: float

    def probabilities(self, texts: Texts) -> np.ndarray:
        margins = _compute_margins(
            self.weights, toxic_words.features(texts), len(texts)
        )
        return sigmoid(self.slope * margins + self.shift)


@dataclass(frozen=True)
class QualityModel:
    """Quality classifier with one weight per hash bucket (2 MB total) and linear calibration."""

    weights: np.ndarray
    slope: float
    shift: float
    toxicity: ToxicityModel

    def probabilities(self, texts: Texts, words: Words) -> np.ndarray:
        margins = _compute_margins(
            self.weights, _extract_features(texts, words), len(texts)
        )
        return sigmoid(self.slope * margins + self.shift)


def train_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int = 4_000,
    max_bytes: int = 6 << 20,
) -> QualityModel:
    """Train on the documents that have a ``quality`` label in ``labels_df``, joined on ``doc_id``.

    A label of zero means bad, any other number means good, and null means unlabelled. Training uses
    a deterministic, deduplicated sample of full texts, capped at ``max_rows`` and ``max_bytes``.
    Texts that exceed the remaining byte budget are skipped. The model is calibrated on out-of-fold
    margins. If either class is missing, it predicts the smoothed fraction of good examples for
    every text, which is 0.5 for an empty sample.

    If ``labels_df`` has a ``toxic`` column, the toxicity model is trained the same way on the
    sampled texts that have that label. A text with conflicting labels is treated as toxic.
    """
    sample = _sample_training_data(docs_df, labels_df, max_rows, max_bytes)
    toxicity_sample = sample.filter(sample["is_toxic"].is_valid())
    toxicity_examples = _build_examples(toxicity_sample["text"], toxic_words.features)
    toxicity_params = _fit_calibrated_weights(
        toxicity_examples,
        toxicity_sample["is_toxic"].to_numpy(),
        toxic_words.BUCKETS,
        toxic_words.fit,
    )
    quality_examples = _build_examples(
        sample["text"], lambda texts: _extract_features(texts, texts.words())
    )
    fit_fn = partial(fit_weights, prior=np.zeros(1 << _HASH_BITS))
    quality_params = _fit_calibrated_weights(
        quality_examples, sample["is_good"].to_numpy(), 1 << _HASH_BITS, fit_fn
    )
    return QualityModel(*quality_params, ToxicityModel(*toxicity_params))


def judge_quality(
    docs_df: DataFrame,
    model: QualityModel,
    min_score: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_toxic_score: float = 0.5,
) -> DataFrame:
    """Add quality signals, scores and filter flags for each ``text``, without a shuffle.

    * ``n_words``: number of words, split on ASCII whitespace.
    * ``word_chars``: number of code points in those words.
    * ``n_symbols``: number of characters that are in ``SYMBOLS``.
    * ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: number of words covered by trigrams that repeat within the text.
    * ``quality_score``: probability that the text is good.
    * ``base_failed``: whether the text is too short or too repetitive, regardless of its score.
    * ``kept``: whether the text passes both rules and scores at least ``min_score``.
    * ``toxic_score``: probability that the text is toxic.
    * ``toxic``: whether ``toxic_score`` exceeds ``max_toxic_score``. Well-written abusive text can
      be both kept and toxic, so filter on ``kept AND NOT toxic``.

    Null and empty texts have zero counts and fail the length rule. Long texts are not truncated.
    Duplicate rows get identical results, empty input produces empty output, and existing columns
    with these names are overwritten.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    signals_df = with_computed_columns(
        docs_df,
        lambda column: _compute_quality_signals(column, broadcast_model.value),
        _SIGNALS,
    )
    word_count = F.col("n_words")
    base_failed = (word_count < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * word_count
    )
    is_kept = ~base_failed & (F.col("quality_score") >= min_score)
    is_toxic = F.col("toxic_score") > max_toxic_score
    return signals_df.withColumns(
        {"base_failed": base_failed, "kept": is_kept, "toxic": is_toxic}
    )


def _fit_calibrated_weights(
    examples: Sequence[Example],
    labels: np.ndarray,
    width: int,
    fit_fn: Callable[[Sequence[Example], np.ndarray], np.ndarray],
) -> tuple[np.ndarray, float, float]:
    """Return the fold-averaged weights, and the slope and shift fitted on out-of-fold margins."""
    if len(np.unique(labels)) < 2:
        return np.zeros(width), 0.0, np.log((labels.sum() + 1) / ((~labels).sum() + 1))
    fold_ids = np.argsort(np.argsort(labels, kind="stable")) % _CALIBRATION_FOLDS
    margins = np.zeros(len(examples))
    fold_weights = []
    for fold in range(_CALIBRATION_FOLDS):
        train_indices = np.flatnonzero(fold_ids != fold)
        fold_weights.append(
            fit_fn([examples[i] for i in train_indices], labels[train_indices])
        )
        for i in np.flatnonzero(fold_ids == fold):
            buckets, values = examples[i]
            margins[i] = fold_weights[-1][buckets] @ values
    return np.mean(fold_weights, axis=0), *fit_calibration(margins, labels)


def _sample_training_data(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect a training sample with ``text, is_good, is_toxic``. Only ``is_toxic`` may be null."""
    toxic_label = F.col("toxic") if "toxic" in labels_df.columns else F.lit(None)
    binary_labels_df = labels_df.groupBy(
        "doc_id", (F.col("quality").cast("double") != 0).alias("is_good")
    ).agg(F.max(toxic_label.cast("double") != 0).alias("is_toxic"))
    valid_labels_df = binary_labels_df.dropna(subset=["doc_id", "is_good"])
    matched_labels_df = valid_labels_df.join(
        docs_df.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled_labels_df = matched_labels_df.orderBy(
        F.xxhash64("doc_id"), "is_good"
    ).limit(max_rows)
    texts_df = docs_df.select("doc_id", encode_utf8("text").alias("text")).join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    deduped_df = texts_df.groupBy("text", "is_good").agg(
        F.max("is_toxic").alias("is_toxic")
    )
    hashed_df = deduped_df.withColumn("draw", F.xxhash64("text", "is_good"))
    candidates_df = stashed(hashed_df).where(F.length("text") <= max_bytes)
    sizes = (
        candidates_df.select("draw", F.length("text"))
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    sample_keys = zip(
        sizes[0].filter(greedy_fit_mask(sizes[1].to_numpy(), max_bytes)).to_pylist()
    )
    sample_keys_df = F.broadcast(
        create_local_df(docs_df.sparkSession, sample_keys, "draw long")
    )
    return candidates_df.join(sample_keys_df, "draw", "semi").toArrow().sort_by("draw")


def _build_examples(
    column: pa.ChunkedArray, feature_fn: Callable[[Texts], Features]
) -> list[Example]:
    column, examples = column.combine_chunks(), []
    for texts in (Texts.of(column[chunk]) for chunk in iter_text_chunks(column)):
        text_indices, buckets, values = feature_fn(texts)
        split_points = np.searchsorted(text_indices, np.arange(1, len(texts)))
        examples += zip(np.split(buckets, split_points), np.split(values, split_points))
    return examples


def _compute_margins(weights: np.ndarray, features: Features, count: int) -> np.ndarray:
    text_indices, buckets, values = features
    return np.bincount(text_indices, weights[buckets] * values, count)


def _extract_features(texts: Texts, words: Words) -> Features:
    """Return hashed n-gram features sorted by text, with sqrt(relative frequency) as the value."""
    key_chunks = chain(_word_ngram_keys(words), _char_ngram_keys(texts))
    if len(texts) == 1:
        # A single text can be arbitrarily long, so count its n-grams incrementally.
        bucket_counts = sum(
            np.bincount(chunk, minlength=1 << _HASH_BITS) for chunk in key_chunks
        )
        keys = np.flatnonzero(bucket_counts)
        counts = bucket_counts[bucket_counts > 0]
    else:
        keys, counts = np.unique(np.concatenate(list(key_chunks)), return_counts=True)
    text_indices = keys >> _HASH_BITS
    values = np.sqrt(
        counts / np.bincount(text_indices, counts)[text_indices], dtype=np.float32
    )
    return text_indices, (keys & (1 << _HASH_BITS) - 1).astype(np.int32), values


def _word_ngram_keys(words: Words) -> Iterator[np.ndarray]:
    """Yield integer keys that pack the text index and hash bucket of each word n-gram."""
    hashes = words.hashes()
    for width in WORD_GRAMS:
        starts = words.windows(width)
        buckets = ngram_hashes(hashes, width)[starts] >> 64 - _HASH_BITS
        yield words.owners[starts] << _HASH_BITS | buckets.view(np.int64)


def _char_ngram_keys(texts: Texts) -> Iterator[np.ndarray]:
    """Yield packed (text index, hash bucket) keys for code point n-grams, in bounded chunks."""
    decoded = [
        texts.data[slice(*span)].decode(errors="replace")
        for span in pairwise(texts.bounds)
    ]
    concatenated = "".join(decoded)
    text_offsets = offsets(list(map(len, decoded)))
    for start in range(0, len(concatenated), MAX_CHUNK_BYTES):
        chunk = concatenated[start : start + MAX_CHUNK_BYTES + max(CHARACTER_GRAMS) - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        chars_per_text = np.diff(text_offsets.clip(start, start + len(chunk)))
        text_bits = np.repeat(np.arange(len(texts)) << _HASH_BITS, chars_per_text)
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        for width in range(1, max(CHARACTER_GRAMS) + 1):
            hashes = (hashes[:-1] ^ code_points[width - 1 :]) * np.uint32(0x9E3779B1)
            if width in CHARACTER_GRAMS:
                keys = (text_bits[: len(hashes)] | hashes >> 32 - _HASH_BITS)[
                    :MAX_CHUNK_BYTES
                ]
                yield keys[
                    (text_bits[: len(hashes)] == text_bits[width - 1 :])[
                        :MAX_CHUNK_BYTES
                    ]
                ]


def _compute_quality_signals(column: pa.Array, model: QualityModel) -> Columns:
    texts = Texts.of(column)
    words = texts.words()
    lengths = texts.code_points(np.arange(len(texts)), texts.bounds[1:])
    return {
        "n_words": words.counts,
        "word_chars": lengths - texts.count(texts.among(WHITESPACE_BYTES)),
        "n_symbols": texts.count(texts.among(SYMBOLS)),
        "n_dup_lines": [_count_duplicate_lines(text) for text in column.to_pylist()],
        "n_repeat_words": _count_repeated_words(words),
        "quality_score": model.probabilities(texts, words),
        "toxic_score": model.toxicity.probabilities(texts),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    (word_ids, vocabulary), starts = words.encode(), words.windows(_REPEAT_WIDTH)
    ngram_ids = words.owners[starts]
    for offset in range(_REPEAT_WIDTH):
        ngram_ids, _ = pd.factorize(
            ngram_ids * len(vocabulary) + word_ids[starts + offset]
        )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    covered_indices = np.unique(repeated_starts[:, None] + np.arange(_REPEAT_WIDTH))
    return np.bincount(words.owners[covered_indices], minlength=len(words.counts))
