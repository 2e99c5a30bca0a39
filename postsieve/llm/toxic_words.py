"""Feature extraction and training for the quality model's toxicity classifier.

Toxicity depends on a few words among hundreds, and that signal is diluted in the full set of
n-grams. This regression therefore uses only hashed words and stems found mostly in toxic examples.
"""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np

from postsieve.llm.arrays import Texts, splitmix64
from postsieve.llm.logistic import Example, fit_weights

_HASH_BITS = 20
BUCKETS = 1 << _HASH_BITS

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Longer words also emit their prefix as a feature, so inflected forms share a stem.
_STEM_BYTES = 8
# Added to each text's word count so that one word in a very short text cannot dominate the fit.
_SMOOTHING_WORDS = 50
# Additive smoothing: each word gets this many pseudo-examples at the mean toxicity rate.
_SMOOTHING_EXAMPLES = 2


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, hash buckets and values for all word and stem features, sorted by text.

    Each value is the square root of the term frequency per 100 words. ASCII case and punctuation
    are ignored.
    """
    words = texts.lower().words(_SEPARATORS)
    is_long = words.ends - words.starts > _STEM_BYTES
    stems = replace(words, ends=np.minimum(words.ends, words.starts + _STEM_BYTES))
    hashes = np.append(words.hashes(), stems.hashes()[is_long])
    buckets = (splitmix64(hashes) >> 64 - _HASH_BITS).view(np.int64)
    term_text_indices = np.append(words.owners, words.owners[is_long])
    keys, counts = np.unique(
        term_text_indices << _HASH_BITS | buckets, return_counts=True
    )
    text_indices = keys >> _HASH_BITS
    return (
        text_indices,
        keys % BUCKETS,
        np.sqrt(100 * counts / (words.counts[text_indices] + _SMOOTHING_WORDS)),
    )


def fit(examples: Sequence[Example], is_toxic: np.ndarray) -> np.ndarray:
    """Fit one weight per bucket. Buckets with a smoothed toxicity rate below 50% get zero."""
    all_buckets = np.concatenate([buckets for buckets, _ in examples])
    labels = np.repeat(is_toxic, [len(buckets) for buckets, _ in examples])
    toxic_counts = (
        np.bincount(all_buckets, labels, BUCKETS)
        + _SMOOTHING_EXAMPLES * is_toxic.mean()
    )
    is_selected = (
        2 * toxic_counts
        >= np.bincount(all_buckets, minlength=BUCKETS) + _SMOOTHING_EXAMPLES
    )

    def select_features(buckets: np.ndarray, values: np.ndarray) -> Example:
        """Keep the selected features and append an intercept, which calibration later refits."""
        mask = is_selected[buckets]
        return np.append(buckets[mask], BUCKETS), np.append(values[mask], 1.0)

    return fit_weights(
        [select_features(*example) for example in examples],
        is_toxic,
        np.zeros(BUCKETS + 1),
    )[:-1]
