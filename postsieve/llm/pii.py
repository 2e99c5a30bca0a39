"""Detect PII using weak supervision, without labelled examples (Ratner et al., 2016).

Pattern, gazetteer and context labelers vote on candidate spans. Expectation-maximisation estimates
each labeler's reliability from their agreement across the corpus, giving every candidate a soft
label. A classifier trained on those labels makes the final prediction from a span's shape, context
and votes.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsieve.llm.logistic import Example, fit_weights, sigmoid
from postsieve.llm.pii_labelers import (
    DEFAULT_GAZETTEER,
    PII_DETECTORS,
    KINDS,
    LABELERS,
    Candidate,
    Gazetteer,
)
from postsieve.llm.tasks import Columns, with_computed_columns
from postsieve.operators.frames import collect_if_small
from postsieve.scratch import stashed

_PII_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, is_certain: boolean, probability: double>>"
_CANDIDATE_VOTES_TYPE = (
    "array<struct<kind: int, votes: array<tinyint>, features: array<int>>>"
)
_PREFILTER_PATTERNS = [
    detector.screen or detector.pattern.replace(r"\b", "") for detector in PII_DETECTORS
]
_PREFILTER_BATCH_BYTES = 4 << 20

# Prior on each labeler's reliability, and the prior's weight as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.8, 20
_MAX_RELIABILITY = 0.95
_TEXT_BUCKETS = 1 << 16
# The gazetteer is broadcast, so it is rejected if it exceeds these limits.
MAX_GAZETTEER_ENTRIES = 1_000_000
MAX_GAZETTEER_BYTES = 32 << 20


@dataclass(frozen=True)
class PersonalDataModel:
    """A trained PII model: gazetteer, labeler reliabilities per kind, and classifier weights."""

    gazetteer: Gazetteer
    reliabilities: np.ndarray
    weights: np.ndarray

    def probability(self, candidate: Candidate) -> float:
        indices, values = _build_example(*_featurize_candidate(candidate))
        return float(sigmoid(self.weights[indices] @ values))


def train_personal_data_model(
    docs: DataFrame, max_examples: int = 10_000, gazetteer: DataFrame | None = None
) -> PersonalDataModel:
    """Train a PII model on the unlabelled ``text`` column of ``docs``.

    ``gazetteer`` extends the built-in gazetteer with ``kind, entry, is_personal`` rows. For names,
    an entry is a full name or a single token; for other kinds, it is a value prefix. Rows
    containing a null are ignored.

    Reliabilities are estimated from the votes on all candidates, aggregated by vote pattern. The
    classifier is fitted on at most ``max_examples`` distinct candidates, sampled evenly across
    those patterns. Each is included with and without its votes, which forces the classifier to
    learn the text features too. For kinds missing from the corpus (all kinds, if the input is
    empty), it falls back to a majority vote.
    """
    full_gazetteer = (
        DEFAULT_GAZETTEER
        if gazetteer is None
        else DEFAULT_GAZETTEER.extended(_collect_gazetteer_entries(gazetteer))
    )
    gazetteer_bc = docs.sparkSession.sparkContext.broadcast(full_gazetteer)

    def compute_votes(texts: pa.Array) -> Columns:
        return {
            "voted": [
                list(map(_featurize_candidate, candidates))
                for candidates in _extract_candidates(texts, gazetteer_bc.value)
            ]
        }

    texts_df = docs.select("text")
    doc_votes = with_computed_columns(
        texts_df,
        compute_votes,
        f"voted {_CANDIDATE_VOTES_TYPE}",
        portion_bytes=_PREFILTER_BATCH_BYTES,
    )
    candidate_votes = doc_votes.select(F.inline("voted"))
    bucket = F.pmod(F.xxhash64("features"), F.lit(max_examples)).alias("slot")
    buckets = candidate_votes.groupBy("kind", "votes", bucket)
    buckets = stashed(
        buckets.agg(F.count("*").alias("times"), F.min("features").alias("features"))
    )

    vote_patterns = (
        buckets.groupBy("kind", "votes").agg(F.sum("times").alias("times")).collect()
    )
    reliabilities = np.zeros((len(KINDS), len(LABELERS)))
    for kind in range(len(KINDS)):
        kind_patterns = sorted(row for row in vote_patterns if row.kind == kind)
        votes = np.reshape([row.votes for row in kind_patterns], (-1, len(LABELERS)))
        reliabilities[kind] = estimate_reliabilities(
            votes, np.array([row.times for row in kind_patterns])
        )

    rank_in_pattern = F.row_number().over(
        Window.partitionBy("kind", "votes").orderBy("slot")
    )
    sample = (
        buckets.withColumn("turn", rank_in_pattern)
        .orderBy("turn", "kind", "votes")
        .take(max_examples)
    )
    vote_weights = _log_odds(reliabilities)
    examples = []
    targets = []
    for row in sample:
        examples += [
            _build_example(row.kind, votes, row.features) for votes in (row.votes, [])
        ]
        targets += [sigmoid(vote_weights[row.kind] @ row.votes)] * 2
    prior = np.append(
        np.zeros(_TEXT_BUCKETS), np.stack((-vote_weights, vote_weights), axis=-1)
    )
    return PersonalDataModel(
        full_gazetteer, reliabilities, fit_weights(examples, np.array(targets), prior)
    )


def find_personal_data(
    docs: DataFrame, model: PersonalDataModel, min_probability: float = 0.6
) -> DataFrame:
    """Add a ``personal_data`` column of PII spans in the full ``text``, sorted by start and kind.

    Valid e-mail and IP addresses, card numbers and international phone numbers are flagged
    ``is_certain`` and always included. Other candidates are added in descending ``probability``
    order if they reach ``min_probability`` and do not overlap a selected span. Ties go to the
    earlier span, then the longer one.

    Null and empty texts have no spans. Duplicate rows get identical results, empty input gives
    empty output, and an existing ``personal_data`` column is overwritten. No shuffle is required.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def detect_spans(texts: pa.Array) -> Columns:
        candidates_per_text = _extract_candidates(texts, model_bc.value.gazetteer)
        return {
            "personal_data": [
                _select_spans(candidates, model_bc.value, min_probability)
                for candidates in candidates_per_text
            ]
        }

    return with_computed_columns(
        docs,
        detect_spans,
        f"personal_data {_PII_SPANS_TYPE}",
        portion_bytes=_PREFILTER_BATCH_BYTES,
    )


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, from vote patterns and their counts.

    Uses the one-coin model of Dawid and Skene (1979) with a uniform class prior. A labeler that
    does no better than chance is ignored, not inverted.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(500):
        expected_positives = counts * sigmoid(votes @ _log_odds(reliabilities))
        expected_correct = expected_positives @ (votes > 0) + (
            counts - expected_positives
        ) @ (votes < 0)
        accuracy = (expected_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = accuracy.clip(0.5, _MAX_RELIABILITY)
        if np.abs(reliabilities - previous).max() < 1e-7:
            break
    return reliabilities


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _collect_gazetteer_entries(gazetteer: DataFrame) -> Iterator[tuple[str, str, bool]]:
    entries = (
        gazetteer.select("kind", "entry", "is_personal")
        .dropna()
        .filter("entry != ''")
        .distinct()
    )
    collected = collect_if_small(entries, MAX_GAZETTEER_ENTRIES, MAX_GAZETTEER_BYTES)
    if collected is None:
        raise ValueError("the gazetteer is too large to broadcast")
    return zip(*collected.to_pydict().values())


def _extract_candidates(
    texts: pa.Array, gazetteer: Gazetteer
) -> Iterator[list[Candidate]]:
    """Yield the candidates for each text, running only the detectors whose prefilter matches."""
    strings = texts.cast(pa.large_binary()).view(pa.large_string())
    match_mask = pc.match_substring_regex(strings, "|".join(_PREFILTER_PATTERNS))
    prefiltered = strings.filter(match_mask)
    detector_masks = zip(
        *(
            pc.match_substring_regex(prefiltered, pattern).to_pylist()
            for pattern in _PREFILTER_PATTERNS
        )
    )
    for row_index, has_match in enumerate(match_mask.to_pylist()):
        detectors = (
            [
                detector
                for detector, matched in zip(PII_DETECTORS, next(detector_masks))
                if matched
            ]
            if has_match
            else []
        )
        text = texts[row_index].as_py().decode(errors="replace") if detectors else ""
        yield [
            candidate
            for detector in detectors
            for candidate in detector.find(text, gazetteer)
        ]


def _featurize_candidate(candidate: Candidate) -> tuple[int, list[int], list[int]]:
    """Return the candidate's kind index, labeler votes and hashed text features."""
    shape = regex.sub(r"\p{L}+", "a", regex.sub(r"\d", "9", candidate.value))
    first, *_ = tokens = regex.findall(r"\p{L}+|\d{1,2}", candidate.value.lower()) or [
        ""
    ]
    features = (
        f"shape {shape}",
        f"first {first}",
        f"last {tokens[-1]}",
        f"edges {candidate.before[-1:]} {candidate.after[:1]}",
        f"after {candidate.after.lower().split()[:1]}",
        *(f"before {word}" for word in candidate.words_before[-2:]),
    )
    buckets = {
        zlib.crc32(f"{candidate.kind} {feature}".encode()) % _TEXT_BUCKETS
        for feature in features
    }
    return KINDS.index(candidate.kind), candidate.votes(), sorted(buckets)


def _build_example(kind: int, votes: list[int], buckets: list[int]) -> Example:
    """Build a sparse vector: text buckets, then negative and positive votes per kind and labeler."""
    offset = _TEXT_BUCKETS + 2 * kind * len(LABELERS)
    vote_indices = [
        offset + 2 * labeler_index + (vote > 0)
        for labeler_index, vote in enumerate(votes)
        if vote
    ]
    values = [len(buckets) ** -0.5] * len(buckets) + [1.0] * len(vote_indices)
    return np.array([*buckets, *vote_indices]), np.array(values)


def _select_spans(
    candidates: list[Candidate], model: PersonalDataModel, min_probability: float
) -> list[tuple]:
    ordered = sorted(
        candidates, key=lambda candidate: (candidate.start, -candidate.end)
    )
    scored = [(candidate, model.probability(candidate)) for candidate in ordered]
    covered = bytearray(max((candidate.end for candidate in candidates), default=0))
    spans = []
    for candidate, probability in sorted(
        scored, key=lambda pair: (not pair[0].is_certain, -pair[1])
    ):
        if candidate.is_certain or (
            probability >= min_probability
            and not any(covered[candidate.start : candidate.end])
        ):
            covered[candidate.start : candidate.end] = b"\1" * (
                candidate.end - candidate.start
            )
            spans.append(
                (
                    candidate.kind,
                    candidate.start,
                    candidate.end,
                    candidate.is_certain,
                    probability,
                )
            )
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))
