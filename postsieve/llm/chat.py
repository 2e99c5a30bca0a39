"""Parse chat transcripts of any layout into role-labelled turns and render them as ChatML.

A hidden Markov model labels a transcript line by line. Each role has a turn-start state and a
continuation state, and the observations are a line's speaker marker and formatting. Viterbi
decoding (Rabiner, 1989) can therefore infer roles even when markers are missing, anonymous or
unseen, and is robust to lines within a turn that only look like markers.
"""

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.llm.tasks import Columns, map_records, with_computed_columns

ROLES = ("system", "user", "assistant", "tool")
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TURNS_TYPE = "array<struct<role: string, content: string>>"

_SPEAKER_NAME_PATTERN = r"([^\W\d_][\w.-]{0,19}(?: [\w.-]{1,19})?)"
# One alternative per speaker marker style.
_SPEAKER_MARKER_PATTERN = re.compile(
    rf"(?:<\|{_SPEAKER_NAME_PATTERN}\|>|\[{_SPEAKER_NAME_PATTERN}\]:?|#{{1,4}} {_SPEAKER_NAME_PATTERN}(?::|$)|\*\*{_SPEAKER_NAME_PATTERN}(?::\*\*|\*\*:)|{_SPEAKER_NAME_PATTERN}:)"
    r"(?: |$)"
)
_END_PUNCTUATION = ".?!:,"
_SPEAKER_BUCKETS = 1 << 14
# Feature cardinalities: marker style, speaker, layout, length, previous line's end punctuation.
_FEATURE_SIZES = (
    _SPEAKER_MARKER_PATTERN.groups + 1,
    _SPEAKER_BUCKETS,
    5,
    12,
    len(_END_PUNCTUATION) + 1,
)
_START, _MOVE, _STYLE, _SPEAKER = -2, -1, 0, 1
_NO_SPEAKER = 0
_SMOOTHING_WEIGHT = 0.05


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log probabilities, about 250 KB per role.

    Role ``r`` starts a turn in state ``2r`` and continues it in state ``2r + 1``.
    """

    roles: tuple[str, ...]
    start: np.ndarray
    moves: np.ndarray
    emissions: tuple[np.ndarray, ...]

    def parse(self, transcript: str) -> list[tuple[str, str]]:
        """Return the role and content of each turn."""
        lines = _split_lines(transcript.strip())
        observed = list(observe(lines))
        if not observed:
            return []
        features = np.array([line.features for line in observed])
        emissions = sum(
            table[values] for table, values in zip(self.emissions, features.T)
        )
        states = viterbi(self.start, self.moves, emissions)
        turn_starts = [
            (line, state) for line, state in zip(observed, states) if state % 2 == 0
        ]
        turn_ends = [line.number for line, _ in turn_starts[1:]] + [len(lines)]
        return [
            (
                self.roles[state // 2],
                "\n".join(lines[line.number : end])[line.marker_end :].strip(),
            )
            for (line, state), end in zip(turn_starts, turn_ends)
        ]


class _Line(NamedTuple):
    number: int
    features: tuple[int, ...]
    marker_end: int


def train_transcript_model(
    labelled_df: DataFrame, roles: Sequence[str] = ROLES
) -> TranscriptModel:
    """Fit the model from event counts over all rows of ``labelled_df``.

    The ``labelled_turns`` column is an array of ``role, lines`` structs, where ``lines`` is the raw
    text of the turn, including its marker and trailing blank lines. Empty turns and turns whose
    role is not in ``roles`` are skipped. Roles absent from the training data are never predicted.
    With no training data, the model parses a transcript as a single turn of the first role.
    """

    def count_events(rows: Iterator[dict]) -> Iterator[tuple]:
        events = Counter()
        for row in rows:
            events.update(_events(row["labelled_turns"] or [], roles))
        return ((*event, count) for event, count in events.items())

    schema = "feature int, value int, state int, times long"
    partial_counts_df = map_records(
        labelled_df.select("labelled_turns"), count_events, schema
    )
    sizes = {_START: 1, _MOVE: 2 * len(roles), **dict(enumerate(_FEATURE_SIZES))}
    counts = {
        feature: np.zeros((size, 2 * len(roles))) for feature, size in sizes.items()
    }
    totals_df = partial_counts_df.groupBy("feature", "value", "state").sum("times")
    for feature, value, state, count in totals_df.collect():
        counts[feature][value, state] = count
    return _estimate_model(counts, roles)


def parse_transcripts(df: DataFrame, model: TranscriptModel) -> DataFrame:
    """Parse each full ``transcript``, adding its ``turns`` and their ChatML rendering, ``chat``.

    Only speaker markers and the whitespace around each turn are removed. A null or blank transcript
    has no turns and renders as an empty string. Ties between equally likely parses go to the
    earlier roles. Duplicate rows get identical results, empty input gives empty output, and
    existing columns with the same names are overwritten. Does not shuffle.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def parse_batch(transcripts: pa.Array) -> Columns:
        texts = (
            content.decode(errors="replace") for content in transcripts.to_pylist()
        )
        return {"turns": list(map(broadcast_model.value.parse, texts))}

    parsed_df = with_computed_columns(
        df, parse_batch, f"turns {TURNS_TYPE}", "transcript"
    )
    return parsed_df.withColumn("chat", render_turns("turns"))


def render_turns(turns: Column | str) -> Column:
    """Render turns as ChatML, escaping control tokens in their content by inserting a space."""

    def render_turn(turn: Column) -> Column:
        content = F.regexp_replace(turn["content"], r"<(\|im_(?:start|end)\|>)", "< $1")
        return F.format_string(f"{TURN_START}%s\n%s{TURN_END}\n", turn["role"], content)

    return F.array_join(F.transform(turns, render_turn), "")


def viterbi(
    start: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
) -> list[int]:
    """Return the most likely state path given start, transition and emission log probabilities."""
    scores = start + emissions[0]
    backpointers = np.zeros(emissions.shape, np.int8)
    for step in range(1, len(emissions)):
        paths = scores[:, None] + transitions
        backpointers[step], scores = (
            paths.argmax(axis=0),
            paths.max(axis=0) + emissions[step],
        )
    states = [int(scores.argmax())]
    for prev_states in backpointers[:0:-1]:
        states.append(int(prev_states[states[-1]]))
    return states[::-1]


def _split_lines(text: str) -> list[str]:
    return text.replace("\r\n", "\n").split("\n")


def observe(lines: list[str]) -> Iterator[_Line]:
    """Extract features from each non-blank line, ignoring markers inside fenced code blocks."""
    fences = [
        line_number for line_number, line in enumerate(lines) if line.count("```") % 2
    ]
    paired_fences = set(fences[: len(fences) // 2 * 2])
    in_code = False
    after_blank = True
    prev_punctuation = 0
    for line_number, line in enumerate(lines):
        if stripped := line.strip():
            marker = None if in_code else _SPEAKER_MARKER_PATTERN.match(line)
            style, marker_end = (marker.lastindex, marker.end()) if marker else (0, 0)
            speaker = _speaker_bucket(marker[style]) if marker else _NO_SPEAKER
            layout = 4 if in_code else after_blank + 2 * line[0].isspace()
            length = min((len(line) - marker_end).bit_length(), 11)
            yield _Line(
                line_number,
                (style, speaker, layout, length, prev_punctuation),
                marker_end,
            )
            in_code ^= line_number in paired_fences
            prev_punctuation = _END_PUNCTUATION.find(stripped[-1]) + 1
        after_blank = not stripped


def _speaker_bucket(name: str) -> int:
    """Hash a name to a bucket, ignoring trailing digits because "Speaker 1" could be any role."""
    return 1 + zlib.crc32(name.lower().rstrip(" 0123456789").encode()) % (
        _SPEAKER_BUCKETS - 1
    )


def _events(turns: list[dict], roles: Sequence[str]) -> Iterator[tuple[int, int, int]]:
    """Yield ``feature, value, state`` for each start, transition and emission in labelled turns."""
    turns = [turn for turn in turns if turn and turn["lines"]]
    lines_by_turn = [_split_lines(turn["lines"]) for turn in turns]
    line_to_turn = [i for i, lines in enumerate(lines_by_turn) for _ in lines]
    prev_turn_idx = None
    transition_source = (_START, 0)
    for line in observe([line for lines in lines_by_turn for line in lines]):
        turn_idx, state = line_to_turn[line.number], None
        if turns[turn_idx]["role"] in roles:
            state = 2 * roles.index(turns[turn_idx]["role"]) + (
                turn_idx == prev_turn_idx
            )
            yield from (
                (feature, value, state) for feature, value in enumerate(line.features)
            )
            if transition_source:
                yield *transition_source, state
        prev_turn_idx = turn_idx
        transition_source = None if state is None else (_MOVE, state)


def _estimate_model(
    counts: dict[int, np.ndarray], roles: Sequence[str]
) -> TranscriptModel:
    seen_roles = np.flatnonzero(counts[_STYLE].sum(axis=0)[::2]).tolist() or [0]
    states = np.array([2 * role + step for role in seen_roles for step in (0, 1)])
    is_turn_start = states % 2 == 0
    # Only the same role can continue a turn. An extra pseudocount biases ties towards continuing.
    is_continuation = ~is_turn_start & (states[:, None] // 2 == states // 2)
    transitions = (counts[_MOVE][np.ix_(states, states)] + 1 + is_continuation) * (
        is_turn_start | is_continuation
    )
    start = (counts[_START][0, states] + 1) * is_turn_start
    emissions = (
        _estimate_emissions(i, counts[i][:, states], is_turn_start)
        for i in range(len(_FEATURE_SIZES))
    )
    role_names = tuple(roles[role] for role in seen_roles)
    return TranscriptModel(
        role_names,
        _counts_to_log_probs(start, 0),
        _counts_to_log_probs(transitions, 1),
        tuple(emissions),
    )


def _estimate_emissions(
    feature: int, counts: np.ndarray, is_turn_start: np.ndarray
) -> np.ndarray:
    """Estimate a feature's emission log probabilities, indexed by value and state.

    Each state is smoothed with a uniform distribution, so an unseen value scores the same in every
    state. Marker styles are also smoothed towards their mean, so an unseen style can start a turn.
    """
    counts = counts.copy()
    if feature == _SPEAKER:
        counts[_NO_SPEAKER] = 0
    if feature == _STYLE:
        counts[1:] += is_turn_start * counts[1:].mean(axis=0)
    probs = counts / counts.sum(axis=0).clip(min=1)
    return np.log((1 - _SMOOTHING_WEIGHT) * probs + _SMOOTHING_WEIGHT / len(probs))


def _counts_to_log_probs(counts: np.ndarray, axis: int) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(counts / counts.sum(axis=axis, keepdims=True))
