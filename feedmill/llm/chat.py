"""Parsing of free-form chat transcripts into canonical turns.

Transcripts mark their speakers in many ways, omit markers, and quote other transcripts. A hidden
Markov model therefore labels each line with its role and whether it starts a turn, based on its
marker, its shape and its neighbours. Viterbi decoding finds the most likely state sequence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedmill.llm.batches import map_texts, configure_workers, readable

# The names under which each role appears in transcripts.
ROLE_ALIASES = {
    "system": "system sys instructions context système sistema",
    "user": "user human customer client question q prompt nutzer benutzer frage utilisateur usuario pregunta",
    "assistant": "assistant ai bot agent model answer a response assistent antwort réponse asistente respuesta",
    "tool": "tool function observation",
}
ROLES = tuple(ROLE_ALIASES)
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_ROLE_INDEX_BY_ALIAS = {
    alias: role
    for role, aliases in enumerate(ROLE_ALIASES.values())
    for alias in aliases.split()
}
_SPEAKER_PATTERN = r"([^\W\d_][\w.'-]{0,23}(?: [A-Z\d][\w.'-]{0,23})?)"
_MARKER_TEMPLATES = (
    r"<\|NAME\|>",
    r"<NAME>",
    r"\[NAME\]:?",
    r"\*\*NAME(?::\*\*|\*\*:)",
    r"#{1,4} NAME(?::|$)",
    r"NAME ?:(?!\S)",
)
_TIMESTAMP_PATTERN = r"(?:[\[(]?\d{1,2}:\d\d(?::\d\d)?[\])]? )?"
_MARKER_PATTERN = re.compile(
    rf" {{0,3}}{_TIMESTAMP_PATTERN}(?:{'|'.join(_MARKER_TEMPLATES).replace('NAME', _SPEAKER_PATTERN)})[ \t]*"
)

# State 2r starts a turn of role r, and 2r + 1 continues it.
_NUM_STATES = 2 * len(ROLES)
# Marker types, numbered after the roles: the first, second or a later unknown speaker name; a marker
# in a code block or in a different style from the transcript's; and no marker.
_FIRST_NAME, _SECOND_NAME, _LATER_NAME, _QUOTED, _UNMARKED = range(
    len(ROLES), len(ROLES) + 5
)
# Cardinality of each feature: marker type, preceding blank line, length bucket, last character.
_FEATURE_SIZES = (_UNMARKED + 1, 2, 5, 4)
_FEATURE_OFFSETS = np.cumsum([0, *_FEATURE_SIZES[:-1]])
_END_PUNCTUATION_CODES = {"?": 1, ":": 2, ".": 3, "!": 3}

_TURN_ARROW_TYPE = pa.struct(
    {
        "role": pa.string(),
        "content": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_CHAT_ARROW_TYPE = pa.struct(
    {"turns": pa.list_(_TURN_ARROW_TYPE), "rendered": pa.string()}
)
_CHAT_SCHEMA = "turns array<struct<role string, content string, start long, end long>>, rendered string"


class Line(NamedTuple):
    """A non-blank line's number, marker length and features."""

    number: int
    marker_length: int
    features: tuple[int, ...]


def prior_counts() -> np.ndarray:
    """Return the model's prior as pseudocounts.

    There is one row per state and a final row for the initial distribution. Columns hold transition
    counts, followed by emission counts for each feature.
    """
    role_transitions = np.array(
        [
            [0.3, 9, 0.6, 0.1],
            [0.1, 0.5, 9.3, 0.1],
            [0.1, 9, 0.4, 0.5],
            [0.1, 0.5, 9, 0.4],
        ]
    )
    counts = np.zeros((_NUM_STATES + 1, _NUM_STATES + sum(_FEATURE_SIZES)))
    counts[-1, :_NUM_STATES:2] = [3, 6, 0.9, 0.1]
    counts[:, _NUM_STATES:] = 1
    markers, after_blank = np.split(
        counts[:, _NUM_STATES:], _FEATURE_OFFSETS[1:], axis=1
    )[:2]
    for role, name in enumerate(ROLES):
        start_state = 2 * role
        continue_state = 2 * role + 1
        counts[[start_state, continue_state], :_NUM_STATES:2] = role_transitions[role]
        counts[[start_state, continue_state], continue_state] = (
            20 if name == "assistant" else 7
        )
        markers[start_state], markers[continue_state] = 0.001, 0.01
        markers[start_state, [role, _QUOTED, _UNMARKED]] = [16, 0.01, 0.5]
        markers[continue_state, _FIRST_NAME:] = [0.1, 0.1, 0.4, 0.4, 20]
        if name in ("user", "assistant"):
            markers[
                start_state,
                [_FIRST_NAME if name == "user" else _SECOND_NAME, _LATER_NAME],
            ] = [4, 0.2]
        after_blank[continue_state] = [4, 1]
    return counts


@dataclass(frozen=True)
class TranscriptModel:
    """A hidden Markov model over lines, parameterized by counts in the layout of `prior_counts`."""

    counts: np.ndarray = field(default_factory=prior_counts)

    def format(self, transcripts: DataFrame) -> DataFrame:
        """Parse each full `text` into `turns` and add their canonical text as `rendered`.

        A turn is `role, content, start, end`, where the last two are the content's code point offsets in
        the rendered text, for loss masks. Null, empty or blank text has no turns and renders as an empty
        string; text without markers is attributed to the user. Ties are broken in `ROLES` order. Rows,
        including duplicates, are processed independently and regardless of their other columns. Existing
        `turns` and `rendered` columns are replaced. Empty input produces empty output.
        """

        def format_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [render_chatml(self.parse(text)) for text in texts.to_pylist()],
                _CHAT_ARROW_TYPE,
            )

        parsed = transcripts.withColumn(
            "turns", map_texts(format_batch, "text", _CHAT_SCHEMA)
        )
        return parsed.withColumns(
            {"turns": col("turns.turns"), "rendered": col("turns.rendered")}
        )

    def parse(self, text: str) -> list[tuple[str, str]]:
        """Return `role, content` for each turn, stripping its marker and surrounding whitespace."""
        raw_lines = _split_lines(text)
        lines = list(observe(raw_lines))
        if not lines:
            return []
        initial, transitions, emissions = self._log_chances
        symbols = np.array([line.features for line in lines]) + _FEATURE_OFFSETS
        path = viterbi(initial, transitions, emissions[symbols].sum(axis=1))
        turn_starts = [
            (line, ROLES[state // 2])
            for line, state in zip(lines, path)
            if state % 2 == 0
        ]
        turn_ends = [*(line.number for line, _ in turn_starts[1:]), len(raw_lines)]
        return [
            (
                role,
                "\n".join(raw_lines[line.number : end])[line.marker_length :].strip(),
            )
            for (line, role), end in zip(turn_starts, turn_ends)
        ]

    @cached_property
    def _log_chances(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tables = np.split(self.counts, _NUM_STATES + _FEATURE_OFFSETS, axis=1)
        with np.errstate(divide="ignore"):
            transitions, *emissions = (
                np.log(table / table.sum(axis=1, keepdims=True)) for table in tables
            )
        return transitions[-1], transitions[:-1], np.hstack(emissions)[:-1].T


def fit_transcript_model(examples: DataFrame) -> TranscriptModel:
    """Fit a model by adding the counts from labelled examples to the prior.

    Each example has a `text` and its `openings`, one `line, role` per turn, with 0-based line numbers.
    Lines before the first turn and turns with a null or unknown role are ignored. With no examples,
    the model equals the prior.
    """
    configure_workers()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(prior_counts().shape, np.int64)
        for batch in batches:
            for text, turn_starts in zip(
                batch["text"].to_pylist(), batch["openings"].to_pylist()
            ):
                _update_counts(
                    counts,
                    text,
                    {turn["line"]: turn["role"] for turn in turn_starts or () if turn},
                )
        yield pa.record_batch({"cell": np.arange(counts.size), "n": counts.ravel()})

    partial_counts = examples.select(
        readable("text").alias("text"), "openings"
    ).mapInArrow(count_partition, "cell long, n long")
    counts = prior_counts()
    for cell, count in partial_counts.groupBy("cell").sum("n").collect():
        counts.flat[cell] += count
    return TranscriptModel(counts)


def observe(lines: Sequence[str]) -> Iterator[Line]:
    """Extract the features of each non-blank line."""
    markers = [_MARKER_PATTERN.match(line) for line in lines]
    role_markers = [
        marker
        for marker in markers
        if marker and marker[marker.lastindex].lower() in _ROLE_INDEX_BY_ALIAS
    ]
    first_marker = next(
        (marker for line, marker in zip(lines, markers) if line.strip()), None
    )
    # Treat unknown names as speakers only if the transcript starts with one and has at most one role marker.
    uses_speaker_names = (
        bool(first_marker)
        and first_marker not in role_markers[:1]
        and len(role_markers) < 2
    )
    marker_style = (
        first_marker.lastindex
        if uses_speaker_names
        else role_markers and role_markers[0].lastindex
    )
    speakers: dict[str, int] = {}
    after_blank = in_code_block = False

    for line_number, (line, marker) in enumerate(zip(lines, markers)):
        if not (stripped := line.rstrip()):
            after_blank = True
            continue
        name = marker and marker[marker.lastindex].lower()
        if not marker or not uses_speaker_names and name not in _ROLE_INDEX_BY_ALIAS:
            marker_type = _UNMARKED
        elif in_code_block or marker.lastindex != marker_style:
            marker_type = _QUOTED
        elif name in _ROLE_INDEX_BY_ALIAS:
            marker_type = _ROLE_INDEX_BY_ALIAS[name]
        else:
            marker_type = speakers.setdefault(
                name, min(_FIRST_NAME + len(speakers), _LATER_NAME)
            )
        length_bucket = (
            min(len(stripped).bit_length() // 2, 5) - 1 if len(stripped) > 1 else 0
        )
        features = (
            marker_type,
            int(after_blank),
            length_bucket,
            _END_PUNCTUATION_CODES.get(stripped[-1], 0),
        )
        yield Line(
            line_number, 0 if marker_type == _UNMARKED else marker.end(), features
        )
        after_blank = False
        in_code_block = in_code_block ^ (stripped.count("```") % 2 == 1)


def viterbi(
    initial: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
) -> list[int]:
    """Return the most likely state sequence, given initial, transition and per-line emission log probabilities."""
    scores, backpointers = initial + emissions[0], []
    for emission in emissions[1:]:
        path_scores = scores[:, None] + transitions
        backpointers.append(path_scores.argmax(axis=0))
        scores = path_scores.max(axis=0) + emission
    path = [int(scores.argmax())]
    for backpointer in reversed(backpointers):
        path.append(int(backpointer[path[-1]]))
    return path[::-1]


def render_chatml(
    turns: Sequence[tuple[str, str]],
) -> tuple[list[tuple[str, str, int, int]], str]:
    """Return the turns with content offsets, and their ChatML text.

    Special tokens inside the content are sanitized by removing their pipe characters.
    """
    turns_with_offsets, parts, offset = [], [], 0
    for role, content in turns:
        content = content.replace(TURN_START, "<im_start>").replace(
            TURN_END, "<im_end>"
        )
        header = f"{TURN_START}{role}\n"
        turns_with_offsets.append(
            (role, content, offset + len(header), offset + len(header) + len(content))
        )
        parts.append(f"{header}{content}{TURN_END}\n")
        offset += len(parts[-1])
    return turns_with_offsets, "".join(parts)


def _split_lines(text: str) -> list[str]:
    return text.replace("\r\n", "\n").split("\n")


def _update_counts(
    counts: np.ndarray, text: str, turn_starts: dict[int, str | None]
) -> None:
    previous_state, state = _NUM_STATES, None
    for line in observe(_split_lines(text)):
        if line.number in turn_starts:
            state = (
                2 * ROLES.index(turn_starts[line.number])
                if turn_starts[line.number] in ROLES
                else None
            )
        elif state is not None:
            state |= 1
        if state is not None:
            counts[state, _NUM_STATES + _FEATURE_OFFSETS + line.features] += 1
            if previous_state is not None:
                counts[previous_state, state] += 1
        previous_state = state
