"""Pack examples into training sequences using vector bin packing.

Each example is a demand vector of (tokens, one segment, loss tokens), and each sequence is a bin with
a capacity in all three dimensions. The dot-product heuristic (Panigrahy et al., 2011) fills one sequence
at a time, picking the example whose demand best aligns with the remaining capacity. A sequence that has
used most of its loss budget therefore favours long prompts with short responses, and vice versa.

Each task packs its own partition in batches of a few megabytes, so no tokens are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    transform,
)

from feedmill.llm.batches import byte_lengths, sizes_to_offsets, readable, slices
from feedmill.llm.tokens import ENCODING_BYTES, SharedTokenizer, TokenIds

_CHUNK_SCHEMA = "doc_id long, start long, length long, loss_tokens long, sequence_id long, offset long, doc_tokens long, ids binary"


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence.

    If `min_gap` is set, a gap of at least that many tokens that fits no whole example is filled by
    splitting one. Otherwise, only examples that exceed a limit on their own are split.
    """

    tokens: int
    segments: int
    loss_tokens: int
    min_gap: int | None = None

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError(
                "a sequence must have room for a token, a segment and a loss-bearing token"
            )


class Chunk(NamedTuple):
    """A contiguous span of an example's tokens, of which the last `loss_tokens` contribute to the loss."""

    example: int
    start: int
    length: int
    loss_tokens: int

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple[Chunk, Chunk]:
        """Split the chunk into the longest prefix within both limits and the remainder."""
        prompt_length = self.length - self.loss_tokens
        length = min(self.length, max_tokens, prompt_length + max_loss_tokens)
        head = Chunk(self.example, self.start, length, max(0, length - prompt_length))
        return head, Chunk(
            self.example,
            self.start + length,
            self.length - length,
            self.loss_tokens - head.loss_tokens,
        )


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    limits: SequenceLimits,
    end_id: int,
    prompt: str | None = None,
) -> DataFrame:
    """Tokenize and pack examples into sequences, returning one row per chunk.

    Output columns are `doc_id, start, length, loss_tokens, sequence_id, offset, doc_tokens, ids`.

    An example consists of the tokens of the optional `prompt` column (excluded from the loss), the
    tokens of `text`, and `end_id`. Each token belongs to exactly one chunk, and a sequence's chunks are
    contiguous from offset 0. `ids` are little-endian unsigned 32-bit integers. Sequence ids are unique
    but not consecutive.

    Null texts and prompts are treated as empty. Null and duplicate ids are passed through, with each
    row packed as a separate example. Ties go to the smaller id. Other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    tokenizer = SharedTokenizer(examples.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, stop in slices(
                byte_lengths(batch["prompt"]) + byte_lengths(batch["text"]),
                ENCODING_BYTES,
            ):
                sub_batch = batch[start:stop]
                tokens, prompt_lengths = _tokenize_examples(
                    sub_batch, tokenizer, end_id
                )
                lengths = np.diff(tokens.bounds)
                sequences = list(
                    pack_sequences(
                        lengths.tolist(), (lengths - prompt_lengths).tolist(), limits
                    )
                )
                yield _build_chunk_batch(
                    sub_batch["doc_id"], tokens, sequences, next_sequence_id
                )
                next_sequence_id += len(sequences)

    inputs = examples.select(
        col("doc_id").cast("long"),
        readable(prompt or lit("")).alias("prompt"),
        readable("text").alias("text"),
    )
    # Sort so that a retried task builds the same sequences regardless of input row order.
    return inputs.sortWithinPartitions("doc_id", "prompt", "text").mapInArrow(
        pack_partition, _CHUNK_SCHEMA
    )


def assemble_sequences(chunks: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Concatenate chunks into `sequence_id, ids, segments` rows, padding `ids` to `length` tokens.

    `segments` holds `offset, length, loss_tokens, doc_id, start`, enough to build attention and loss masks.
    """
    sorted_chunks = sort_array(
        collect_list(
            struct("offset", "length", "loss_tokens", "doc_id", "start", "ids")
        )
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_ids = call_function(
        "rpad", token_ids, lit(4 * length), lit(pad_id.to_bytes(4, "little"))
    )
    segments = transform("parts", lambda chunk: chunk.dropFields("ids"))
    sequences = chunks.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), segments.alias("segments")
    )


def pack_sequences(
    lengths: list[int], loss_lengths: list[int], limits: SequenceLimits
) -> Iterator[list[Chunk]]:
    """Yield the chunks of each packed sequence, given each example's total and loss token counts."""
    pending_chunks = []
    for example_index, (length, loss_length) in enumerate(zip(lengths, loss_lengths)):
        remainder = Chunk(example_index, 0, length, loss_length)
        while remainder.length:
            head, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
            if head.length == limits.tokens:
                yield [head]
            else:
                pending_chunks.append(head)
    if pending_chunks:
        yield from _pack_by_dot_product(pending_chunks, limits)


def _pack_by_dot_product(
    chunks: list[Chunk], limits: SequenceLimits
) -> Iterator[list[Chunk]]:
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    demand = np.array(
        [[chunk.length, 1, chunk.loss_tokens] for chunk in chunks], float
    ).T.copy()
    # Normalize demand and remaining capacity by the limits, and weight each dimension by its mean demand.
    weights = demand.mean(axis=1) / capacity**3
    is_pending = np.ones(len(chunks), bool)

    while is_pending.any():
        available, sequence = capacity.copy(), []
        while available[0] and available[1]:
            fits = (
                is_pending & (demand[0] <= available[0]) & (demand[2] <= available[2])
            )
            is_candidate = fits if fits.any() else is_pending
            best_index = np.argmax(
                np.where(is_candidate, (weights * available) @ demand, -1)
            )
            head, remainder = chunks[best_index].cut(
                int(available[0]), int(available[2])
            )
            if (
                not is_pending[best_index]
                or remainder.length
                and not (limits.min_gap and head.length >= limits.min_gap)
            ):
                break
            sequence.append(head)
            available -= (head.length, 1, head.loss_tokens)
            chunks[best_index], is_pending[best_index], demand[:, best_index] = (
                remainder,
                remainder.length > 0,
                (remainder.length, 1, remainder.loss_tokens),
            )
        yield sequence


def _tokenize_examples(
    batch: pa.RecordBatch, tokenizer: SharedTokenizer, end_id: int
) -> tuple[TokenIds, np.ndarray]:
    """Return each example's token ids (prompt, text and `end_id`) and its prompt length."""
    interleaved_indices = np.arange(2 * len(batch)).reshape(2, -1).T.ravel()
    encoded = tokenizer.encode(
        pa.concat_arrays([batch["prompt"], batch["text"]]).take(interleaved_indices)
    )
    return (
        TokenIds(encoded.ids, encoded.bounds[::2]).ending_in(end_id),
        np.diff(encoded.bounds)[::2],
    )


def _build_chunk_batch(
    doc_ids: pa.Array,
    tokens: TokenIds,
    sequences: list[list[Chunk]],
    first_sequence_id: int,
) -> pa.RecordBatch:
    chunk_rows = []
    for sequence_id, sequence in enumerate(sequences, first_sequence_id):
        offset = 0
        for chunk in sequence:
            chunk_rows.append((*chunk, sequence_id, offset))
            offset += chunk.length

    # Sorted by example and start, the chunks are consecutive slices of the batch's token ids.
    example_index, start, length, loss_tokens, sequence_id, offset = np.array(
        sorted(chunk_rows), np.int64
    ).T
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(example_index),
            "start": start,
            "length": length,
            "loss_tokens": loss_tokens,
            "sequence_id": sequence_id,
            "offset": offset,
            "doc_tokens": np.diff(tokens.bounds)[example_index],
            "ids": TokenIds(tokens.ids, sizes_to_offsets(length)).as_binary(),
        }
    )
