"""Read and write a tokenised corpus as Simple-8b shard files, sorted by ascending `doc_id`.

The output folder contains `shards/*.s8b` and a Parquet `manifest` that lists them in order. Each task
attempt writes to unique file names and Spark commits the manifest rows of only one attempt, so a
lost executor leaves at worst some orphaned files.

A shard is a sequence of little-endian 64-bit integers:

    words         the token ids of all its documents, in blocks of Simple-8b words
    word offsets  the offset of each block's first word, then the total word count
    id offsets    the offset of each block's first token, then the total token count
    doc offsets   the offset of each document's first token, then the total token count
    doc ids       the non-null document ids; documents with null ids are stored first
    footer        the counts of words, blocks, documents and doc ids, then `MAGIC`
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from feedmill.llm import simple8b
from feedmill.llm.batches import byte_lengths, sizes_to_offsets, readable, slices
from feedmill.llm.rows import text_hash
from feedmill.llm.tokens import ENCODING_BYTES, SharedTokenizer, TokenIds
from feedmill.operators.ordered import total, with_running_aggregates
from feedmill.session import add_package_to_worker_path
from feedmill.sinks.files import Folder

MAGIC = b"S8BIDS01"

_MANIFEST_SCHEMA = (
    "part int, number int, file string, n_docs long, n_ids long, n_bytes long"
)
_FOOTER_BYTES = 4 * 8 + len(MAGIC)
_IDS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = 256 << 20,
) -> None:
    """Tokenise each `text` without truncation, append `end_id`, and write the token ids to a new folder.

    Null texts are treated as empty and produce only `end_id`. Null doc ids sort first, ties on `doc_id` are
    broken by text hash, and duplicate rows are preserved. Other columns are ignored. Empty input
    produces a manifest with no shards. The folder must also be accessible to Arrow.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)
    shards_uri = f"{Folder(docs.sparkSession, folder).uri()}/shards"

    def tokenise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, TokenIds]]:
        for batch in batches:
            for start, stop in slices(byte_lengths(batch["text"]), ENCODING_BYTES):
                yield batch["doc_id"][start:stop], tokenizer.encode(
                    batch["text"][start:stop]
                ).ending_in(end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(shards_uri)
        partition_id = TaskContext.get().partitionId()
        chunks = tokenise_batches(batches)
        for shard_index, first_chunk in enumerate(chunks):
            file_name = f"{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex}.s8b"
            fs.create_dir(path)
            with fs.open_output_stream(f"{path}/{file_name}") as sink:
                shard_stats = write_shard(
                    sink, chain([first_chunk], chunks), shard_bytes
                )
            manifest_entry = {
                "part": np.int32(partition_id),
                "number": np.int32(shard_index),
                "file": file_name,
            }
            yield pa.RecordBatch.from_pylist([manifest_entry | shard_stats])

    rows = docs.select(
        docs["doc_id"].cast("long"), text_hash(), readable("text").alias("text")
    )
    sorted_rows = rows.repartitionByRange("doc_id", "text_hash").sortWithinPartitions(
        "doc_id", "text_hash"
    )
    sorted_rows.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of token files, returning `doc_id, start, n_tokens, ids` for each document.

    `start` is the document's token offset in the corpus. `ids` are little-endian unsigned 32-bit integers.
    """
    add_package_to_worker_path()
    shards_uri = f"{Folder(spark, folder).uri()}/shards"

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(shards_uri)
        for manifest_entry in chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with fs.open_input_file(f"{path}/{manifest_entry['file']}") as source:
                shard = Shard(source)
                for start, stop in slices(np.diff(shard.doc_offsets), _IDS_PER_READ):
                    tokens = shard.read(start, stop)
                    global_offsets = (
                        manifest_entry["start"] + shard.doc_offsets[start:stop]
                    )
                    columns = [
                        shard.doc_ids[start:stop],
                        global_offsets,
                        np.diff(tokens.bounds),
                        tokens.as_binary(),
                    ]
                    yield pa.record_batch(
                        columns, names=["doc_id", "start", "n_tokens", "ids"]
                    )

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    with_offsets = with_running_aggregates(
        manifest,
        [],
        manifest["part"],
        ["number"],
        {"start": total("n_ids")},
        include_current=False,
    )
    partitioned_by_shard = with_offsets.repartitionByRange(
        max(1, manifest.count()), "part", "number"
    )
    return partitioned_by_shard.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def write_shard(
    sink: pa.NativeFile, chunks: Iterable[tuple[pa.Array, TokenIds]], enough: int
) -> dict[str, int]:
    """Write chunks of doc ids and tokens until the shard reaches `enough` bytes, and return its size statistics."""
    doc_ids = []
    word_counts = []
    id_counts = []
    doc_sizes = []
    for chunk_doc_ids, tokens in chunks:
        blocks = simple8b.encode(tokens.ids)
        sink.write(blocks.words.astype("<u8", copy=False))
        doc_ids.append(chunk_doc_ids.drop_null().to_numpy())
        word_counts.append(blocks.word_counts)
        id_counts.append(blocks.value_counts)
        doc_sizes.append(np.diff(tokens.bounds))
        if sink.tell() >= enough:
            break

    word_offsets, id_offsets, doc_offsets = (
        sizes_to_offsets(np.concatenate(sizes))
        for sizes in (word_counts, id_counts, doc_sizes)
    )
    footer = [
        word_offsets[-1],
        len(word_offsets) - 1,
        len(doc_offsets) - 1,
        sum(map(len, doc_ids)),
    ]
    sink.write(
        np.concatenate([word_offsets, id_offsets, doc_offsets, *doc_ids, footer])
        .astype("<i8")
        .tobytes()
        + MAGIC
    )
    return {
        "n_docs": len(doc_offsets) - 1,
        "n_ids": int(id_offsets[-1]),
        "n_bytes": sink.tell(),
    }


class Shard:
    """Random-access reader for a shard file that loads only the blocks containing the requested documents."""

    def __init__(self, source: pa.NativeFile) -> None:
        footer = source.read_at(_FOOTER_BYTES, max(0, source.size() - _FOOTER_BYTES))
        if not footer.endswith(MAGIC):
            raise ValueError("not a complete token shard")
        n_words, n_blocks, n_docs, n_doc_ids = np.frombuffer(footer, "<i8", 4).tolist()
        section_ends = np.cumsum([n_blocks + 1, n_blocks + 1, n_docs + 1, n_doc_ids])
        index = np.frombuffer(
            source.read_at(8 * int(section_ends[-1]), 8 * n_words), "<i8"
        )
        self._source = source
        self._word_offsets, self._id_offsets, self.doc_offsets, non_null_doc_ids = (
            np.split(index, section_ends[:-1])
        )
        self.doc_ids = pa.concat_arrays(
            [pa.nulls(n_docs - n_doc_ids, pa.int64()), pa.array(non_null_doc_ids)]
        )

    def read(self, start: int, stop: int) -> TokenIds:
        """Read the token ids of the documents from position `start` (inclusive) to `stop` (exclusive)."""
        offsets = self.doc_offsets[start : stop + 1]
        start_block = np.searchsorted(self._id_offsets, offsets[0], "right") - 1
        stop_block = np.searchsorted(self._id_offsets, offsets[-1])
        start_byte, stop_byte = (
            8 * self._word_offsets[[start_block, stop_block]]
        ).tolist()
        ids = simple8b.decode(
            np.frombuffer(
                self._source.read_at(stop_byte - start_byte, start_byte), "<u8"
            )
        )
        base_offset = self._id_offsets[start_block]
        if len(ids) != self._id_offsets[stop_block] - base_offset:
            raise ValueError("the blocks of a token shard disagree with its offsets")
        return TokenIds(
            ids[offsets[0] - base_offset : offsets[-1] - base_offset],
            offsets - offsets[0],
        )
