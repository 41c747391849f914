"""Round-trip tests for Simple-8b encoding and token files."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmill.llm import queries, simple8b
from feedmill.llm.token_files import (
    Shard,
    read_token_files,
    write_shard,
    write_token_files,
)
from feedmill.llm.tokens import TokenIds, tokenizer_file
from tests.comparison import sort_rows, collect_rows
from tests.llm.made_up import (
    EDGE_CASE_DOCS,
    WORD_BPE,
    create_docs_df,
    reference_token_ids,
    stored,
    unpack_token_ids,
    add_conflicting_columns,
)

VALUES = (
    st.integers(0, 3)
    | st.integers(0, 62).map(lambda bits: 2**bits - 1)
    | st.integers(-(2**63), 2**63 - 1)
)
RUNS = st.lists(st.tuples(VALUES, st.sampled_from([1, 2, 7, 130, 300])), max_size=12)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(RUNS, st.sampled_from([1, 5, 256, 1024]))
def test_integers_round_trip_and_blocks_decode_independently(runs, block_size):
    values = [value for value, repeats in runs for _ in range(repeats)]
    blocks = simple8b.encode(np.array(values, np.int64), block_size)
    assert simple8b.decode(blocks.words).tolist() == values
    for block_index, words in enumerate(
        np.split(blocks.words, np.cumsum(blocks.word_counts))[:20]
    ):
        assert (
            simple8b.decode(words).tolist()
            == values[block_index * block_size :][:block_size]
        )


@pytest.mark.parametrize("selector", range(16))
def test_each_selector_fills_one_word(selector):
    count = int(simple8b.COUNTS[selector])
    width = min(int(simple8b.WIDTHS[selector]), 59)
    words = simple8b.encode(np.full(count, 2**width - 1)).words
    assert words.tolist() == [(2 ** (count * width) - 1) << 4 | selector]


def test_shard_reads_single_documents_and_rejects_truncated_file():
    sink = pa.BufferOutputStream()
    ids = np.arange(9_000)
    write_shard(
        sink,
        [(pa.array([None, 4, 9]), TokenIds(ids, np.array([0, 3_000, 3_001, 9_000])))],
        enough=1,
    )
    shard = Shard(pa.BufferReader(data := sink.getvalue()))
    assert shard.doc_ids.to_pylist() == [None, 4, 9] and shard.read(
        1, 2
    ).ids.tolist() == [3_000]
    assert len(data) < 2 * len(ids)
    with pytest.raises(ValueError):
        Shard(pa.BufferReader(data[:-1]))


def test_sample_round_trips_in_doc_id_order(spark, sample_dir):
    expected, start = [], 0
    for doc_id, text in sorted(stored(sample_dir, "documents", "doc_id", "text")):
        ids = np.array([*reference_token_ids(WORD_BPE, text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_rows(queries.stored_tokens(spark, sample_dir)) == expected


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []], ids=["odd", "empty"])
def test_edge_cases_round_trip_across_shards_ignoring_orphaned_file(
    spark, tmp_path, configure, rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    output_dir = tmp_path / "token files"
    docs_df = add_conflicting_columns(create_docs_df(spark, rows))
    write_token_files(
        docs_df, str(output_dir), tokenizer_file(WORD_BPE), end_id=2, shard_bytes=1
    )
    assert len(list(output_dir.glob("shards/*.s8b"))) >= len(rows) / 2
    (output_dir / "shards").mkdir(exist_ok=True)
    (output_dir / "shards" / "000000-0000-lost.s8b").write_bytes(b"half written")

    actual = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    expected = sort_rows(
        (doc_id, [*reference_token_ids(WORD_BPE, text), 2]) for doc_id, text in rows
    )
    assert (
        sort_rows((row.doc_id, unpack_token_ids(row.ids)) for row in actual) == expected
    )
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in expected]
    assert [row.start + row.n_tokens for row in actual] == np.cumsum(
        [row.n_tokens for row in actual]
    ).tolist()
