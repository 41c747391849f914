"""Tests that benchmark decontamination finds exactly the matches within the edit distance threshold."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from feedmill.llm import queries
from feedmill.llm.decontamination import (
    BenchmarkSegmentIndex,
    find_best_match,
    drop_contaminated,
    flag_contaminated,
)
from tests.comparison import collect_rows
from tests.llm.made_up import (
    EDGE_CASE_DOCS,
    changed,
    create_docs_df,
    generate_text,
    stored,
    table,
    add_conflicting_columns,
)

ITEM = generate_text(1, 20)
OTHER_ITEM = generate_text(2, 100)
BENCHMARK_ITEMS = [
    (1, ITEM),
    (1, ITEM),
    (None, OTHER_ITEM),
    (3, "Two words!"),
    (4, None),
    (5, ""),
    (6, "?!"),
]
CONTAMINATED_DOCS = [
    (1, f"{generate_text(3)} {ITEM} {generate_text(4)}"),
    (2, ITEM.upper().replace(" ", " ,\n")),
    (3, changed(ITEM, [1, 5, 9, 13, 17])),
    (4, f"{generate_text(5, 100_000)} {changed(OTHER_ITEM, [7])} {ITEM}"),
]
CLEAN_DOCS = [
    (5, changed(ITEM, [1, 4, 7, 10, 13, 16])),
    (6, "just two words here"),
    (7, ITEM[:50]),
    (8, ITEM[50:]),
]


def create_items_df(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def reference_edit_distance(pattern: list, text: list) -> int:
    column = list(range(len(pattern) + 1))
    min_distance = column[-1]
    for text_symbol in text:
        previous, column = column, [0]
        for index, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    previous[index] + (text_symbol != pattern_symbol),
                    previous[index + 1] + 1,
                    column[index] + 1,
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


def test_bit_parallel_edit_distance_matches_dynamic_programming():
    rng = random.Random(1)
    for _ in range(300):
        pattern = rng.choices("abc", k=rng.randint(1, 90))
        text = rng.choices("abcd", k=rng.randint(0, 120))
        assert find_best_match(pattern, text)[0] == reference_edit_distance(
            pattern, text
        )


@pytest.mark.parametrize("error_rate", [0, 0.1, 0.25, 0.5])
def test_segment_index_search_matches_brute_force(error_rate):
    rng = random.Random(2)
    items = [rng.choices("abc", k=rng.randint(3, 24)) for _ in range(25)]
    texts = [rng.choices("abc", k=rng.randint(0, 60)) for _ in range(60)] + [
        item[1:] for item in items
    ]
    index = BenchmarkSegmentIndex(
        pa.array(range(25)), pa.array(map(" ".join, items)), error_rate, min_words=1
    )
    for text, leaks in zip(
        texts, index.search(pa.array(map(" ".join, texts))).to_pylist()
    ):
        distances = {
            item_id: reference_edit_distance(item, text)
            for item_id, item in enumerate(items)
        }
        expected = {
            item_id: d
            for item_id, d in distances.items()
            if d <= int(error_rate * len(items[item_id]))
        }
        assert {leak["item_id"]: leak["distance"] for leak in leaks} == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 100])
def test_handles_fuzzy_matches_edge_cases_and_conflicting_columns(spark, block_bytes):
    rows = CONTAMINATED_DOCS + CLEAN_DOCS + EDGE_CASE_DOCS
    docs_df = add_conflicting_columns(create_docs_df(spark, rows))
    flagged = flag_contaminated(
        docs_df,
        add_conflicting_columns(create_items_df(spark, BENCHMARK_ITEMS)),
        block_bytes=block_bytes,
    ).collect()
    leaks_by_doc = {
        row.doc_id: [(leak.item_id, leak.distance) for leak in row.leaks]
        for row in flagged
        if row.contaminated
    }
    assert leaks_by_doc == {
        1: [(1, 0)],
        2: [(1, 0)],
        3: [(1, 5)],
        4: [(1, 0), (None, 1)],
        -(2**63): [(3, 0)],
    }
    assert {
        row.text[row.leaks[0].start : row.leaks[0].end]
        for row in flagged
        if row.doc_id in (1, 4)
    } == {ITEM}
    clean_df = drop_contaminated(
        docs_df, create_items_df(spark, BENCHMARK_ITEMS), block_bytes=block_bytes
    )
    assert clean_df.columns == docs_df.columns and (len(flagged), clean_df.count()) == (
        len(rows),
        len(rows) - len(leaks_by_doc),
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 30])
def test_short_items_inside_longer_texts_are_reported_separately(spark, block_bytes):
    short_item = generate_text(9, 6)
    texts = [
        f"{generate_text(3)} {short_item} {generate_text(4)} {short_item}",
        short_item,
        f"{short_item} {ITEM}",
        f"{generate_text(3)} {changed(short_item, [2])}",
    ]
    docs_df = create_docs_df(spark, list(enumerate(texts)))
    items_df = create_items_df(spark, [(1, ITEM), (2, short_item)])
    flagged = sorted(
        flag_contaminated(docs_df, items_df, block_bytes=block_bytes).collect()
    )
    quotes = [
        (0, 2, start, start + len(short_item))
        for start in (len(generate_text(3)) + 1, 0)
    ]
    assert [row.short_quotes for row in flagged] == [quotes[:1], [], quotes[1:], []]
    assert [[leak.item_id for leak in row.leaks] for row in flagged] == [
        [],
        [2],
        [1],
        [],
    ]
    assert [row.contaminated for row in flagged] == [False, True, True, False]
    for reject, expected_ids in [(False, [(0,), (3,)]), (True, [(3,)])]:
        clean_df = drop_contaminated(
            docs_df, items_df, block_bytes=block_bytes, reject_short_quotes=reject
        )
        assert collect_rows(clean_df, "doc_id") == expected_ids


def test_handles_empty_input(spark):
    assert flag_contaminated(
        create_docs_df(spark, []), create_items_df(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    assert collect_rows(
        flag_contaminated(
            create_docs_df(spark, CONTAMINATED_DOCS[:1]), create_items_df(spark, [])
        ),
        "contaminated",
    ) == [(False,)]


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [text for (text,) in stored(sample_dir, "benchmark", "text")]
    docs = stored(sample_dir, "documents", "doc_id", "text")
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in docs
    )
    assert any(is_contaminated for _, is_contaminated in expected)
    assert (
        collect_rows(
            queries.benchmark_contamination(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )
