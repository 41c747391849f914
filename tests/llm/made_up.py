"""Small synthetic corpora and reference implementations for testing the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from feedmill.llm.tokens import tokenizer_file

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
_FUNCTION_WORDS = "the of and to in is that it".split()
# Output and intermediate column names. `add_conflicting_columns` also adds one that needs quoting.
_CONFLICTING_COLUMNS = """
    score predicted kept stays text_hash content rank size head digest share run node row cell key sketch weight
    fingerprint identity leaks contaminated votes signals words prompt ids start length host path rule verdict hits
    turns rendered toxic n_rows part""".split()


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate sentences of synthetic words mixed with English function words."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else synthetic_word
        return (
            word.capitalize()
            if position % 12 == 0
            else f"{word}." if position % 12 == 11 else word
        )

    return " ".join(map(generate_word, range(num_words)))


def changed(text: str, positions: Iterable[int], suffix: object = "") -> str:
    """Return the text with the words at `positions` replaced by new ones."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"new{position}x{suffix}"
    return " ".join(words)


# Nulls, blanks, a very long text, a very long word, non-ASCII text, and duplicate IDs and rows.
EDGE_CASE_DOCS = [
    (900, None),
    (901, ""),
    (902, " \t\n"),
    (903, generate_text(903, 120_000)),
    (904, "x" * 5_000),
    (905, "Ünïcode 中文文本 😀\u00a0\x00 end"),
    (906, generate_text(906)),
    (906, generate_text(906)),
    (906, generate_text(907)),
    (None, generate_text(908)),
    (None, None),
    (-(2**63), "two words"),
]


def table(
    spark: SparkSession, rows: Sequence[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a three-partition DataFrame with the given column names and Arrow types."""
    columns = [
        pa.array([row[index] for row in rows], dtype)
        for index, dtype in enumerate(column_types.values())
    ]
    return spark.createDataFrame(
        pa.table(columns, names=list(column_types))
    ).repartition(3)


def create_docs_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` rows."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those used by the operators."""
    return df.withColumns(dict.fromkeys([*_CONFLICTING_COLUMNS, "a.b"], lit("extra")))


def stored(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in `data_dir` as row tuples."""
    arrow_table = pq.read_table(
        Path(data_dir) / f"{name}.parquet", columns=list(columns)
    )
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


@cache
def tokenizer(name: str) -> Tokenizer:
    """Load one of the public tokenizers by file name."""
    return Tokenizer.from_file(tokenizer_file(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Return the token IDs from encoding the full text directly with the tokenizer."""
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    """Decode token IDs from little-endian uint32 bytes."""
    return np.frombuffer(packed_ids, "<u4").tolist()


def shingle_set(text: str | None) -> set[tuple]:
    """Return the text's five-word shingles (pure-Python reference implementation)."""
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_components(docs: Sequence[tuple]) -> list[int | None]:
    """Return the minimum document ID in each row's connected component of near-duplicates.

    Compares all pairs by brute force, linking those with a shingle Jaccard similarity of at least 0.75.
    """
    shingle_sets = [shingle_set(text) for _, text in docs]
    labels = list(range(len(docs)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        is_candidate = (
            left
            and right
            and 4 * min(len(left), len(right)) >= 3 * max(len(left), len(right))
        )
        if (
            is_candidate
            and labels[i] != labels[j]
            and 7 * len(left & right) >= 3 * (len(left) + len(right))
        ):
            old_label, new_label = labels[j], labels[i]
            labels = [new_label if label == old_label else label for label in labels]
    min_id_by_label: dict[int, int] = {}
    for label, (doc_id, _) in zip(labels, docs):
        if doc_id is not None:
            min_id_by_label[label] = min(doc_id, min_id_by_label.get(label, doc_id))
    return [min_id_by_label.get(label) for label in labels]
