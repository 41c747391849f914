"""Queries that run each operator with its production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat, crc32, get, length, size

from feedmill.llm.decontamination import flag_contaminated
from feedmill.llm.exact_dedup import group_exact_duplicates
from feedmill.llm.html_text import extract_main_text
from feedmill.llm.near_dedup import group_near_duplicates
from feedmill.llm.packing import SequenceLimits, pack_examples
from feedmill.llm.quality import fit_quality_model
from feedmill.llm.token_files import read_token_files, write_token_files
from feedmill.llm.tokens import tokenizer_file
from feedmill.llm.toxicity import ToxicityModel, fit_toxicity
from feedmill.llm.urls import ALLOW, BLOCK, Rule, classify_urls
from feedmill.operators.partitioning import ensure_parallelism
from feedmill.scratch import scratch_folder
from feedmill.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

# Every token of a plain document counts towards the loss, and documents may be split to fill a sequence.
DOCUMENT_LIMITS = SequenceLimits(tokens=1024, segments=64, loss_tokens=1024, min_gap=16)

URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

# DuckDB SQL that reproduces the full result of `exact_duplicates`.
EXACT_DUPLICATES_SQL = r"""
WITH contents AS (
    SELECT doc_id,
           length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best_first = 1 AS kept,
       sha256(content) AS text_sha256
FROM contents
WINDOW best_first AS (PARTITION BY content ORDER BY n_chars DESC, doc_id NULLS LAST)
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and report the closest match and its span.

    `n_short_quotes` counts the items that match exactly but are too short to prove contamination.
    """
    flagged = flag_contaminated(
        ensure_parallelism(read(spark, data_dir, "documents")),
        read(spark, data_dir, "benchmark"),
    )
    closest_match_cols = [
        get("leaks", 0)[name].alias(name)
        for name in ("item_id", "distance", "start", "end")
    ]
    n_short_quotes = size("short_quotes").cast("long").alias("n_short_quotes")
    return flagged.select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        *closest_match_cols,
        n_short_quotes,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on heuristics instead of manual labels."""
    docs = ensure_parallelism(read(spark, data_dir, "documents"))
    return fit_quality_model(docs).score(docs).select("doc_id", "score", "kept")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in packed 1,024-token training sequences."""
    return pack_documents(read(spark, data_dir, "documents")).drop("ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = extract_main_text(ensure_parallelism(read(spark, data_dir, "pages")))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, linking texts that share 75% of their five-word shingles."""
    groups = group_near_duplicates(
        ensure_parallelism(read(spark, data_dir, "documents"))
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the documents through token files and return each one's offset, token count and checksum."""
    folder = scratch_folder(spark, "tokens")
    write_token_files(
        read(spark, data_dir, "documents"),
        folder,
        tokenizer_file("word_bpe_49k.json"),
        end_id=2,
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether it was held out of training."""
    scored = toxicity_model(spark, data_dir).score(
        ensure_parallelism(read(spark, data_dir, "documents"))
    )
    return scored.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, with the rule or terms that determined the verdict."""
    classified = classify_urls(read(spark, data_dir, "pages"), URL_RULES)
    terms = array_join(concat("hits.strict_terms", "hits.soft_terms"), " ").alias(
        "terms"
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", terms)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring whitespace, and mark the one to keep in each group."""
    return group_exact_duplicates(read(spark, data_dir, "documents")).drop("text_hash")


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir` using its schema in `TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def is_held_out(id_col: str) -> Column:
    """Return a predicate matching the third of ids held out of all model training; false for null ids."""
    return (crc32(col(id_col).cast("string")) % 3).eqNullSafe(1)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in `data_dir`, excluding the holdout set."""
    train_labels = read(spark, data_dir, "labels").filter(~is_held_out("doc_id"))
    return fit_toxicity(
        ensure_parallelism(read(spark, data_dir, "documents")), train_labels
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack plain documents with `pack_examples` and add a checksum of each segment's token ids."""
    segments = pack_examples(
        ensure_parallelism(docs),
        tokenizer_file("byte_bpe_50k.json"),
        DOCUMENT_LIMITS,
        end_id=0,
    )
    crc = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        crc,
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
        "ids",
    )
