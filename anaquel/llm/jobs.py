"""Jobs that run each operator with default parameters over a full corpus stored as a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality) and ``pages`` (page_id, url, html).
Indexes, shards and archives are written to a new path in the shared scratch directory unless `location` is given.
"""

from pyspark.sql import DataFrame, SparkSession

from anaquel.llm import archives, packing, shards
from anaquel.llm.corpus import join_narrow, read_table, settle
from anaquel.llm.digest_index import DigestIndex
from anaquel.llm.jaccard import cluster_near_duplicates
from anaquel.llm.language_models import score_documents, train_models
from anaquel.llm.mixing import plan_mix
from anaquel.llm.neighbours import fit_knn_model, predict_quality
from anaquel.llm.quality_rules import RULES, evaluate_quality
from anaquel.llm.suffix_arrays import find_duplicate_passages
from anaquel.llm.tokens import Vocabulary
from anaquel.scratch import new_scratch_path

SOURCE_WEIGHTS = 5, 2, 1
MIN_QUALITY_SCORE = 0.3

# Hold out 20% of the documents from training so that the classifier can be evaluated on them.
_IS_HELD_OUT = "crc32(string(doc_id)) % 5 <=> 0"


def mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reweight the sources with the corpus size as the budget, and report the words sampled from each document."""
    return (
        plan_mix(read_table(spark, source_dir, "documents"), SOURCE_WEIGHTS)
        .report()
        .drop("budget")
    )


def score_cross_entropy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference between models of the high-quality subset and the full corpus."""
    docs = read_table(spark, source_dir, "documents")
    target_ids = (
        read_table(spark, source_dir, "labels")
        .filter("quality = 1")
        .selectExpr("doc_id", "true AS in_target")
    )
    corpus = join_narrow(
        docs.select("doc_id", "text"), settle(target_ids.distinct()), "doc_id", "left"
    )
    return score_documents(docs, train_models(corpus))


def cut_shared_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the documents that share passages of at least 50 words, with each one's text after deduplication."""
    return find_duplicate_passages(read_table(spark, source_dir, "documents")).drop(
        "row_key"
    )


def apply_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's basic quality metrics and whether it passes the rule cascade."""
    metrics = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    base_failed = f"{RULES['too_short']} OR {RULES['repeated_passages']} AS base_failed"
    evaluated = evaluate_quality(read_table(spark, source_dir, "documents"), metrics)
    return evaluated.selectExpr("doc_id", *metrics, base_failed, "kept")


def write_token_shards(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Write the corpus as shuffled binary shards, read them back, and return every sequence with its checksum."""
    output_dir = location or new_scratch_path(spark, "shards")
    shards.write_shards(
        read_table(spark, source_dir, "documents"), output_dir, Vocabulary.load(spark)
    )
    return shards.read_sequences(spark, output_dir).selectExpr(
        "* EXCEPT (ids)", "crc32(ids) AS ids_crc32"
    )


def pack_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the sequence packing plan for all documents, replacing each piece's token ids with a checksum."""
    docs = read_table(spark, source_dir, "documents")
    pieces = packing.split_into_pieces(docs, Vocabulary.load(spark))
    return packing.pack_pieces(
        pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"),
        packing.estimate_pool_count(docs),
    )


def find_exact_copies(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Add the corpus to a digest index and map each document to the canonical document with the same text."""
    docs = read_table(spark, source_dir, "documents")
    return (
        (DigestIndex(spark, location) if location else DigestIndex.scratch(docs))
        .add(docs)
        .drop("row_key")
    )


def archive_pages(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, deduplicating identical payloads, then read back and return the records."""
    written = archives.write_archives(
        read_table(spark, source_dir, "pages"),
        location or new_scratch_path(spark, "pages"),
    )
    records = archives.read_records(archives.locate_records(written)).selectExpr(
        "record_id",
        "record_type",
        "refers_to",
        "bigint(headers['warc-page-id']) AS page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
    )
    return archives.resolve_revisits(
        records, ["page_id", "payload_bytes", "payload_digest"]
    ).selectExpr(
        "page_id",
        "coalesce(original.payload_bytes, payload_bytes) AS payload_bytes",
        "coalesce(original.payload_digest, payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def classify_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document by the quality labels of its nearest neighbours."""
    docs = read_table(spark, source_dir, "documents")
    train_labels = (
        read_table(spark, source_dir, "labels")
        .filter(f"NOT {_IS_HELD_OUT}")
        .selectExpr("doc_id", "quality AS label")
    )
    return predict_quality(docs, fit_knn_model(docs, train_labels)).selectExpr(
        "doc_id",
        f"{_IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {MIN_QUALITY_SCORE}D) AS predicted",
    )


def find_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster documents into connected components at 80% shingle Jaccard similarity, with each one's edge count."""
    return cluster_near_duplicates(read_table(spark, source_dir, "documents")).drop(
        "row_key"
    )
