"""Turn raw documents into packed training sequences: quality filtering, exact and near dedup, mixing and packing.

Each stage takes the session, the previous stage's output and the source directory. All but the last return full
rows of ``documents``, passing any extra columns through unchanged. Each result is checkpointed to the shared
directory, so losing an executor never recomputes an earlier stage. Empty input yields empty output in every stage.
"""

from pyspark.sql import DataFrame, SparkSession

from anaquel.llm.corpus import read_table, settle
from anaquel.llm.digest_index import DigestIndex
from anaquel.llm.jaccard import drop_near_duplicates
from anaquel.llm.jobs import SOURCE_WEIGHTS
from anaquel.llm.mixing import plan_mix
from anaquel.llm.packing import pack_documents
from anaquel.llm.quality_rules import filter_by_rules
from anaquel.llm.tokens import Vocabulary


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text. Ids are ignored."""
    return filter_by_rules(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id (nulls last)."""
    return DigestIndex.scratch(docs).deduplicate(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id (nulls last) in each near-duplicate cluster. Texts without words are never clustered."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0-3 times, keeping its id, to reach the target source weights. Null counts as a source."""
    return plan_mix(docs, SOURCE_WEIGHTS).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, repeats included, with its token ids and position in a sequence."""
    return pack_documents(docs, Vocabulary.load(spark))


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
