"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. New documents are reduced to one row per digest,
filtered with a sort-merge anti join against the index and appended, so the index is never shuffled or rewritten.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from anaquel.functions.sql import literal
from anaquel.llm.corpus import (
    ROW_KEY,
    ROW_KEY_FIELD,
    WHITESPACE_PATTERN,
    filter_by_verdicts,
    settle,
)
from anaquel.operators.reports import summarize
from anaquel.operators.skew import (
    join_lookup,
    estimate_num_partitions,
    ensure_parallelism,
)
from anaquel.scratch import new_scratch_path

# An index entry is a few percent of the size of a typical document, so this gives buckets of roughly 100 MB.
_CORPUS_BYTES_PER_BUCKET = 4 * 2**30


class DigestIndex:
    """A persistent mapping from text digests to canonical documents. Concurrent `add` calls are not supported.

    All state is stored at `location`, so later applications can reopen the index. `n_buckets` applies only when
    the index is created; choose it for the index's expected final size.
    """

    def __init__(self, spark: SparkSession, location: str, n_buckets: int = 1024):
        self.spark = spark
        self.table = f"digests_{uuid.uuid5(uuid.NAMESPACE_URL, location).hex}"
        layout = self._attach(
            f"{self.table}_layout",
            "(n_buckets int) USING parquet",
            f"{location}/layout",
        )
        if stored_layout := layout.first():
            n_buckets = stored_layout.n_buckets
        else:
            spark.sql(f"INSERT INTO {self.table}_layout VALUES ({n_buckets})")
        self.n_buckets = n_buckets
        bucket_spec = (
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {n_buckets} BUCKETS"
        )
        self._attach(
            self.table,
            f"(digest binary, {ROW_KEY_FIELD}) USING parquet {bucket_spec}",
            f"{location}/entries",
        )

    @classmethod
    def scratch(cls, docs: DataFrame) -> "DigestIndex":
        """Create an index in the shared scratch directory, with a bucket count sized for `docs`."""
        spark = docs.sparkSession
        return cls(
            spark,
            new_scratch_path(spark, "digests"),
            estimate_num_partitions(docs, _CORPUS_BYTES_PER_BUCKET),
        )

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose ``digest`` is not in the index, partitioned to match its buckets."""
        return self._bucketed(df).join(self.entries().hint("merge"), "digest", "anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Add `docs` to the index and return, for each row, ``doc_id``, ``keep_id`` (the canonical document for its
        text), ``group_size`` (the number of rows in `docs` with that text), ``kept``, ``text_sha256`` and ``row_key``.

        Texts are compared ignoring whitespace, so null, empty and blank texts are all equal. A text that is already
        indexed keeps its canonical document. Otherwise the row with the most code points becomes canonical, with
        ties broken by smallest id, nulls last. Duplicate rows get the same result. The operation is idempotent, so
        it is safe to retry after a failure. Empty input adds nothing and returns an empty DataFrame.
        """
        digest_expr = f"unhex(sha2(regexp_replace(coalesce(text, ''), {WHITESPACE_PATTERN}, ''), 256)) AS digest"
        texts = ensure_parallelism(docs.select("doc_id", "text"))
        digests = settle(
            texts.selectExpr(
                ROW_KEY, "length(coalesce(text, '')) AS n_chars", digest_expr
            )
        )
        canonical_key_expr = "min_by(row_key, struct(-n_chars, row_key)) AS row_key"
        groups = settle(
            summarize(digests, ["digest"], canonical_key_expr, "count(*) AS group_size")
        )

        self.unseen(groups.select("digest", "row_key")).write.insertInto(self.table)

        canonical_keys = (
            self.entries().withColumnRenamed("row_key", "keeper").hint("merge")
        )
        canonical_keys = settle(
            self._bucketed(groups.select("digest", "group_size")).join(
                canonical_keys, "digest"
            )
        )
        return join_lookup(digests, canonical_keys, "digest").selectExpr(
            "row_key.doc_id",
            "keeper.doc_id AS keep_id",
            "group_size",
            "row_key = keeper AS kept",
            "lower(hex(digest)) AS text_sha256",
            "row_key",
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Add `docs` to the index and return the canonical rows unchanged, keeping one copy of duplicate rows."""
        return filter_by_verdicts(docs, self.add(docs))

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.n_buckets, "digest")

    def _attach(self, table: str, definition: str, path: str) -> DataFrame:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} {definition} LOCATION {literal(path)}"
        )
        self.spark.catalog.refreshTable(table)
        return self.spark.table(table)
