import duckdb

from anaquel.llm import jobs
from anaquel.llm.digest_index import DigestIndex
from anaquel.llm.sql import EXACT_COPIES
from tests.support.datasets import assert_same_rows
from tests.support.frames import get_query_plan


def verdicts(result_df):
    return result_df.select("doc_id", "keep_id", "group_size", "kept").collect()


def test_corpus_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(
            jobs.find_exact_copies(spark, corpus_dir).collect(),
            connection.sql(EXACT_COPIES).fetchall(),
        )


def test_groups_duplicates_in_edge_case_rows(odd_docs):
    index = DigestIndex.scratch(odd_docs)
    unique = [
        (doc_id, doc_id, 1, True) for doc_id in (4, 5, 9, 10, 11, 12, 13, 13, None)
    ]
    whitespace_variants = [(doc_id, 3, 5, doc_id == 3) for doc_id in (1, 1, 2, 3, None)]
    blank = [(doc_id, 8, 4, doc_id == 8) for doc_id in (6, 7, 8, None)]
    tied = [(-(2**63), -(2**63), 2, True), (2**63 - 1, -(2**63), 2, False)]
    assert_same_rows(
        verdicts(index.add(odd_docs)), unique + whitespace_variants + blank + tied
    )


def test_deduplicate_keeps_one_row_per_group_with_all_columns(make_docs):
    docs_df = make_docs(
        [(1, "same", "a")] * 500
        + [(n, "same", "a") for n in range(2, 500)]
        + [(None, "other", None)] * 2
    )
    deduplicated_rows = DigestIndex.scratch(docs_df).deduplicate(docs_df).collect()
    assert_same_rows(
        deduplicated_rows,
        docs_df.filter("doc_id = 1 OR doc_id IS NULL").distinct().collect(),
    )


def test_index_persists_after_tables_are_dropped_and_add_is_idempotent(
    large_spark, make_docs, tmp_path
):
    index = DigestIndex(large_spark, str(tmp_path), n_buckets=3)
    index.add(make_docs([(5, "old text", "a")]))
    for table in (index.table, f"{index.table}_layout"):
        large_spark.sql(f"DROP TABLE {table}")

    index = DigestIndex(large_spark, str(tmp_path), n_buckets=7)
    new_docs_df = make_docs(
        [(1, "old    text", "a"), (2, "new", "a"), (3, "n e w", "a")]
    )
    for _ in range(2):
        assert_same_rows(
            verdicts(index.add(new_docs_df)),
            [(1, 5, 1, False), (2, 3, 2, False), (3, 3, 2, True)],
        )
    assert index.n_buckets == 3 and index.entries().count() == 2

    plan = get_query_plan(
        index.unseen(new_docs_df.selectExpr("unhex(sha2(text, 256)) AS digest"))
    )
    assert (
        "SortMergeJoin" in plan and "LeftAnti" in plan and plan.count("Exchange") == 1
    )


def test_empty_table(no_docs):
    assert DigestIndex.scratch(no_docs).deduplicate(no_docs).isEmpty()
