"""Entity resolution jobs that find and merge duplicate customer registrations."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from anaquel.concurrency import run_concurrently
from anaquel.functions import text
from anaquel.operators.components import connected_components, link_by_shared_values
from anaquel.operators.people import CONTACT_COLUMNS, match_people
from anaquel.operators.reports import union_by_name, summarize
from anaquel.operators.skew import join_lookup
from anaquel.scratch import materialize
from anaquel.sources.database import Database
from anaquel.sources.extracts import Extracts, deduplicate_source_rows

# When matching without names, a contact value shared by more customers than this is treated as a placeholder.
MAX_HOLDERS = 20

# Maps each table that references customers to its count column in the merge report.
_CHILD_COUNT_COLUMNS = {
    "direcciones": "n_addresses",
    "autenticaciones": "n_logins",
    "pedidos": "n_orders",
    "resenas": "n_reviews",
}


def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group customers into connected components linked by shared emails, phones or tax ids.

    Comparisons ignore surrounding whitespace and ASCII case.
    """
    customers = Extracts(spark, source_dir).read("clientes")
    normalized_exprs = ", ".join(
        text.ascii_upper(text.strip_whitespace(column)) for column in CONTACT_COLUMNS
    )
    contact_values = customers.selectExpr(
        "id_cliente AS holder",
        f"posexplode(array({normalized_exprs})) AS (clue, value)",
    )
    groups = connected_components(
        link_by_shared_values(contact_values.filter("value != ''"), MAX_HOLDERS)
    )
    return customers.join(
        groups.withColumnRenamed("node", "id_cliente"), "id_cliente", "left"
    ).selectExpr(
        "id_cliente",
        "coalesce(group_id, id_cliente) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def match_similar_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find likely duplicate customers by fuzzy matching on names and contact data.

    Returns one row per matched customer: ``person_id`` (the lowest id among the person's registrations),
    ``n_registrations``, ``name`` (with accents), and ``matched_on`` (the attributes that linked this record).
    """
    source = Extracts(spark, source_dir)
    return match_people(source.read("clientes"), source.read("direcciones"))


def match_sign_ups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each sign-up as an existing customer, a repeat of an earlier sign-up, or a new person.

    People are matched as in `match_similar_customers`. Columns: ``id_alta``, ``outcome`` (customer, repeat or new),
    the person's lowest ``id_cliente``, if any, their ``first_alta``, and ``matched_on`` (the matching attributes).
    """
    source = Extracts(spark, source_dir)
    # The two tables use the same ids for different people, so assign a surrogate key.
    registrations = union_by_name([source.read("clientes"), source.read("altas")])
    registrations = materialize(
        registrations.selectExpr("*", "monotonically_increasing_id() AS record")
    )
    customer_keys = registrations.filter("id_cliente IS NOT NULL").select(
        "id_cliente", "record"
    )
    addresses = union_by_name(
        [
            registrations,
            join_lookup(
                source.read("direcciones"), customer_keys, "id_cliente", "inner"
            ),
        ]
    )
    match_inputs = (
        df.drop("id_cliente").withColumnRenamed("record", "id_cliente")
        for df in (registrations, addresses)
    )
    matches = match_people(*match_inputs).selectExpr(
        "id_cliente AS record", "person_id", "matched_on"
    )

    records = registrations.join(matches, "record", "left")
    records = records.selectExpr(
        "id_cliente",
        "id_alta",
        "matched_on",
        "coalesce(person_id, record) AS person_id",
    )
    records = materialize(records)
    first_ids = summarize(
        records,
        ["person_id"],
        "min(id_cliente) AS id_cliente",
        "min(id_alta) AS first_alta",
    )
    sign_ups = join_lookup(
        records.filter("id_alta IS NOT NULL").drop("id_cliente"), first_ids, "person_id"
    )
    outcome_expr = "CASE WHEN id_cliente IS NOT NULL THEN 'customer' WHEN first_alta < id_alta THEN 'repeat' ELSE 'new' END"
    return sign_ups.selectExpr(
        "id_alta",
        f"{outcome_expr} AS outcome",
        "id_cliente",
        "first_alta",
        "matched_on",
    )


def merge_duplicate_customers(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Merge each identity group into one customer, remap child foreign keys, and count child rows per customer.

    Each column takes the first non-blank value in customer id order. The id mapping is saved as ``clientes_merged_ids``,
    and each table as ``<table>_merged``; the source tables are not modified.
    """
    source = Extracts(spark, source_dir)
    database = target or Database.scratch(spark)
    groups = customer_identity_groups(spark, source_dir).selectExpr(
        "id_cliente", "group_id AS merged_id"
    )
    remapped_ids = materialize(
        database.save("clientes_merged_ids", groups).filter("id_cliente != merged_id")
    )

    def remap_customer_ids(table: str) -> DataFrame:
        df = source.read(table)
        new_id_expr = "coalesce(merged_id, id_cliente) AS id_cliente"
        columns = (
            new_id_expr if column == "id_cliente" else column for column in df.columns
        )
        return join_lookup(df, remapped_ids, "id_cliente").selectExpr(*columns)

    def merge_customers() -> DataFrame:
        df = source.read("clientes")
        first_value_exprs = (
            f"min_by({column}, if({text.strip_whitespace(column)} != '', member, NULL)) AS {column}"
            for column in df.columns[1:]
        )
        members = join_lookup(df, remapped_ids, "id_cliente").withColumnRenamed(
            "id_cliente", "member"
        )
        merged = summarize(
            members,
            ["coalesce(merged_id, member) AS id_cliente"],
            *first_value_exprs,
            "count(*) AS n_merged",
        )
        return database.save("clientes_merged", merged)

    def save_remapped_children(table: str) -> DataFrame:
        deduplicated = deduplicate_source_rows(
            database.save(f"{table}_merged", remap_customer_ids(table)), table
        )
        return deduplicated.selectExpr(
            "id_cliente", f"1 AS {_CHILD_COUNT_COLUMNS[table]}"
        )

    child_tasks = (
        partial(save_remapped_children, table) for table in _CHILD_COUNT_COLUMNS
    )
    customers, *children = run_concurrently(spark, merge_customers, *child_tasks)
    count_columns = list(_CHILD_COUNT_COLUMNS.values())
    counts = summarize(
        union_by_name(children),
        ["id_cliente"],
        *(f"count({column}) AS {column}" for column in count_columns),
    )
    return customers.join(counts, "id_cliente", "left").fillna(0, count_columns)
