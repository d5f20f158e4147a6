"""Infer JSON Schema validators from raw documents."""

import json

from pyspark.sql import DataFrame, SparkSession

from anaquel.model.rules import Shape
from anaquel.model.shapes import ALL_SCHEMAS
from anaquel.operators.reports import create_literal_table
from anaquel.operators.rule_mining import profile_paths, propose_validators
from anaquel.operators.skew import ensure_parallelism
from anaquel.operators.validation import (
    label_predicate,
    deduplicate_arrivals,
    summarize_rule_outcomes,
)
from anaquel.sources.database import Database
from anaquel.sources.extracts import BRANCH_FEED, Extracts


def infer_shapes(arrivals_df: DataFrame) -> list[Shape]:
    """Infer a schema for each collection label that has enough documents, using only that label's documents."""
    validators_df = propose_validators(
        profile_paths(
            ensure_parallelism(
                deduplicate_arrivals(arrivals_df.filter("coleccion IS NOT NULL"))
            )
        )
    )
    return [
        Shape.from_validator(name, json.loads(validator))
        for name, validator in sorted(validators_df.collect())
    ]


def learn_collection_rules(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Infer validation rules from the uncleaned documents of each collection label, declared or not.

    Returns one row per proposed rule, with its description and the number of the collection's documents that
    violate it. The proposals are also saved as JSON Schema validators, which `Shape.from_validator` reads.
    """
    return _propose_and_evaluate_rules(
        Extracts(spark, source_dir).read("llegadas"), "proposed_validators", target
    )


def learn_branch_rules(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Propose initial validation rules for the undeclared collections in the branch feed."""
    undeclared_df = (
        Extracts(spark, source_dir)
        .read(BRANCH_FEED)
        .filter(f"NOT {label_predicate(ALL_SCHEMAS)}")
    )
    return _propose_and_evaluate_rules(
        undeclared_df, "proposed_branch_validators", target
    )


def _propose_and_evaluate_rules(
    arrivals_df: DataFrame, table: str, target: Database | None
) -> DataFrame:
    spark = arrivals_df.sparkSession
    inferred_schemas = infer_shapes(arrivals_df)
    validators = [
        (schema.name, json.dumps(schema.to_validator(), ensure_ascii=False))
        for schema in inferred_schemas
    ]
    validators_df = create_literal_table(spark, ["coleccion", "validator"], validators)
    (target or Database.scratch(spark)).save(table, validators_df)
    return summarize_rule_outcomes(
        ensure_parallelism(arrivals_df), inferred_schemas
    ).filter("rule != 'parse'")
