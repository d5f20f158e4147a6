"""Tests that ordered inserts with a unique key match sequential inserts regardless of slice size."""

import random

import pytest

from anaquel.model.shapes import CATEGORIES
from anaquel.operators.ordered_inserts import validate_ordered_inserts
from anaquel.sources.inbox import Inbox
from tests.support.frames import arrivals, column


def _simulate_sequential_inserts(inserts):
    existing_keys = set()
    aborted_batches = set()
    statuses = []
    for batch, key in inserts:
        if batch is not None and batch in aborted_batches:
            statuses.append("skipped")
        elif key is None or key in existing_keys:
            aborted_batches.add(batch)
            statuses.append("invalid" if key is None else "duplicate")
        else:
            existing_keys.add(key)
            statuses.append("accepted")
    return statuses


def _create_input_df(spark, inserts):
    documents = [
        {} if key is None else {"nombre_categoria": str(key)} for _, key in inserts
    ]
    return arrivals(
        spark, CATEGORIES.name, documents, batches=[batch for batch, _ in inserts]
    )


def _generate_conflict_chain(num_batches):
    """Generate batches that start with the previous batch's last key, so each outcome depends on the one before."""
    return [
        (batch, batch + offset) for batch in range(num_batches) for offset in (0, 1)
    ]


def _generate_random_conflicts(count):
    rng = random.Random(3)
    return [
        (
            rng.choice([None, *range(i // 6, i // 6 + 8)]),
            rng.choice([None, 0, *range(i // 3, i // 3 + 25)]),
        )
        for i in range(count)
    ]


@pytest.mark.parametrize(
    "claims",
    [_generate_conflict_chain(303), _generate_random_conflicts(600)],
    ids=["chain", "tangle"],
)
@pytest.mark.parametrize("claims_per_slice", [130, 10_000], ids=["sliced", "whole"])
def test_matches_sequential_inserts(spark, claims, claims_per_slice):
    result_df = validate_ordered_inserts(
        _create_input_df(spark, claims), CATEGORIES, claims_per_slice=claims_per_slice
    )
    assert column(result_df, "status", "id_llegada") == _simulate_sequential_inserts(
        claims
    )


def test_batch_and_key_state_persists_across_loads(spark, database):
    inserts = _generate_random_conflicts(300)
    inbox = Inbox(database, [CATEGORIES])
    input_df = _create_input_df(spark, inserts)
    inbox.insert_ordered(input_df.filter("id_llegada <= 140"))
    inbox.insert_ordered(input_df)
    assert column(
        inbox.verdicts(), "status", "id_llegada"
    ) == _simulate_sequential_inserts(inserts)
