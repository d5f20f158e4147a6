import random
from collections import Counter

import numpy as np
import pytest

from anaquel.llm import shingle_counts
from anaquel.llm.shingle_counts import (
    count_unique_shingles,
    count_shared,
    choose_group_count,
)


@pytest.fixture
def sets(monkeypatch):
    monkeypatch.setattr(shingle_counts, "SHINGLES_PER_GROUP", 40)
    rng = random.Random(1)
    hashes = [rng.randrange(-(2**63), 2**63) for _ in range(2_000)]
    return [
        [],
        [-(2**63)],
        [2**63 - 1],
        *(sorted([0, *rng.sample(hashes, n % 50)]) for n in range(100)),
    ]


def _table(spark, shingle_sets):
    rows = [
        (i + 1, i // 7, np.array(shingles, np.int64).tobytes())
        for i, shingles in enumerate(shingle_sets)
    ]
    return spark.createDataFrame(rows, "owner bigint, block bigint, shingles binary")


def test_unique_shingle_counts_ignore_duplicate_owner_rows(spark, sets):
    frequencies = Counter(shingle for shingles in sets for shingle in shingles)
    df = _table(spark, sets)
    expected = Counter(
        i + 1
        for i, shingles in enumerate(sets)
        for shingle in shingles
        if frequencies[shingle] == 1
    )
    assert sorted(
        count_unique_shingles(df.union(df), 2 * frequencies.total(), 2**64).collect()
    ) == sorted(expected.items())


def test_returns_shared_shingle_frequencies_per_block(spark, sets):
    frequencies = Counter(shingle for shingles in sets for shingle in shingles)
    actual = {
        (row.block, *entry)
        for row in count_shared(_table(spark, sets), frequencies.total()).collect()
        for entry in zip(
            np.frombuffer(row.shingles, np.int64),
            np.frombuffer(row.frequencies, np.int64),
        )
    }
    assert actual == {
        (i // 7, shingle, frequencies[shingle])
        for i, shingles in enumerate(sets)
        for shingle in shingles
        if frequencies[shingle] > 1
    }


def test_group_size_stays_bounded_as_corpus_grows(spark):
    assert all(
        n / choose_group_count(spark, n) <= shingle_counts.SHINGLES_PER_GROUP
        for n in (0, 10**6, 10**9, 10**12)
    )


def test_group_count_stays_bounded_with_many_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    assert all(
        choose_group_count(session, n) ** 2 <= n / 100 for n in (10**4, 10**6, 10**9)
    )
