"""Test entity resolution of duplicate registrations. All people are fictional, and the data errors are deliberate."""

import random
from collections import Counter

from anaquel.operators import people
from anaquel.operators.people import match_people
from anaquel.plans import identity
from anaquel.sources.extracts import SCHEMAS
from tests.support.datasets import group_by
from tests.support.graphs import find_connected_components


def _get_exact_match_groups(dataset):
    match_keys = [
        ((column, row[column].strip(" \t\r\n").encode().lower()), row["id_cliente"])
        for row in dataset.rows("clientes")
        for column in ("correo", "telefono", "rfc")
        if (row[column] or "").strip(" \t\r\n")
    ]
    blocks = [
        block
        for block in group_by(match_keys, lambda pair: pair[0]).values()
        if 1 < len(block) <= 20
    ]
    return find_connected_components(
        (block[0][1], customer_id) for block in blocks for _, customer_id in block
    )


def test_customer_identity_groups(check_job):
    def expected(dataset):
        groups = _get_exact_match_groups(dataset)
        for customer_id in (row["id_cliente"] for row in dataset.rows("clientes")):
            group = groups.get(customer_id, {customer_id})
            yield customer_id, min(group), len(group)

    check_job(identity.customer_identity_groups, expected)


def test_merge_duplicate_customers(check_job):
    def expected(dataset):
        groups = _get_exact_match_groups(dataset)

        def get_merged_id(row):
            return min(groups.get(row["id_cliente"], [row["id_cliente"]]))

        deduped = (
            {tuple(row.values()): row for row in dataset.rows(table)}
            for table in identity._CHILD_COUNT_COLUMNS
        )
        child_counts = [Counter(map(get_merged_id, rows.values())) for rows in deduped]
        customers = sorted(dataset.rows("clientes"), key=lambda row: row["id_cliente"])
        for merged_id, members in group_by(customers, get_merged_id).items():
            _, *columns = zip(*(row.values() for row in members))
            values = (
                next(
                    (value for value in column if (value or "").strip(" \t\r\n")), None
                )
                for column in columns
            )
            yield merged_id, *values, len(members), *(
                counts[merged_id] for counts in child_counts
            )

    check_job(identity.merge_duplicate_customers, expected)


def test_fuzzy_matches_agree_with_exact_match_groups_on_samples(run_everywhere):
    for dataset, rows in run_everywhere(identity.match_similar_customers):
        assert len({row.id_cliente for row in rows}) == len(rows)
        for person_id, group in group_by(rows, lambda row: row.person_id).items():
            assert person_id == min(row.id_cliente for row in group)
            assert {row.n_registrations for row in group} == {len(group)} != {1}
        if dataset.name.startswith("sf"):
            exact_groups = _get_exact_match_groups(dataset)
            n_agreeing = sum(
                row.person_id in exact_groups.get(row.id_cliente, ()) for row in rows
            )
            assert n_agreeing >= 0.95 * max(len(rows), len(exact_groups))


def test_sign_ups_match_existing_customers_despite_spaces_in_tax_id(run_everywhere):
    for dataset, rows in run_everywhere(identity.match_sign_ups):
        by_id = {row.id_alta: row for row in rows}
        assert sorted(row.id_alta for row in rows) == sorted(
            row["id_alta"] for row in dataset.rows("altas")
        )
        for row in rows:
            assert (
                by_id[row.first_alta][2:4] == row[2:4] and row.first_alta <= row.id_alta
            )
            assert (row.outcome == "new") == (
                row.id_cliente is None and row.first_alta == row.id_alta
            )
        if dataset.name.startswith("sf"):
            rfc_counts = Counter(row["rfc"] for row in dataset.rows("clientes"))
            with_spaces = [
                row
                for row in dataset.rows("altas")
                if " " in (row["rfc"] or "").strip()
            ]
            outcomes = [
                by_id[row["id_alta"]].outcome
                for row in with_spaces
                if rfc_counts[row["rfc"].replace(" ", "")] == 1
            ]
            assert outcomes.count("customer") >= 0.9 * len(outcomes) > 0


def test_matches_variants_of_same_person_but_not_similar_people(spark):
    name = ("Inés", "Olmiño", "Tarvélez")
    variants = [
        (*name, "5510000001", "ines.o77@example.test", "OLTI900101AAA"),
        ("In?s", "Olmi?o", None, "+52 (55) 1000-0001 ext 4", None, None),
        (
            "INES ",
            "Olmin\u0303o",
            "TARVELEZ",
            None,
            " Ines_O77+shop@Example.Test\r",
            None,
        ),
        (*name, None, None, "olti-900101-aaa"),
        (*name, "５５10000091", None, None),
        (*name, None, "ines.o77@other.test", None),
        ("Ynez", "Olmeño", None, "5510000001", "ines.o77@example.test", None),
        (*name, None, None, None),
        ("Ynez", "Holmiño", "Tarbeles", None, None, "OLTI900101AAA"),
    ]
    non_matches = [
        (*name, "3329876543", "ines@example.test", "OLTI550505BBB"),
        (*name, "8147654321", "ines@other.test", None),
        ("Tomás", "Olmiño", "Tarvélez", "5510000001", None, None),
        *[(*name, "0000000000", "none@example.test", None)] * 2,
        *[
            (f"Filler {n}", "Other", None, "0000000000", "none@example.test", None)
            for n in range(25)
        ],
    ]
    rows = [
        (customer_id, *person, None)
        for customer_id, person in enumerate(variants + non_matches)
    ]
    addresses = [
        (1, 0, *[None] * 3, "Calle Ñandú 5", "01234", None),
        (2, 7, *[None] * 3, "CALLE NANDU  5", "1234", None),
    ]
    matched_df = match_people(
        spark.createDataFrame(rows, SCHEMAS["clientes"]),
        spark.createDataFrame(addresses, SCHEMAS["direcciones"]),
    )
    assert sorted(matched_df.select("id_cliente", "person_id").collect()) == [
        (n, 0) for n in range(len(variants))
    ]


def test_matches_typos_and_repeat_registrations_but_not_household_members(spark):
    contact = "5520000002", "casa@example.test"
    persons = [
        [
            ("Roberto", "Olmiño", "Tarvélez", *contact),
            ("Robetro", "Olmiño", "Tarvélez", contact[0], None),
        ],
        [
            ("Ana", surname, "Ruiz", None, "ana@example.test")
            for surname in ("Fernandez", "Fernadez")
        ],
        [("Luis", "Prado", "Vega", "5530000003", None)] * 500,
        *(
            [(name, "Olmiño", "Tarvélez", *contact)]
            for name in ("Roberta", "Mario", "María", "Ana", "Ada")
        ),
        [("Roberto", "Olmiño", "Cuevas", *contact)],
    ]
    labelled = [(person, row) for person, rows in enumerate(persons) for row in rows]
    rows = [
        (customer_id, *row, None, None) for customer_id, (_, row) in enumerate(labelled)
    ]
    customers_df = spark.createDataFrame(rows, SCHEMAS["clientes"])
    matched_rows = match_people(
        customers_df, spark.createDataFrame([], SCHEMAS["direcciones"])
    ).collect()
    match_counts = Counter(
        (labelled[row.id_cliente][0], row.person_id) for row in matched_rows
    )
    assert match_counts == {(0, 0): 2, (1, 2): 2, (2, 4): 500}


def test_customers_without_shared_blocking_key_are_pruned_before_name_grouping(
    large_spark, monkeypatch
):
    original_link_alike = people._link_alike
    compared_ids = set()
    rng = random.Random(5)

    def spy_link_alike(candidates_df):
        compared_ids.update(row.holder for row in candidates_df.collect())
        return original_link_alike(candidates_df)

    monkeypatch.setattr(people, "_link_alike", spy_link_alike)
    phones = [
        5510000001,
        5510000091,
        *(rng.randrange(10**9, 10**10) for _ in range(300)),
    ]
    rows = [
        (n, "Ana", "Prado", "Vega", str(phone), f"ana{n}@example.test", None, None)
        for n, phone in enumerate(phones)
    ]
    customers_df = large_spark.createDataFrame(rows, SCHEMAS["clientes"])
    matched_df = match_people(
        customers_df, large_spark.createDataFrame([], SCHEMAS["direcciones"])
    )
    assert sorted(matched_df.select("id_cliente", "matched_on").collect()) == [
        (0, "near_telefono"),
        (1, "near_telefono"),
    ]
    assert compared_ids == {0, 1}


def test_rare_spellings_match_regardless_of_block_size(large_spark):
    # The names are fictional, mostly generated from random letters, and the typos are deliberate.
    rng = random.Random(3)
    surnames = ("Lemivino", "Coromeno")

    def random_word():
        return "".join(rng.choices("bdfmnprtaeiou", k=12))

    def make_block(n_others, rare_names, phone=None, tax_id=None):
        others = [
            [(random_word(), *((random_word(), random_word()) if tax_id else surnames))]
            for _ in range(n_others)
        ]
        names_by_person = [
            [(random_word(), random_word(), random_word())] * 200,
            *others,
            *rare_names,
        ]
        return [
            [(*name, phone, None, tax_id) for name in names]
            for names in names_by_person
        ]

    typo_pair = [("Octavio", *surnames), ("Octavio", "Lemivno", "Coromeno")]
    one_part_in_common = [
        [("Fermina", "Tarvelo", None), ("Fermina", "Tarvlo", "Coromeno")],
        [("Roberto", "Lemivino", None), ("Robetro", *surnames)],
        [("Natalia", None, "Coromeno"), ("Natlia", *surnames)],
    ]
    siblings = [[("Mario", *surnames)], [("Maria", *surnames)]]
    no_part_in_common = [("Octavio", *surnames), ("Octabo", "Lemivno", "Cormeno")]
    same_surnames = [*([(random_word(), *surnames)] for _ in range(150)), typo_pair]
    persons = [
        *make_block(19, [typo_pair], phone="5540000004"),
        *make_block(
            150, [typo_pair, *one_part_in_common, *siblings], phone="3351112225"
        ),
        *make_block(150, [no_part_in_common], tax_id="LECO900101AAA"),
        *(
            [(*name, None, f"casa77@{random_word()}.test", None) for name in names]
            for names in same_surnames
        ),
    ]
    labelled = list(
        enumerate((person, row) for person, rows in enumerate(persons) for row in rows)
    )
    customers_df = large_spark.createDataFrame(
        [(n, *row, None) for n, (_, row) in labelled], SCHEMAS["clientes"]
    )
    matched_df = match_people(
        customers_df, large_spark.createDataFrame([], SCHEMAS["direcciones"])
    )
    duplicate_groups = (
        group
        for group in group_by(labelled, lambda item: item[1][0]).values()
        if len(group) > 1
    )
    expected = [
        (customer_id, group[0][0])
        for group in duplicate_groups
        for customer_id, _ in group
    ]
    assert sorted(matched_df.select("id_cliente", "person_id").collect()) == expected
