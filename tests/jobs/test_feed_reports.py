"""Test the raw feed reports against pure-Python reference implementations."""

from collections import Counter
from decimal import Decimal

from anaquel.plans import feed_reports
from tests.support import rules
from tests.support.datasets import assert_same_rows, group_by
from tests.support.frames import arrivals


def _group_by_violation(dataset):
    pairs = [
        (arrival, violation)
        for arrival in dataset.arrivals
        for violation in arrival.violations
    ]
    return group_by(pairs, lambda pair: (pair[0].label, *pair[1].split(":")))


def test_violation_report(run_everywhere):
    for dataset, rows in run_everywhere(feed_reports.violation_report):
        expected = [
            (*key, len(group), group[0][0].id)
            for key, group in _group_by_violation(dataset).items()
        ]
        assert_same_rows([row[:-1] for row in rows], expected, dataset.name)
        assert all(row.message for row in rows)


def test_rule_coverage(run_everywhere):
    for dataset, rows in run_everywhere(feed_reports.rule_coverage):
        assert {row.coleccion for row in rows} == set(rules.SHAPES)
        totals = Counter(arrival.label for arrival in dataset.arrivals)
        assert all(row.n_documents == totals[row.coleccion] for row in rows)
        violated = [(*row[:3], row.n_breaking) for row in rows if row.n_breaking]
        assert_same_rows(
            violated,
            [(*key, len(group)) for key, group in _group_by_violation(dataset).items()],
            dataset.name,
        )


def test_undeclared_fields(check_job):
    def expected(dataset):
        occurrences = [
            (arrival, path)
            for arrival in dataset.sent(*rules.SHAPES)
            for path in set(
                rules.find_undeclared_fields(
                    arrival.document, rules.SHAPES[arrival.label]
                )
            )
        ]
        for key, group in group_by(
            occurrences, lambda pair: (pair[0].label, pair[1])
        ).items():
            yield *key, len(group), sum(not arrival.violations for arrival, _ in group)

    check_job(feed_reports.undeclared_fields, expected)


def test_field_type_census(check_job):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }

    def walk(path, value):
        if isinstance(value, Decimal):
            yield path, "integer" if value == int(value) else "fraction"
            return
        yield path, json_types[type(value)]
        for key, child in value.items() if isinstance(value, dict) else []:
            yield from walk(f"{path}.{key}", child)
        for item in value if isinstance(value, list) else []:
            yield from walk(f"{path}[]", item)

    def expected(dataset):
        value_counts = Counter()
        document_counts = Counter()
        for arrival in dataset.arrivals:
            keys = [
                (arrival.label or "", *node)
                for field in (arrival.document or {}).items()
                for node in walk(*field)
            ]
            value_counts.update(keys)
            document_counts.update(set(keys))
        return [(*key, value_counts[key], document_counts[key]) for key in value_counts]

    check_job(feed_reports.field_type_census, expected)


def test_route_unlabelled_documents(check_job):
    def expected(dataset):
        for arrival in dataset.arrivals:
            if arrival.label not in rules.SHAPES:
                matches = [
                    (
                        len(
                            arrival.document.keys()
                            - {key.rstrip("!") for key in schema}
                        ),
                        name,
                    )
                    for name, schema in sorted(rules.SHAPES.items())
                    if not rules.violations(arrival.document, name)
                ]
                n_undeclared, best_match = min(matches, default=(None, None))
                yield arrival.id, ",".join(
                    name for _, name in matches
                ), best_match, n_undeclared

    check_job(feed_reports.route_unlabelled_documents, expected)


def test_field_type_census_handles_deep_nesting_and_long_keys(spark, tmp_path):
    key = "k" * 50_001
    documents = [
        '{"a": ' + "[" * 1_200 + "1e-400, 2.5e1" + "]" * 1_200 + "}",
        {key: True},
    ]
    arrivals(spark, "test", documents).write.parquet(str(tmp_path / "llegadas.parquet"))
    actual = {
        (row.path, row.kind)
        for row in feed_reports.field_type_census(spark, str(tmp_path)).collect()
    }
    innermost = {
        ("a" + "[]" * 1_200, json_type) for json_type in ("fraction", "integer")
    }
    assert actual == {
        ("a" + "[]" * depth, "array") for depth in range(1_200)
    } | innermost | {(key, "boolean")}
