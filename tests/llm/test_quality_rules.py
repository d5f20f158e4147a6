import re
from collections import Counter

from anaquel.llm import jobs
from anaquel.llm.quality_rules import (
    MEASURES,
    RULES,
    RuleProfile,
    filter_by_rules,
    evaluate_quality,
    profile_rules,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    to_document_rows,
    generate_text,
    split_words,
)
from tests.support.datasets import assert_same_rows
from tests.support.frames import get_query_plan

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_are_exact_and_extra_rules_reject_only_low_quality_documents(
    spark, corpus_dir, corpus, quality
):
    rows = jobs.apply_quality_rules(spark, corpus_dir).collect()
    assert_same_rows(
        (row[:6] for row in rows),
        ((doc_id, *compute_expected_counts(text)) for doc_id, text, _ in corpus),
    )
    for row in rows:
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert row.kept == (
            not row.base_failed and bool(quality.get(row.doc_id, row.kept))
        )


def test_edge_case_rows(make_docs):
    rows = EDGE_CASE_ROWS + to_document_rows(
        [
            "a " * 6,
            "a b c d e x a b c d e",
            "l\n\n \nl\nl\r\n \n",
            "<#é>|",
            "a b " * 20_000,
        ]
    )
    docs = make_docs(rows)
    profile = profile_rules(docs)
    results = evaluate_quality(docs, COUNT_COLUMNS, profile).collect()
    assert_same_rows(
        (row[:6] for row in results),
        ((doc_id, *compute_expected_counts(text)) for doc_id, text, _ in rows),
    )
    filtered_df = filter_by_rules(docs, profile)
    assert filtered_df.columns == docs.columns and not re.search(
        "Exchange|Python", get_query_plan(filtered_df)
    )
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        row.doc_id for row in results if row.kept
    )
    assert profile.measure_costs["n_repeat_words"] > profile.measure_costs["n_words"]


def test_each_rule_rejects_a_violating_document(make_docs):
    texts_by_rule = {
        None: generate_text(1, 50),
        "too_short": generate_text(1, 9),
        "repeated_passages": f"{generate_text(1, 30)} {generate_text(1, 30)}",
        "repeated_lines": "\n".join(
            ["menu", "home"] * 2 + [generate_text(1, 50)] + ["home", "home", "menu"]
        ),
        "stuttering": " ".join(f"word{n} word{n} word{n}" for n in range(9)),
        "symbols": generate_text(1, 50).replace(" ", "## "),
        "shouting": generate_text(1, 50).upper(),
        "odd_word_length": " ".join(word * 20 for word in generate_text(1, 50).split()),
    }
    results = (
        evaluate_quality(make_docs(to_document_rows(texts_by_rule.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.rejected_by for row in results] == list(texts_by_rule)


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = {
        name: RULES[name]
        for name in ("repeated_passages", "stuttering", "too_short", "symbols")
    }
    costs = dict.fromkeys(MEASURES, 0) | {
        "words": 100,
        "n_repeat_words": 900,
        "n_echoes": 50,
        "n_symbols": 10,
    }
    rejections = {
        "symbols": 5,
        "stuttering repeated_passages": 30,
        "repeated_passages": 4,
        "too_short": 1,
    }
    rejections = {
        frozenset(names.split()): count for names, count in rejections.items()
    }
    profile = RuleProfile(rules, costs, dict.fromkeys(rules, 0), rejections)
    assert list(profile.best_order()) == [
        "stuttering",
        "too_short",
        "symbols",
        "repeated_passages",
    ]
    assert next(iter(profile.best_order(["n_repeat_words"]))) == "repeated_passages"


def test_rule_evaluation_short_circuits(make_docs):
    rules = {
        "too_short": RULES["too_short"],
        "never": "raise_error('evaluated') IS NULL",
    }
    profile = RuleProfile(
        rules,
        dict.fromkeys(MEASURES, 0),
        dict.fromkeys(rules, 0),
        {frozenset(["too_short"]): 1},
    )
    assert filter_by_rules(
        make_docs(to_document_rows(["too short"])), profile
    ).isEmpty()


def test_empty_table(no_docs):
    assert evaluate_quality(no_docs).isEmpty() and filter_by_rules(no_docs).isEmpty()
