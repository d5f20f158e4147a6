"""Heuristic quality rules as a short-circuit cascade.

A rule is a predicate on text metrics, called *measures*. The cascade is a single SQL expression that computes each
measure lazily, at the first rule that needs it, and stops at the first rule that rejects. Profiling a sample gives
each measure's cost and each rule's selectivity, which set the evaluation order. The order never changes which
documents are kept.
"""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from anaquel.functions.sql import let, literal
from anaquel.llm.corpus import WORD_PATTERN
from anaquel.operators.reports import summarize
from anaquel.operators.skew import ensure_parallelism

Rules = Mapping[str, str]

SAMPLE_SIZE = 2_000
REPEAT_WINDOW_WORDS = 5

_NANO_TIME_EXPR = "bigint(java_method('java.lang.System', 'nanoTime'))"


def _repeated_words_expr() -> str:
    """Build SQL that counts the words covered by repeated n-grams. Texts without any repeats skip the sort."""
    ngram = f"concat_ws(' ', {', '.join(f'words[i + {n}]' for n in range(REPEAT_WINDOW_WORDS))})"
    ngrams = f"transform(slice(words, 1, greatest(size(words) - {REPEAT_WINDOW_WORDS - 1}, 0)), (word, i) -> {ngram})"
    sorted_ngrams = "sort_array(transform(windows, (content, place) -> named_struct('content', content, 'place', place)))"
    repeated = "filter(ordered, (one, i) -> one.content IN (get(ordered, i - 1).content, get(ordered, i + 1).content))"
    starts = f"sort_array(transform({repeated}, one -> one.place))"
    new_word_counts = f"transform(starts, (start, i) -> least({REPEAT_WINDOW_WORDS}, get(starts, i + 1) - start))"
    n_covered = let(
        "ordered",
        sorted_ngrams,
        let(
            "starts",
            starts,
            f"aggregate({new_word_counts}, 0, (total, n) -> total + n)",
        ),
    )
    return let(
        "windows",
        ngrams,
        f"if(size(array_distinct(windows)) = size(windows), 0, {n_covered})",
    )


# In dependency order: a measure may only reference those defined above it.
MEASURES = {
    "body": "coalesce(text, '')",
    "words": f"regexp_extract_all(body, {WORD_PATTERN}, 0)",
    "text_lines": f"filter(split(body, '\\n'), line -> line RLIKE {WORD_PATTERN})",
    "n_words": "bigint(size(words))",
    "word_chars": "bigint(length(concat_ws('', words)))",
    "n_symbols": "bigint(regexp_count(body, '[#*$%&|<>]'))",
    "n_capitals": "bigint(regexp_count(body, " + literal(r"\p{Lu}") + "))",
    "n_dup_lines": "bigint(size(text_lines) - size(array_distinct(text_lines)))",
    "n_echoes": "bigint(size(filter(words, (word, i) -> word = get(words, i - 1))))",
    "n_repeat_words": f"bigint({_repeated_words_expr()})",
}

# The condition under which each rule rejects a text.
RULES = {
    "too_short": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "repeated_lines": "2 * n_dup_lines > size(text_lines)",
    "stuttering": "2 * n_echoes > n_words",
    "symbols": "4 * n_symbols > n_words",
    "shouting": "5 * n_capitals > 2 * length(body)",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words",
}


@dataclass(frozen=True)
class RuleProfile:
    """Profiling results for a sample: nanoseconds spent on each measure and each rule condition, and for each set
    of rules the number of documents rejected by exactly that set."""

    rules: Rules
    measure_costs: Mapping[str, int]
    rule_costs: Mapping[str, int]
    rejections: Mapping[frozenset[str], int]

    def best_order(self, precomputed: Iterable[str] = ()) -> Rules:
        """Order the rules greedily by rejections per unit cost, treating the `precomputed` measures as free.

        Each rule is scored on the documents that pass the earlier rules, and its cost includes only measures that
        have not been computed yet. Rules that reject no additional documents are ordered cheapest first.
        """
        computed = set(_resolve_required_measures(*precomputed))
        ordered = {}

        def score_rule(name: str) -> tuple[float, int]:
            missing = set(_resolve_required_measures(self.rules[name])) - computed
            cost = (
                1
                + self.rule_costs[name]
                + sum(self.measure_costs[measure] for measure in missing)
            )
            n_rejected = sum(
                n
                for names, n in self.rejections.items()
                if name in names and names.isdisjoint(ordered)
            )
            return n_rejected / cost, -cost

        while remaining := [name for name in self.rules if name not in ordered]:
            best = max(remaining, key=score_rule)
            ordered[best] = self.rules[best]
            computed.update(_resolve_required_measures(self.rules[best]))
        return ordered


def profile_rules(
    docs: DataFrame, rules: Rules = RULES, sample_size: int = SAMPLE_SIZE, seed: int = 0
) -> RuleProfile:
    """Evaluate all `rules` on about `sample_size` documents, timing each measure and rule on the executors."""
    sample = docs.select("text").sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed
    )
    measures = _resolve_required_measures(*rules.values())
    steps = {name: MEASURES[name] for name in measures} | {
        f"rule{n}": expr for n, expr in enumerate(rules.values())
    }

    rejection_exprs = ", ".join(
        f"if(rule{n}, {literal(name)}, NULL)" for n, name in enumerate(rules)
    )
    duration_exprs = ", ".join(f"clock{n + 1} - clock{n}" for n in range(len(steps)))
    profile_expr = f"named_struct('rejecting', array_compact(array({rejection_exprs})), 'times', array({duration_exprs}))"
    bindings = {"clock0": _NANO_TIME_EXPR}
    for n, (name, expr) in enumerate(steps.items(), 1):
        bindings |= {name: expr, f"clock{n}": _NANO_TIME_EXPR}
    profile_expr = _nested_let(
        bindings, profile_expr, "struct<rejecting: array<string>, times: array<bigint>>"
    )
    profiled = sample.selectExpr(f"{profile_expr} AS trial").select("trial.*")

    sum_exprs = ", ".join(f"sum(times[{n}])" for n in range(len(steps)))
    stats = summarize(
        profiled, ["rejecting"], "count(*) AS n_docs", f"array({sum_exprs}) AS times"
    ).collect()
    costs = [sum(row.times[n] for row in stats) for n in range(len(steps))]
    rejections = {frozenset(row.rejecting): row.n_docs for row in stats}
    return RuleProfile(
        rules,
        dict(zip(measures, costs)),
        dict(zip(rules, costs[len(measures) :])),
        rejections,
    )


def filter_by_rules(docs: DataFrame, profile: RuleProfile | None = None) -> DataFrame:
    """Return the rows of `docs` that pass every rule, unchanged and without a shuffle.

    `profile` supplies the rules; by default `RULES` are profiled on `docs`. Each row is evaluated only on its full
    text, so null ids and duplicate rows get no special handling. Null and empty texts are rejected as too short.
    Empty input produces empty output.
    """
    rules = (profile or profile_rules(docs)).best_order()
    return docs.filter(f"{_build_rule_cascade(list(rules.items()), set())} IS NULL")


def evaluate_quality(
    docs: DataFrame, measures: Sequence[str] = (), profile: RuleProfile | None = None
) -> DataFrame:
    """Return, per row, ``doc_id``, the requested `measures`, ``kept`` (consistent with `filter_by_rules`) and
    ``rejected_by``, the first rule that rejected it. Only ``rejected_by`` depends on the rule order.
    """
    rules = list((profile or profile_rules(docs)).best_order(measures).items())

    def build_result_expr(bound: set[str]) -> str:
        fields = [f"'{name}', {name}" for name in measures] + [
            f"'rejected_by', {_build_rule_cascade(rules, bound)}"
        ]
        return f"named_struct({', '.join(fields)})"

    texts = ensure_parallelism(docs.select("doc_id", "text"))
    result_type = f"struct<{''.join(f'{name}: bigint, ' for name in measures)}rejected_by: string>"
    evaluated = texts.selectExpr(
        "doc_id",
        f"inline(array({_bind_measures(measures, set(), build_result_expr, result_type)}))",
    )
    return evaluated.selectExpr("*", "rejected_by IS NULL AS kept")


def _build_rule_cascade(rules: list[tuple[str, str]], bound: set[str]) -> str:
    """Build SQL that returns the name of the first of `rules` to reject the text, or null if none does."""
    if not rules:
        return "string(NULL)"
    (name, condition), *remaining = rules
    return _bind_measures(
        [condition],
        bound,
        lambda bound: f"if({condition}, {literal(name)}, {_build_rule_cascade(remaining, bound)})",
    )


def _bind_measures(
    expressions: Iterable[str],
    bound: set[str],
    build_body: Callable[[set[str]], str],
    sql_type: str = "string",
) -> str:
    """Wrap the SQL from `build_body` in bindings for the measures that `expressions` need and are not yet `bound`."""
    missing = {
        name: MEASURES[name]
        for name in _resolve_required_measures(*expressions)
        if name not in bound
    }
    return _nested_let(missing, build_body(bound.union(missing)), sql_type)


def _nested_let(bindings: Mapping[str, str], body: str, sql_type: str) -> str:
    """Build nested `let` bindings with an explicit result type, as Spark's type inference time doubles per level."""
    for name, value in reversed(bindings.items()):
        body = f"aggregate(array({value}), CAST(NULL AS {sql_type}), (unused, {name}) -> {body})"
    return body


def _resolve_required_measures(*expressions: str) -> list[str]:
    """Return the measures that `expressions` reference and their transitive dependencies, in `MEASURES` order."""
    names = set(re.findall(r"\w+", " ".join(expressions)))
    for name in reversed(MEASURES):
        if name in names:
            names.update(re.findall(r"\w+", MEASURES[name]))
    return [name for name in MEASURES if name in names]
