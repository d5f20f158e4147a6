"""Source mixing: resample sources to target weights by thresholding a hash of the document id.

If a source's target is 2.4 times its size, every document is emitted twice, and a third time if its hash is below the
source's threshold. Thresholds are computed from histograms, so documents are never sorted. All budgets use the same
hash, so the mix for a smaller budget is a subset of the mix for any larger one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, shiftright

from anaquel.functions.sql import case_when
from anaquel.llm.corpus import WORD_PATTERN, settle
from anaquel.operators.reports import union_by_name, summarize
from anaquel.operators.skew import join_lookup, add_row_number, ensure_parallelism

Weights = Mapping[str | None, float] | Sequence[float]

_HASH_BITS = 60
_BUCKET_BITS = 12

# Null is a valid source, so use a join key that is never null.
_SOURCE_KEY = "coalesce(concat('=', source), '') AS source_key"
_NUM_COPIES_EXPR = "epochs + int(hash < threshold)"


@dataclass(frozen=True)
class MixPlan:
    """The result of `plan_mix`. `quotas` has one row per source and budget; `sizes` has one row per document."""

    sizes: DataFrame
    quotas: DataFrame
    budgets: Sequence[float]
    seed: int

    def report(self) -> DataFrame:
        """Return one row per document and ``budget`` with the document's ``size``, its source's size and ``target``,
        its number of ``copies``, and the total words ``taken`` across those copies."""
        return join_lookup(self.sizes, self.quotas, "source_key").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            f"size * ({_NUM_COPIES_EXPR}) AS taken",
            f"{_NUM_COPIES_EXPR} AS copies",
            "budget",
        )

    def apply(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """Resample `docs`, emitting each row unchanged as many times as the mix for `budget` requires."""
        if budget not in self.budgets:
            raise ValueError(f"the mix was planned for the budgets {self.budgets}")
        quotas = self.quotas.filter(col("budget") == budget).select(
            "source_key", "epochs", "threshold"
        )
        joined = join_lookup(
            docs.selectExpr("struct(*) AS row", _SOURCE_KEY, _doc_hash_expr(self.seed)),
            quotas,
            "source_key",
        )
        return joined.selectExpr(
            "row", f"explode(array_repeat(true, int({_NUM_COPIES_EXPR})))"
        ).select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Allocate each of `budgets`, a multiple of the total word count of `docs`, across ``source`` values by weight.

    `weights` is either a mapping by source name, where unlisted sources get weight 0, or a sequence cycled over the
    sources in code point order, nulls last. Each target is capped at `max_epochs` times its source's size, and the
    excess is redistributed by weight. Documents are never split, so a source is within half a document of its target.

    Null and empty texts have size 0. Rows in a source that share an id, including a null id, get the same number of
    copies and count as one document for that bound. Empty input gives an empty mix.
    """
    size_expr = f"bigint(regexp_count(coalesce(text, ''), {WORD_PATTERN})) AS size"
    texts = ensure_parallelism(docs.select("doc_id", "source", "text"))
    sizes = settle(
        texts.selectExpr(
            "doc_id", "source", _SOURCE_KEY, size_expr, _doc_hash_expr(seed)
        )
    )
    sources = settle(
        summarize(sizes, ["source_key", "source"], "sum(size) AS source_size")
    )
    sources = settle(_assign_weights(sources, weights))

    targets = union_by_name(
        _compute_word_targets(sources, budget, max_epochs)
        for budget in dict.fromkeys(budgets)
    )
    targets = targets.withColumn(
        "epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )
    remainders = targets.selectExpr(
        "source_key", "budget", "target - epochs * source_size AS rest"
    ).filter("rest > 0")
    quotas = targets.join(
        _find_hash_thresholds(sizes, remainders), ["source_key", "budget"], "left"
    ).fillna({"threshold": 0})
    return MixPlan(sizes, settle(quotas), budgets, seed)


def _doc_hash_expr(seed: int) -> str:
    return f"shiftrightunsigned(xxhash64({seed}L, doc_id), {64 - _HASH_BITS}) AS hash"


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_by_key = {
            "" if name is None else f"={name}": _double_literal(weight)
            for name, weight in weights.items()
        }
        return sources.withColumn(
            "weight", expr(case_when("source_key", weight_by_key, _double_literal(0)))
        )
    ranked = add_row_number(
        sources.withColumn("everyone", lit(0)),
        "everyone",
        ["source IS NULL", "source"],
        "place",
    )
    weight_literals = ", ".join(map(_double_literal, weights))
    return ranked.withColumn(
        "weight", expr(f"array({weight_literals})[int(place % {len(weights)})]")
    )


def _compute_word_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    cap_expr = f"{max_epochs} * source_size"
    words_per_weight = 0.0
    while True:
        is_capped = f"weight * {_double_literal(words_per_weight)} > {cap_expr}"
        remaining_budget = f"{_double_literal(budget)} * sum(source_size) - sum(if({is_capped}, {cap_expr}, 0))"
        (next_words_per_weight,) = sources.selectExpr(
            f"try_divide({remaining_budget}, sum(if({is_capped}, 0, weight)))"
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target_expr = f"least(weight * {_double_literal(words_per_weight)}, double({cap_expr})) AS target"
    return sources.selectExpr(
        "source_key", "source_size", f"{_double_literal(budget)} AS budget", target_expr
    )


def _find_hash_thresholds(sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """For each source and budget, find the hash threshold below which the total word count is closest to ``rest``.

    This is a radix select. Each pass sums words by the next bits of the hash, finds the bucket where the running total
    exceeds the remainder, and narrows to that bucket's documents, until the bucket contains a single hash.
    """
    candidates = sizes.filter("size > 0").select("source_key", "hash", "size")
    boundaries = remainders.withColumn("bucket", lit(0))
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        candidates = candidates.withColumn("bucket", shiftright("hash", shift))
        histogram = summarize(
            candidates,
            ["source_key", "bucket"],
            "sum(size) AS words",
            "min(hash) AS lowest",
            "max(hash) AS highest",
        ).withColumn("parent", shiftright("bucket", _BUCKET_BITS))
        parents = boundaries.selectExpr(
            "source_key", "budget", "rest", "bucket AS parent"
        )
        preceding_words = (
            "sum(words) OVER (PARTITION BY source_key, budget ORDER BY bucket) - words"
        )
        refined = histogram.join(parents, ["source_key", "parent"]).withColumn(
            "rest", expr(f"rest - ({preceding_words})")
        )
        boundaries = settle(refined.filter("rest >= 0 AND rest < words"))
        if boundaries.filter("lowest < highest").isEmpty():
            break
        candidates = settle(
            candidates.join(boundaries, ["source_key", "bucket"], "semi")
        )
    return boundaries.selectExpr(
        "source_key", "budget", "lowest + int(2 * rest >= words) AS threshold"
    )


def _double_literal(value: float) -> str:
    return f"{float(value)!r}D"
