"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

Two bigram models are trained identically, one on the target texts and one on the full corpus. They share a vocabulary
of the words seen at least twice in the target. Both use absolute discounting, interpolated with add-one unigrams:

    p(w | v) = (count(v, w) - discount) / count(v) + backoff(v) * p(w)

The first part applies to in-vocabulary bigrams seen at least twice; the remaining mass goes to ``backoff(v)``. All
out-of-vocabulary words map to one unknown word, which backs off fully to the unigrams when it is the context. A
boundary token ends each text and is the context of its first word.

In log space, the loss is a sum of one *term* per token and one per known bigram. The numbers of words and bigrams both
grow with the corpus, so they are kept in a table that is joined during scoring. The most frequent ones are broadcast,
which reduces shuffle without affecting the scores.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from anaquel.llm.arrays import Batches, WordBatch, slice_batches_by_bytes
from anaquel.llm.corpus import settle
from anaquel.operators.reports import union_by_name, summarize
from anaquel.operators.skew import join_lookup, find_keys_to_salt, ensure_parallelism

DISCOUNT = 0.75
MIN_COUNT = 2
NUM_WAVES = 2

# Limits on the words and additional terms scored map-side, which keeps hot keys out of the join. 24 bytes each.
MAX_BROADCAST_WORDS = 2**19
MAX_BROADCAST_TERMS = 2**19

_MODELS = "target", "background"
_BOUNDARY_HASH = 0x5DEECE66D1CE4E5B
_SIGN_BIT = np.int64(-(2**63))
_BYTES_PER_COUNT_BATCH = 16 * 2**20
_FILTER_SLOTS = 2**20

# Combine a pair of word ids into a single key. A unigram has context 0, so its term equals its word id.
_TERM_EXPR = "shiftleft(context, 32) ^ shiftleft(context, 1) ^ word AS term"


@dataclass(frozen=True)
class WordIds:
    """Maps words to ids. The most frequent vocabulary words, whose hashes are in `common`, are numbered from 1.

    Every other vocabulary word sets a bit in `rare_filter`, a single-hash Bloom filter. A word that matches the filter
    uses its negative hash as its id until a join confirms whether it is in the vocabulary. All remaining words are
    definitely out of vocabulary and get id 0.
    """

    common: Broadcast
    rare_filter: Broadcast

    def index(self) -> pd.Index:
        return pd.Index(self.common.value)

    def of_tokens(
        self, texts: pa.Array, index: pd.Index
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's row index, context id (0 if it or the previous word is unknown) and word id."""
        rows, hashes = _hash_tokens(texts)
        words = index.get_indexer(hashes).astype(np.int64) + 1
        unmatched = hashes[words == 0]
        words[words == 0] = unmatched * (
            self.rare_filter.value[(unmatched >> 6) % _FILTER_SLOTS] >> (unmatched & 63)
            & 1
        )
        return rows, np.roll(words, 1) * (words != 0), words


@dataclass(frozen=True)
class ModelPair:
    """The target and background models. `word_losses` holds each model's loss in bits for the non-negative word `ids`.
    The term tables hold the loss delta for every other ``term``: a bigram, or a rare word initially scored as unknown.
    `common_terms` is the bounded subset that is broadcast."""

    ids: WordIds
    word_losses: np.ndarray
    common_terms: DataFrame
    rare_terms: DataFrame


def train_models(
    corpus: DataFrame,
    broadcast_words: int = MAX_BROADCAST_WORDS,
    broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> ModelPair:
    """Train the background model on every ``text``, and the target model on the rows where ``in_target`` is true.

    ASCII letters are lowercased. The vocabulary is every word seen at least twice in the target. `broadcast_words` and
    `broadcast_terms` limit how much is collected and broadcast; they do not affect the scores.

    Duplicate rows are each counted, a null or empty text is a single boundary token, and a null ``in_target`` is
    treated as false. An empty target gives an empty vocabulary, so every score is 0.
    """
    corpus = corpus.selectExpr("text", "in_target IS TRUE AS in_target")
    common_vocabulary, rare_vocabulary = _split_by_frequency(
        _count_vocabulary(corpus.where("in_target")), broadcast_words
    )
    word_ids = _assign_word_ids(common_vocabulary, rare_vocabulary)
    counts = _count_ngrams(corpus, word_ids)
    unigrams = counts.where("context = 0")
    bigrams = counts.where("context != 0")

    unigram_weights = _compute_unigram_weights(unigrams, bigrams, rare_vocabulary)
    word_losses = _collect_by_word_id(unigram_weights, "loss")

    # Terms with an unknown word have a zero delta. They stay in the table so that the frequent ones are broadcast.
    delta_exprs = (
        f"coalesce({model}_loss - {float(loss)!r}D, 0) AS {model}"
        for model, loss in zip(_MODELS, word_losses[:, 0])
    )
    word_terms = (
        unigrams.where("word < 0")
        .join(unigram_weights, "word", "left")
        .selectExpr(_TERM_EXPR, "background AS n", *delta_exprs)
    )
    terms = settle(_compute_bigram_weights(bigrams, unigram_weights).union(word_terms))
    common_terms, rare_terms = _split_by_frequency(terms, broadcast_terms)
    return ModelPair(
        word_ids,
        word_losses,
        common_terms,
        rare_terms.where("target != 0 OR background != 0"),
    )


def score_documents(
    docs: DataFrame, models: ModelPair, n_waves: int = NUM_WAVES
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_tokens``, ``target_loss`` and ``background_loss`` in bits per token, and
    the loss difference as ``score``. Lower scores are closer to the target. Documents are scored in `n_waves`
    sequential waves, so shuffle files hold only one wave's terms at a time.

    A null or empty text is scored on its boundary token. Rows with the same id and text are deduplicated; a null id
    is treated like any other id. Empty input gives an empty result.
    """
    word_ids = models.ids
    common_term_arrays = [
        column.to_numpy() for column in models.common_terms.toArrow().columns
    ]
    losses_bc = docs.sparkSession.sparkContext.broadcast(
        (models.word_losses, *common_term_arrays)
    )

    def score_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield one row per text with the ``sums`` over its words and common terms, plus one row per remaining term."""
        word_losses, common_terms, *term_losses = losses_bc.value
        word_index = word_ids.index()
        common_terms = pd.Index(common_terms)
        for batch in slice_batches_by_bytes(batches):
            rows, contexts, words = word_ids.of_tokens(batch["text"], word_index)
            term_rows = np.concatenate([rows[contexts != 0], rows[words < 0]])
            terms = np.concatenate(
                [
                    (contexts << 32 ^ contexts << 1 ^ words)[contexts != 0],
                    words[words < 0],
                ]
            )
            positions, words = common_terms.get_indexer(terms), np.maximum(words, 0)
            is_common = positions >= 0
            sums = [
                np.bincount(rows, word_loss[words])
                + np.bincount(
                    term_rows[is_common], term_loss[positions[is_common]], len(batch)
                )
                for word_loss, term_loss in zip(word_losses, term_losses)
            ]
            sums = pa.StructArray.from_arrays(
                [np.bincount(rows), *sums], ["n_tokens", *_MODELS]
            )
            keys = batch.drop_columns("text")
            yield keys.append_column("term", keys["text_hash"]).append_column(
                "sums", sums
            )
            rare_terms = keys.take(term_rows[~is_common]).append_column(
                "term", pa.array(terms[~is_common])
            )
            yield rare_terms.append_column("sums", pa.nulls(len(rare_terms), sums.type))

    def score_wave(texts: DataFrame) -> DataFrame:
        sums_ddl = "sums struct<n_tokens: bigint, target: double, background: double>"
        terms = ensure_parallelism(texts).mapInArrow(
            score_partition, f"doc_id bigint, text_hash bigint, term bigint, {sums_ddl}"
        )
        terms = terms.join(models.rare_terms.hint("shuffle_hash"), "term", "left")
        # Round to mask floating-point differences caused by summation order.
        loss_exprs = _expand_per_model(
            "round(sum(coalesce(sums.{0}, {0})) / sum(sums.n_tokens), 8) AS {0}_loss"
        )
        scored_terms = terms.where("sums IS NOT NULL OR target IS NOT NULL")
        return settle(
            summarize(
                scored_terms,
                ["doc_id", "text_hash"],
                "max(sums.n_tokens) AS n_tokens",
                *loss_exprs,
            )
        )

    keyed = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "xxhash64(doc_id, coalesce(text, '')) AS text_hash",
        "text",
    )
    scored = union_by_name(
        score_wave(keyed.where(f"pmod(text_hash, {n_waves}) = {wave}"))
        for wave in range(n_waves)
    )
    return scored.selectExpr(
        "* EXCEPT (text_hash)", "round(target_loss - background_loss, 8) AS score"
    )


def _expand_per_model(*templates: str) -> list[str]:
    return [template.format(model) for template in templates for model in _MODELS]


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's row index and its hash, which is always negative."""
    words = WordBatch(texts, lower=True)
    hashes = (
        np.insert(words.hashes.view(np.int64), words.offsets[1:], _BOUNDARY_HASH)
        | _SIGN_BIT
    )
    return np.repeat(np.arange(len(texts)), words.counts + 1), hashes


def _count_vocabulary(target_docs: DataFrame) -> DataFrame:
    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, _BYTES_PER_COUNT_BATCH):
            hashes = np.concatenate(
                [
                    _hash_tokens(chunk["text"])[1]
                    for chunk in slice_batches_by_bytes([batch])
                ]
            )
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), ["word", "n"]
            )

    partial_counts = ensure_parallelism(target_docs.select("text")).mapInArrow(
        count_partition, "word bigint, n bigint"
    )
    return settle(
        summarize(partial_counts, ["word"], "sum(n) AS n").where(f"n >= {MIN_COUNT}")
    )


def _assign_word_ids(
    common_vocabulary: DataFrame, rare_vocabulary: DataFrame
) -> WordIds:
    slot_expr = f"pmod(shiftright(word, 6), {_FILTER_SLOTS})"
    slots, bits = (
        summarize(rare_vocabulary, [slot_expr], "bit_or(shiftleft(1L, int(word & 63)))")
        .toArrow()
        .columns
    )
    rare_filter = np.zeros(_FILTER_SLOTS, np.int64)
    rare_filter[slots.to_numpy()] = bits.to_numpy()
    broadcast = common_vocabulary.sparkSession.sparkContext.broadcast
    return WordIds(
        broadcast(np.sort(common_vocabulary.toArrow()["word"].to_numpy())),
        broadcast(rare_filter),
    )


def _count_ngrams(corpus: DataFrame, word_ids: WordIds) -> DataFrame:
    """Count, per model, every unigram and each (``context``, ``word``) bigram seen at least `MIN_COUNT` times."""
    columns = ["context", "word", *_MODELS]

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        word_index = word_ids.index()
        for batch in slice_batches_by_bytes(batches, _BYTES_PER_COUNT_BATCH):
            packed = []
            for chunk in slice_batches_by_bytes([batch]):
                rows, contexts, words = word_ids.of_tokens(chunk["text"], word_index)
                tokens = np.stack(
                    [contexts, words, np.asarray(chunk["in_target"])[rows]]
                )
                ngrams = np.hstack([tokens, tokens[:, contexts != 0]])
                ngrams[0, : len(rows)] = 0
                has_hash = (ngrams < 0).any(axis=0)
                by_hash = pa.table(list(ngrams[:, has_hash]), columns[:3]).group_by(
                    columns[:2], use_threads=False
                )
                hashed_counts = by_hash.aggregate(
                    [("target", "sum"), ([], "count_all")]
                )
                yield from hashed_counts.rename_columns(columns).to_batches()
                # Pack two small ids and the in_target flag into one int64: sorting is much faster than a group-by.
                packed.append((ngrams[0] << 32 | ngrams[1] << 1 | ngrams[2])[~has_hash])
            packed = np.concatenate(packed)
            packed.sort()
            group_starts = np.flatnonzero(np.diff(packed >> 1, prepend=-1))
            counts = np.add.reduceat(packed & 1, group_starts), np.diff(
                group_starts, append=len(packed)
            )
            yield pa.record_batch(
                [*np.divmod(packed[group_starts] >> 1, 2**31), *counts], columns
            )

    # Tasks already pre-aggregate their counts, so repartition first to skip Spark's map-side partial aggregation.
    partial_counts = ensure_parallelism(corpus).mapInArrow(
        count_partition, ", ".join(f"{column} bigint" for column in columns)
    )
    count_exprs = _expand_per_model(
        f"if(context = 0 OR sum({{0}}) >= {MIN_COUNT}, sum({{0}}), 0) AS {{0}}"
    )
    return settle(
        summarize(
            partial_counts.repartition("context", "word"), columns[:2], *count_exprs
        ).where("background > 0")
    )


def _compute_unigram_weights(
    unigrams: DataFrame, bigrams: DataFrame, rare_vocabulary: DataFrame
) -> DataFrame:
    """Compute, per model, for each vocabulary ``word`` and the unknown word: its unigram probability (``chance``),
    the count reserved for backoff (``unspent``), and its ``loss``, which includes its backoff weight as a context.
    """
    flagged = unigrams.join(
        rare_vocabulary.selectExpr("word", "true AS is_known"), "word", "left"
    )
    remapped = flagged.selectExpr("if(word > 0 OR is_known, word, 0) AS word", *_MODELS)
    remapped = remapped.union(unigrams.sparkSession.sql("SELECT 0L, 0L, 0L"))
    word_counts = settle(
        summarize(remapped, ["word"], *_expand_per_model("sum({0}) AS {0}"))
    )
    totals = word_counts.selectExpr(*_expand_per_model("sum({0} + 1)")).first()

    known_bigrams = bigrams.where("word > 0").union(
        join_lookup(bigrams.where("word < 0"), rare_vocabulary, "word", "semi")
    )
    discounted_counts = summarize(
        known_bigrams,
        ["context"],
        *_expand_per_model(f"sum(greatest({{0}} - {DISCOUNT}D, 0)) AS {{0}}_spent"),
    )
    word_stats = word_counts.join(
        discounted_counts.withColumnRenamed("context", "word"), "word", "left"
    ).selectExpr(
        "*",
        *(
            f"({model} + 1) / {total} AS {model}_chance"
            for model, total in zip(_MODELS, totals)
        ),
        *_expand_per_model("{0} - coalesce({0}_spent, 0) AS {0}_unspent"),
    )
    loss_template = (
        "-log2({0}_chance * coalesce(try_divide({0}_unspent, {0}), 1)) AS {0}_loss"
    )
    return settle(
        word_stats.selectExpr(
            "word", *_expand_per_model("{0}_chance", "{0}_unspent", loss_template)
        )
    )


def _collect_by_word_id(unigram_weights: DataFrame, suffix: str) -> np.ndarray:
    """Collect each model's `suffix` column for the unknown word and the common words, indexed by word id."""
    table = (
        unigram_weights.where("word >= 0")
        .select("word", *_expand_per_model(f"{{0}}_{suffix}"))
        .toArrow()
        .sort_by("word")
    )
    return np.stack([column.to_numpy() for column in table.columns[1:]])


def _compute_bigram_weights(
    bigrams: DataFrame, unigram_weights: DataFrame
) -> DataFrame:
    """Compute each bigram's ``term``, its count ``n``, and its per-model loss delta relative to backing off.

    Bigrams of two common words use a map-side broadcast lookup. Only the remaining bigrams are joined.
    """
    prob_cols = _expand_per_model("{0}_chance")
    backoff_cols = _expand_per_model("{0}_unspent")
    weights_bc = bigrams.sparkSession.sparkContext.broadcast(
        (
            _collect_by_word_id(unigram_weights, "chance"),
            _collect_by_word_id(unigram_weights, "unspent"),
        )
    )

    def look_up_weights(batches: Batches) -> Iterator[pa.RecordBatch]:
        word_probs, backoff_counts = weights_bc.value
        for batch in batches:
            values = (
                *word_probs[:, batch["word"].to_numpy()],
                *backoff_counts[:, batch["context"].to_numpy()],
            )
            yield pa.record_batch(
                [*batch.columns, *values],
                [*batch.column_names, *prob_cols, *backoff_cols],
            )

    lookups = {
        "word": unigram_weights.select("word", *prob_cols),
        "context": unigram_weights.selectExpr("word AS context", *backoff_cols),
    }
    rare_bigrams = bigrams.where("context < 0 OR word < 0")
    for join_key, hot_keys in find_keys_to_salt(rare_bigrams, lookups).items():
        rare_bigrams = join_lookup(
            rare_bigrams, lookups[join_key], join_key, hot=hot_keys
        )
    common_bigrams = bigrams.where("context > 0 AND word > 0").mapInArrow(
        look_up_weights, rare_bigrams.schema
    )
    delta_template = f"coalesce(-log2(1 + greatest({{0}} - {DISCOUNT}D, 0) / ({{0}}_unspent * {{0}}_chance)), 0) AS {{0}}"
    return common_bigrams.union(rare_bigrams).selectExpr(
        _TERM_EXPR, "background AS n", *_expand_per_model(delta_template)
    )


def _split_by_frequency(
    counts: DataFrame, max_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split into up to `max_rows` rows with the highest ``n`` and the rest. A histogram cutoff keeps ties together."""
    bucket_expr = "int(16 * log2(n))"
    cutoff = 2**31 - 1
    cumulative_rows = 0
    for bucket, n_rows in sorted(
        summarize(counts, [bucket_expr], "count(*)").collect(), reverse=True
    ):
        if (cumulative_rows := cumulative_rows + n_rows) > max_rows:
            break
        cutoff = bucket
    return counts.where(f"{bucket_expr} >= {cutoff}").drop("n"), counts.where(
        f"{bucket_expr} < {cutoff}"
    ).drop("n")
