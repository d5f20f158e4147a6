"""A k-nearest-neighbours (kNN) document quality classifier.

Each text is represented as a bag of terms: hashed words, bytes, word lengths, and the distance from each word and word
n-gram to its previous occurrence. Term frequencies are square-root scaled, IDF-weighted and projected onto the top
singular vectors of the training examples (latent semantic analysis). Neighbours are found by brute-force search.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from anaquel.llm.arrays import (
    Batches,
    WordBatch,
    to_binary_column,
    get_column_bytes,
    mix64,
    slice_batches_by_bytes,
)
from anaquel.llm.corpus import settle
from anaquel.operators.reports import summarize
from anaquel.operators.skew import ensure_parallelism

MAX_EXAMPLES = 8_192
DIMENSIONS = 48
NUM_NEIGHBOURS = 15

_WORD_BUCKETS = 512
_DISTANCE_BUCKETS = 16
_NGRAM_SIZES = 1, 4
_N_TERMS = _WORD_BUCKETS + 256 + _DISTANCE_BUCKETS * (1 + len(_NGRAM_SIZES))
_CELLS_PER_BLOCK = 2**21


@dataclass(frozen=True)
class KnnModel:
    """The projection into the latent space, and the training examples' unit `vectors` and labels."""

    centre: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_knn_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
) -> KnnModel:
    """Fit the model on the documents that appear in `labels` (``doc_id`` and ``label``, 0 or 1).

    At most `max_examples` documents are sampled, by a hash of their id, which limits how much is collected (3 KB each)
    and broadcast. Null ids, null labels and texts without words are dropped. An id with multiple labels gets their
    mean, and an id with multiple texts uses the first in code point order.
    """
    labelled = summarize(
        labels.filter("label IS NOT NULL"), ["doc_id"], "float(avg(label)) AS label"
    )
    labelled = settle(labelled.join(docs.select("doc_id"), "doc_id", "semi"))
    # Pre-filter to about twice the sample size to keep the sort small.
    sample_key = expr("xxhash64(doc_id) / pow(2, 64) + 0.5")
    sampled = (
        labelled.filter(sample_key * labelled.count() <= 2 * max_examples + 100)
        .orderBy(sample_key)
        .limit(max_examples)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    texts = summarize(texts, ["bigint(doc_id) AS doc_id", "label"], "min(text) AS text")

    def extract_features(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            term_freqs, has_words = _term_frequencies(batch["text"])
            packed = to_binary_column(
                term_freqs.ravel(), np.arange(len(batch) + 1) * _N_TERMS
            )
            yield batch.drop_columns("text").append_column("terms", packed).filter(
                has_words
            )

    table = (
        texts.mapInArrow(extract_features, "doc_id bigint, label float, terms binary")
        .toArrow()
        .sort_by("doc_id")
    )
    term_freqs = (
        get_column_bytes(table["terms"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, _N_TERMS)
    )

    centre = term_freqs.sum(axis=0) / np.float32(max(len(term_freqs), 1))
    idf = (
        1 + np.log((1 + len(term_freqs)) / (1 + np.count_nonzero(term_freqs, axis=0)))
    ).astype(np.float32)
    tfidf = (term_freqs - centre) * idf
    _, components = np.linalg.eigh(tfidf.T @ tfidf)
    components = components[:, -dimensions:]
    return KnnModel(
        centre,
        idf[:, None] * components,
        _l2_normalize(tfidf @ components),
        table["label"].to_numpy(),
    )


def predict_quality(
    docs: DataFrame, model: KnnModel, n_neighbours: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``: the mean label of the `n_neighbours` nearest examples, weighted by
    cosine similarity. Examples tied with the last neighbour are included. Scoring requires no shuffle.

    The score depends only on the row's full text, so null ids and duplicate rows need no special handling. A text
    without words scores 0. Any other text scores 0.5 if no example has positive similarity or the model has no
    examples. Empty input gives an empty result.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        knn = KnnModel(**model_bc.value)
        for batch in slice_batches_by_bytes(batches):
            term_freqs, has_words = _term_frequencies(batch["text"])
            vectors = _l2_normalize((term_freqs - knn.centre) @ knn.projection)
            blocks = np.array_split(
                vectors, len(vectors) * len(knn.labels) // _CELLS_PER_BLOCK + 1
            )
            scores = np.concatenate(
                [
                    _weighted_vote(block @ knn.vectors.T, knn.labels, n_neighbours)
                    for block in blocks
                ]
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": scores.round(4) * has_words}
            )

    return ensure_parallelism(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    ).mapInArrow(predict_partition, "doc_id bigint, score double")


def _weighted_vote(
    similarities: np.ndarray, labels: np.ndarray, n_neighbours: int
) -> np.ndarray:
    min_similarity = np.full((len(similarities), 1), np.finfo(np.float32).tiny)
    if len(labels) > n_neighbours:
        min_similarity = np.maximum(
            min_similarity,
            np.partition(similarities, -n_neighbours, axis=1)[:, -n_neighbours, None],
        )
    rows, neighbours = np.nonzero(similarities >= min_similarity)
    weights = similarities[rows, neighbours].astype(np.float64)
    positive_weight, total_weight = (
        np.bincount(rows, votes, len(similarities))
        for votes in (weights * labels[neighbours], weights)
    )
    return np.divide(
        positive_weight,
        total_weight,
        out=np.full(len(similarities), 0.5),
        where=total_weight > 0,
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.float32(1e-12)
    )


def _term_frequencies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the square roots of each text's term frequencies, normalized per feature group, and a has-words mask."""
    words, n_texts = WordBatch(texts), len(texts)

    def normalized_counts(
        rows: np.ndarray, terms: np.ndarray, n_terms: int
    ) -> np.ndarray:
        counts = np.bincount(
            rows * n_terms + terms, minlength=n_texts * n_terms
        ).reshape(n_texts, n_terms)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    rows = np.repeat(np.arange(n_texts), words.counts)
    feature_groups = [
        normalized_counts(
            rows,
            (words.hashes % np.uint64(_WORD_BUCKETS)).astype(np.int64),
            _WORD_BUCKETS,
        ),
        normalized_counts(
            np.repeat(np.arange(n_texts), np.diff(words.byte_offsets)), words.data, 256
        ),
        normalized_counts(
            rows,
            np.minimum(words.ends - words.starts, _DISTANCE_BUCKETS) - 1,
            _DISTANCE_BUCKETS,
        ),
        *(
            normalized_counts(
                *_ngram_repeat_distances(words, ngram_size), _DISTANCE_BUCKETS
            )
            for ngram_size in _NGRAM_SIZES
        ),
    ]
    return np.sqrt(np.hstack(feature_groups)).astype(np.float32), words.counts > 0


def _ngram_repeat_distances(
    words: WordBatch, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's row index and the bit length of the distance to its previous occurrence in the row, or 0."""
    rows, starts = words.windows(ngram_size)
    # Pack the n-gram's position into the low bits so that one integer sort orders by hash, then by position.
    position_bits = len(rows).bit_length()
    hashes = (
        mix64(words.hash_runs(starts, ngram_size) + rows.astype(np.uint64))
        >> position_bits
    )
    sorted_keys = np.sort(
        (hashes << position_bits) | np.arange(len(rows), dtype=np.uint64)
    )
    hashes = sorted_keys >> position_bits
    positions = (sorted_keys & np.uint64(2**position_bits - 1)).astype(np.int64)
    distances = np.zeros(len(rows))
    distances[1:] = np.diff(positions) * (hashes[1:] == hashes[:-1])
    return rows[positions], np.minimum(np.frexp(distances)[1], _DISTANCE_BUCKETS - 1)
