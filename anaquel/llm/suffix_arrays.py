"""Deduplicate passages across documents using a sparse word-level suffix array.

A *seed* is a word n-gram of half the minimum passage length. In every window of the minimum length, the seed with
the lowest hash is the minimiser. The choice depends only on the window's words, so all occurrences of a passage
sample a suffix at the same relative position, and only about one suffix in thirteen is sampled. The sampled suffixes
are sorted, adjacent ones are compared, and matches are extended in both directions.

The array is range-partitioned and processed in batches, so even the most frequent passage is spread over many tasks.
The few windows whose matches may cross a batch boundary are resolved by an extra aggregation on their content hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from anaquel.llm.arrays import (
    Batches,
    WordBatch,
    to_binary_column,
    get_column_bytes,
    to_list_column,
    mix64,
    lengths_to_offsets,
    slice_batches_by_bytes,
)
from anaquel.llm.corpus import ROW_KEY, ROW_KEY_FIELD, join_narrow, settle
from anaquel.operators.reports import summarize
from anaquel.operators.skew import join_lookup, ensure_parallelism

MIN_WORDS = 50


def find_duplicate_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return one row per document that shares a passage of at least `min_words` words with another document.

    The passage is kept in the document with the smallest id and removed from the others. Columns: ``doc_id``,
    ``n_words``, ``n_shared_words``, ``n_removed_words``, ``removed`` (word ranges from ``start`` to ``end``,
    exclusive), the remaining ``text`` and ``row_key``. Matching is case-sensitive and ignores whitespace between words.

    Rows with the same id count as one document and never match each other; duplicate rows produce one output row.
    Rows with a null id are ignored. Null, empty and short texts never match. Empty input produces empty output.
    """
    minimisers = _Minimisers(min_words)
    texts = (
        docs.select("doc_id", "text")
        .filter("doc_id IS NOT NULL")
        .selectExpr(ROW_KEY, "text")
    )
    candidates = settle(_filter_by_shared_seeds(texts, minimisers))
    matches = _resolve_cross_batch_matches(
        settle(_match_adjacent_suffixes(candidates, minimisers))
    )
    matches_per_text = summarize(
        matches, ["row_key"], "collect_list(struct(start, end, is_copy)) AS matches"
    )
    schema = (
        "doc_id bigint, n_words bigint, n_shared_words bigint, n_removed_words bigint,"
        f" removed array<struct<start: bigint, end: bigint>>, text string, {ROW_KEY_FIELD}"
    )
    return (
        candidates.select("row_key", "text")
        .join(matches_per_text, "row_key")
        .mapInArrow(_remove_duplicate_spans, schema)
    )


def remove_duplicate_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return all rows of `docs`, with ``text`` deduplicated by `find_duplicate_passages` and other columns unchanged."""
    changed = (
        find_duplicate_passages(docs, min_words)
        .filter("n_removed_words > 0")
        .select("row_key", "text")
    )
    joined = docs.selectExpr("struct(*) AS row", ROW_KEY).join(
        changed, "row_key", "left"
    )
    return joined.select(
        col("row").withField("text", coalesce("text", "row.text")).alias("row")
    ).select("row.*")


@dataclass(frozen=True)
class _Minimisers:
    """Samples suffixes by minimiser. A window of `min_words` is a seed plus `flank` words of left and right context."""

    min_words: int

    @property
    def flank(self) -> int:
        return self.min_words // 2

    @property
    def seed_words(self) -> int:
        return self.min_words - self.flank

    def suffixes(self, words: WordBatch) -> tuple[np.ndarray, ...]:
        """Return, for each sampled suffix, its row index, the position of its first word, its seed hash, and the
        number of words its windows extend to the left and to the right of the seed."""
        positions = np.arange(max(len(words.hashes) - self.seed_words + 1, 0))
        seeds = words.hash_runs(positions, self.seed_words)
        # Pack the position into the low bits so that ties go to the leftmost seed.
        sliding_min = (seeds >> 32 << 32) | positions.astype(np.uint64)
        width = 1
        while step := min(width, self.flank + 1 - width):
            sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
            width = width + step
        rows, window_starts = words.windows(self.min_words)
        min_positions = (sliding_min[window_starts] & np.uint64(2**32 - 1)).astype(
            np.int64
        )
        first_windows = np.flatnonzero(np.diff(min_positions, prepend=-1))
        last_windows = np.flatnonzero(np.diff(min_positions, append=-1))
        suffix_starts = min_positions[first_windows]
        context_lengths = (
            suffix_starts - window_starts[first_windows],
            self.flank - suffix_starts + window_starts[last_windows],
        )
        return (
            rows[first_windows],
            suffix_starts,
            seeds[suffix_starts].view(np.int64),
            *context_lengths,
        )


def _filter_by_shared_seeds(texts: DataFrame, minimisers: _Minimisers) -> DataFrame:
    """Return the texts that share a seed with another document, with the shared seeds in ``seeds``."""

    def extract_seeds(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            rows, _, seeds, *_ = minimisers.suffixes(WordBatch(batch["text"]))
            doc_seeds = pa.table({"doc_id": batch["doc_id"].take(rows), "seed": seeds})
            yield from doc_seeds.group_by(
                ["doc_id", "seed"], use_threads=False
            ).aggregate([]).to_batches()

    docs = texts.selectExpr("row_key.doc_id", "row_key", "text")
    seeds = settle(
        ensure_parallelism(docs.drop("row_key")).mapInArrow(
            extract_seeds, "doc_id bigint, seed bigint"
        )
    )
    seed_stats = summarize(seeds, ["seed"], "min(doc_id) < max(doc_id) AS several")
    shared_seeds = join_lookup(
        seeds, settle(seed_stats.filter("several").select("seed")), "seed", "semi"
    )
    seeds_per_doc = settle(
        summarize(shared_seeds, ["doc_id"], "collect_set(seed) AS seeds")
    )
    candidates = join_narrow(
        docs, seeds_per_doc.select("doc_id"), "doc_id", "semi"
    ).dropDuplicates(["doc_id", "row_key"])
    return candidates.join(seeds_per_doc, "doc_id").drop("doc_id")


def _match_adjacent_suffixes(
    candidates: DataFrame, minimisers: _Minimisers
) -> DataFrame:
    """Sort the sampled suffixes, each with its left and right context, and extend the matches."""
    flank_offsets = np.arange(minimisers.flank)

    def extract_suffixes(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            words = WordBatch(batch["text"])
            suffixes = minimisers.suffixes(words)
            has_shared_seed = np.isin(suffixes[2], batch["seeds"].flatten().to_numpy())
            rows, starts, seeds, n_before, n_after = (
                values[has_shared_seed] for values in suffixes
            )
            # Given equal seeds, 31 hash bits are enough to distinguish words. Zero marks positions outside all windows.
            word_hashes = words.hashes.astype(np.uint32) | np.uint32(1)

            def pack_context(offsets: np.ndarray, lengths: np.ndarray) -> pa.Array:
                context = word_hashes.take(starts[:, None] + offsets, mode="clip") * (
                    flank_offsets < lengths[:, None]
                )
                return to_binary_column(
                    context.ravel(), np.arange(len(rows) + 1) * len(flank_offsets)
                )

            yield pa.record_batch(
                {
                    "seed": seeds,
                    "after": pack_context(
                        minimisers.seed_words + flank_offsets, n_after
                    ),
                    "before": pack_context(-1 - flank_offsets, n_before),
                    "row_key": batch["row_key"].take(rows),
                    "position": starts - words.offsets[rows],
                }
            )

    def find_matches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _extend_matches(batch, minimisers)

    schema = (
        f"seed bigint, after binary, before binary, {ROW_KEY_FIELD}, position bigint"
    )
    suffixes = candidates.mapInArrow(extract_suffixes, schema)
    # Identical suffixes compress extremely well, so the partition count must not be derived from the shuffle size.
    n_partitions = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = "seed", "after", "before", "row_key.doc_id", "position"
    suffix_array = suffixes.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    schema = f"{ROW_KEY_FIELD}, start bigint, end bigint, is_copy boolean, content bigint, last_holder bigint"
    return suffix_array.mapInArrow(find_matches, schema)


def _extend_matches(
    suffixes: pa.RecordBatch, minimisers: _Minimisers
) -> Iterator[pa.RecordBatch]:
    """Yield the spans around each suffix that also occur in a later document, and those that occur in an earlier one.

    Suffixes with a common right context are adjacent in the suffix array. Those with a common left context are
    adjacent when sorted by their preceding words. A window is duplicated where both contexts match, so a shorter
    match that sorts between two occurrences does not hide their match.

    A window that is not a copy within this batch but may have matches in another one is also emitted separately,
    with its ``content`` hash and the highest document id that contains it in this batch.
    """
    n, flank = len(suffixes), minimisers.flank
    seeds = suffixes["seed"].to_numpy()
    positions = suffixes["position"].to_numpy()
    doc_ids = suffixes["row_key"].field("doc_id").to_numpy()
    before, after = (
        get_column_bytes(suffixes[side])[0].view(np.uint32).reshape(n, flank)
        for side in ("before", "after")
    )
    left_order = pc.sort_indices(
        suffixes, [("seed", "ascending"), ("before", "ascending")]
    ).to_numpy()

    def compute_lcp(contexts: np.ndarray) -> np.ndarray:
        in_prefix = np.logical_and.accumulate(
            (contexts[1:] == contexts[:-1]) & (contexts[1:] != 0), axis=1
        )
        return np.concatenate(
            [[-1], np.where(seeds[1:] == seeds[:-1], in_prefix.sum(axis=1), -1)]
        )

    def build_matches(
        rows: np.ndarray,
        n_left: np.ndarray,
        n_right: np.ndarray,
        is_copy: bool,
        **overrides,
    ) -> pa.RecordBatch:
        columns = {
            "row_key": suffixes["row_key"].take(rows),
            "start": positions[rows] - n_left,
            "end": positions[rows] + minimisers.seed_words + n_right,
            "is_copy": np.full(len(rows), is_copy),
            **dict.fromkeys(
                ["content", "last_holder"], pa.nulls(len(rows), pa.int64())
            ),
        }
        return pa.record_batch(columns | overrides)

    right_lcp = compute_lcp(after)
    left_lcp = compute_lcp(before[left_order])
    n_before = np.count_nonzero(before, axis=1)
    n_after = np.count_nonzero(after, axis=1)
    is_shared, is_copied = np.zeros((2, n, flank + 1), bool)
    for n_left, n_right in enumerate(range(flank, -1, -1)):
        run_ids = np.cumsum(right_lcp < n_right)
        window_ids = run_ids * (n + 1)
        window_ids[left_order] += np.cumsum(left_lcp < n_left)
        min_ids, max_ids = _group_min_max(doc_ids, window_ids)
        is_shared[:, n_left], is_copied[:, n_left] = (
            min_ids < max_ids,
            min_ids < doc_ids,
        )

        at_boundary = (run_ids == run_ids[0]) | (run_ids == run_ids[-1])
        rows = np.flatnonzero(
            at_boundary
            & (min_ids == doc_ids)
            & (n_before >= n_left)
            & (n_after >= n_right)
        )
        hashes = np.hstack(
            [
                before[rows, :n_left],
                seeds[rows, None].view(np.uint64),
                after[rows, :n_right],
            ]
        )
        content_hashes = (
            mix64(hashes + mix64(np.arange(flank + 1, dtype=np.uint64)))
            .sum(axis=1)
            .view(np.int64)
        )
        yield build_matches(
            rows,
            n_left,
            n_right,
            False,
            content=content_hashes,
            last_holder=max_ids[rows],
        )

    # All windows of a suffix contain its seed, so their union is one contiguous span.
    for is_copy, mask in ((False, is_shared & ~is_copied), (True, is_copied)):
        rows = np.flatnonzero(mask.any(axis=1))
        yield build_matches(
            rows,
            flank - mask[rows, ::-1].argmax(axis=1),
            flank - mask[rows].argmax(axis=1),
            is_copy,
        )


def _group_min_max(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return, for each element of `values`, the minimum and maximum of its group."""
    order = np.argsort(groups, kind="stable")
    is_start = np.diff(groups[order], prepend=-1) != 0
    starts = np.flatnonzero(is_start)
    group_indices = np.cumsum(is_start) - 1
    min_max = np.empty((2, len(values)), values.dtype)
    min_max[:, order] = [
        ufunc.reduceat(values[order], starts)[group_indices]
        for ufunc in (np.minimum, np.maximum)
    ]
    return min_max


def _resolve_cross_batch_matches(matches: DataFrame) -> DataFrame:
    """Union the within-batch `matches` with those found by grouping the boundary windows on their ``content`` hash."""
    windows = matches.filter("content IS NOT NULL")
    doc_id_ranges = summarize(
        windows,
        ["content"],
        "min(row_key.doc_id) AS lowest",
        "max(last_holder) AS highest",
    )
    duplicates = join_lookup(
        windows, settle(doc_id_ranges.filter("lowest < highest")), "content", "inner"
    )
    cross_batch = duplicates.selectExpr(
        "row_key", "start", "end", "lowest < row_key.doc_id AS is_copy"
    )
    return (
        matches.filter("content IS NULL").select(cross_batch.columns).union(cross_batch)
    )


def _remove_duplicate_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Merge each text's matches and remove the duplicate words along with their trailing whitespace."""

    def spans_to_mask(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (
            np.cumsum(
                np.bincount(starts, minlength=n + 1)
                - np.bincount(ends, minlength=n + 1)
            )[:-1]
            > 0
        )

    for batch in slice_batches_by_bytes(batches):
        words = WordBatch(batch["text"])
        n_words = len(words.starts)
        offsets = words.offsets
        base_offsets = np.repeat(
            offsets[:-1], np.diff(batch["matches"].offsets.to_numpy())
        )
        starts, ends, is_copy = (
            np.asarray(field) for field in batch["matches"].flatten().flatten()
        )
        starts, ends = starts + base_offsets, ends + base_offsets
        is_shared = spans_to_mask(n_words, starts, ends)
        is_removed = spans_to_mask(n_words, starts[is_copy], ends[is_copy])

        continues_span = np.concatenate(
            [[False], is_removed[1:] & is_removed[:-1], [False]]
        )
        continues_span[offsets] = False
        starts, ends = (
            np.flatnonzero(is_removed & ~continues_span[:-1]),
            np.flatnonzero(is_removed & ~continues_span[1:]) + 1,
        )
        rows = np.searchsorted(offsets, starts, side="right") - 1
        byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[ends], words.byte_offsets[rows + 1]
        )
        keep_mask = ~spans_to_mask(len(words.data), words.starts[starts], byte_ends)
        spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["row_key"].field("doc_id"),
                "n_words": words.counts,
                "n_shared_words": np.diff(lengths_to_offsets(is_shared)[offsets]),
                "n_removed_words": np.diff(lengths_to_offsets(is_removed)[offsets]),
                "removed": to_list_column(
                    spans, np.bincount(rows, minlength=len(batch))
                ),
                "text": to_binary_column(
                    words.data[keep_mask],
                    lengths_to_offsets(keep_mask)[words.byte_offsets],
                ).cast(pa.string()),
                "row_key": batch["row_key"],
            }
        )
