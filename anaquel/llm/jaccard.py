"""An exact self-join of documents by the Jaccard similarity of their word shingles, with set-relation skipping
(Wang, Qin, Lin, Zhang and Chang, 2017). Two documents are *linked* if their similarity meets the threshold.

1. Documents with identical shingle sets are deduplicated into one weighted set.
2. Sets with too many unique shingles cannot link with any other set and are pruned. Counting a sample of the hash
   space is enough to prove this for most sets, at a fraction of the shuffle cost.
3. The shingles of each remaining set are sorted by ascending frequency. Similar sets are grouped into *tiles*, in
   which each set is delta-encoded against a pivot set.
4. An inverted index of the tiles' prefixes yields candidate tile pairs. Its posting lists are split into blocks by
   set size and sorted by position, so a probe skips the rest of a block once an entry fails the position filter.
5. For each candidate pair, only the pivots are intersected. All other intersection sizes are derived from that
   result and the deltas. Tasks return link counts and a spanning forest instead of the linked pairs.

In a large cluster of near-duplicates, the sets close enough to the centroid are guaranteed to link with each other.
Links within this *core* are derived from the centroid alone, and the core is indexed as a single unit. Only pairs
that involve a set outside the core are compared.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from anaquel.functions.sql import let
from anaquel.llm.arrays import (
    Batches,
    WordBatch,
    to_binary_column,
    enumerate_runs,
    to_list_column,
    mix64,
    lengths_to_offsets,
    slice_batches_by_bytes,
)
from anaquel.llm.corpus import (
    ROW_KEY,
    ROW_KEY_FIELD,
    join_narrow,
    filter_by_verdicts,
    settle,
    salt_large_groups,
)
from anaquel.llm.shingle_counts import (
    count_unique_shingles,
    count_shared,
    choose_group_count,
    unpack_binary_column,
)
from anaquel.operators.components import connected_components
from anaquel.operators.reports import summarize
from anaquel.operators.skew import join_lookup, ensure_parallelism

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 80
SETS_PER_TILE = 512

# A set occupies one slot in its tile, plus one more for each multiple of this many shingles.
_SHINGLES_PER_PLACE = 2048
_ENTRIES_PER_BLOCK = 256
_COLUMNS_PER_CHUNK = 2048


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
    tile_size: int = SETS_PER_TILE,
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least `min_percent`.

    Returns, for each row, ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected component),
    ``n_links`` (the number of other rows it links with), ``kept`` (whether it is the component's first row by row
    key) and ``row_key``.

    ASCII letters are lowercased. A text with fewer than `shingle_words` words is a single shingle; a null, empty or
    blank text has no shingles and no links. Duplicate rows link with each other and get the same result. Null ids
    sort last, so ``component_id`` is null only if every id in the component is. Empty input gives an empty result.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be between 1 and 100")
    texts = docs.select("doc_id", "text").selectExpr(ROW_KEY, "text")
    sketches = settle(
        _build_sketches(ensure_parallelism(texts), shingle_words, min_percent)
    )
    set_keys = ["digest", "owner", "size"]
    distinct_sets = summarize(
        sketches.filter("size > 0"),
        set_keys,
        "count(*) AS weight",
        "min(row_key) AS first",
    )
    sets = settle(distinct_sets.withColumn("set_id", monotonically_increasing_id()))

    candidates = settle(_prune_by_unique_shingles(sets, sketches, min_percent))
    members = _assign_tiles(
        _find_shared_shingles(texts, candidates, shingle_words, min_percent),
        min_percent,
        tile_size,
    )
    tiles = settle(_delta_encode_tiles(members))
    tile_links = _compare_tiles(_probe_index(members, min_percent), tiles, min_percent)
    links = settle(tile_links.union(_count_core_links(members)))

    return join_lookup(
        sketches.select("row_key", "size", "digest"),
        _find_components(sets, links),
        "digest",
    ).selectExpr(
        "row_key.doc_id",
        "size AS n_shingles",
        "coalesce(leader, row_key).doc_id AS component_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(leader, row_key) = row_key AS kept",
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
) -> DataFrame:
    """Return one unchanged row per `cluster_near_duplicates` component: the one with the smallest id."""
    return filter_by_verdicts(
        docs, cluster_near_duplicates(docs, shingle_words, min_percent)
    )


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text, in ascending order."""
    words = WordBatch(texts, lower=True)
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    rows, positions = enumerate_runs(counts)
    hashes = words.hash_runs(words.offsets[rows] + positions, widths[rows]).view(
        np.int64
    )
    for text_hashes in np.split(hashes, lengths_to_offsets(counts)[1:-1]):
        text_hashes.sort()
    is_first = (positions == 0) | (hashes != np.roll(hashes, 1))
    return np.split(
        hashes[is_first],
        lengths_to_offsets(np.bincount(rows[is_first], minlength=len(texts)))[1:-1],
    )


def _pack_sets(sets: list[np.ndarray]) -> pa.Array:
    return to_binary_column(
        np.concatenate(sets),
        lengths_to_offsets(np.array([len(shingles) for shingles in sets])),
    )


def _sample_hash_span(min_percent: int) -> int:
    """Return the width of the sampled hash range: 1.5 times the fraction of unique shingles a linked set may have."""
    return min(3 * (100 - min_percent) * 2**64 // 200, 2**64 - 1)


def _build_sketches(
    texts: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Compute each row's set ``size``, ``digest``, 64-bit digest prefix (``owner``) and sampled shingles (``sliced``)."""
    sample_end = _sample_hash_span(min_percent) - 2**63

    def sketch_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            sets = _build_shingle_sets(batch["text"], shingle_words)
            digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "size": [len(shingles) for shingles in sets],
                    "digest": digests,
                    "owner": np.frombuffer(b"".join(digests), np.int64)[::2],
                    "sliced": _pack_sets(
                        [
                            shingles[: shingles.searchsorted(sample_end)]
                            for shingles in sets
                        ]
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_partition,
        f"{ROW_KEY_FIELD}, size bigint, digest binary, owner bigint, sliced binary",
    )


def _prune_by_unique_shingles(
    sets: DataFrame, sketches: DataFrame, min_percent: int
) -> DataFrame:
    """Drop sets with too many unique shingles in the sample to reach the threshold. This causes no false negatives."""
    span, (n_shingles,) = (
        _sample_hash_span(min_percent),
        sets.selectExpr("coalesce(sum(size * weight), 0)").first(),
    )
    unique_counts = count_unique_shingles(
        sketches.selectExpr("owner", "sliced AS shingles"),
        n_shingles * span // 2**64,
        span,
    )
    candidates = sets.join(unique_counts, "owner", "left").filter(
        f"100 * (size - coalesce(n_own, 0)) >= {min_percent} * size"
    )
    return candidates.selectExpr("set_id", "size", "weight", "first AS row_key")


def _find_shared_shingles(
    texts: DataFrame, sets: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return the `sets` that can still link, with ``shared``: their shingles that occur in another set, rarest first.

    Two sets can link only if their first ``n_prefix`` shared shingles overlap. ``family`` is a MinHash over the
    shingles about as frequent as the last one in that prefix. Near-duplicates usually agree on it, regardless of
    boilerplate or incidental overlap with other sets. ``kin`` is the same MinHash under a second hash function.
    Both affect only the performance of the join, never its result.
    """

    def shingle_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            shingles = _pack_sets(_build_shingle_sets(batch["text"], shingle_words))
            yield batch.drop_columns("text").append_column("shingles", shingles)

    def sort_block(block: pa.Table, shared_counts: pa.Table) -> pa.Table:
        return _sort_shingles_by_frequency(block, shared_counts, min_percent)

    n_sets, n_shingles = sets.selectExpr("count(*)", "coalesce(sum(size), 0)").first()
    sets_per_block = n_sets // choose_group_count(sets.sparkSession, n_shingles) + 1
    set_fields = "set_id bigint, size bigint, weight bigint"
    candidate_texts = join_narrow(texts, sets, "row_key").select(
        "set_id", "size", "weight", "text"
    )
    full_sets = candidate_texts.dropDuplicates(["set_id"]).mapInArrow(
        shingle_partition, f"{set_fields}, shingles binary"
    )
    full_sets = settle(
        full_sets.selectExpr(
            "*", f"monotonically_increasing_id() DIV {sets_per_block} AS block"
        )
    )
    blocks = full_sets.groupBy("block").cogroup(
        count_shared(full_sets, n_shingles).groupBy("block")
    )
    schema = (
        f"{set_fields}, n_prefix int, shared array<bigint>, family bigint, kin bigint"
    )
    return settle(blocks.applyInArrow(sort_block, schema))


def _sort_shingles_by_frequency(
    block: pa.Table, shared_counts: pa.Table, min_percent: int
) -> pa.Table:
    """Compute the `_find_shared_shingles` rows for one `block` of sets, given its frequencies from `count_shared`."""
    (shingles, sizes), (shared, _) = unpack_binary_column(
        block["shingles"]
    ), unpack_binary_column(shared_counts["shingles"])
    distinct, inverse = np.unique(
        np.concatenate([shared, shingles]), return_inverse=True
    )
    frequencies = np.zeros(len(distinct), np.int64)
    frequencies[inverse[: len(shared)]] = unpack_binary_column(
        shared_counts["frequencies"]
    )[0]
    rows = np.repeat(np.arange(len(sizes)), sizes)
    frequencies = frequencies[inverse[len(shared) :]]

    n_shared = np.bincount(rows[frequencies > 0], minlength=len(sizes))
    n_prefix = n_shared - (min_percent * sizes + 99) // 100 + 1
    is_candidate = n_prefix > 0
    indices = np.flatnonzero(is_candidate[rows] & (frequencies > 0))
    # The sort is stable, so shingles with equal frequency stay in hash order.
    indices = indices[
        np.argsort(
            rows[indices] * (frequencies.max() + 1) + frequencies[indices],
            kind="stable",
        )
    ]
    shingles = shingles[indices]
    frequencies = frequencies[indices]
    n_shared = n_shared[is_candidate]
    n_prefix = n_prefix[is_candidate]

    set_offsets = lengths_to_offsets(n_shared)[:-1]
    prefix_end_frequency = np.repeat(frequencies[set_offsets + n_prefix - 1], n_shared)
    has_similar_frequency = (2 * frequencies >= prefix_end_frequency) & (
        frequencies <= 2 * prefix_end_frequency
    )

    def compute_minhash(hashes: np.ndarray) -> np.ndarray:
        return np.minimum.reduceat(
            np.where(has_similar_frequency, hashes, np.iinfo(np.int64).max), set_offsets
        )

    return pa.table(
        {
            **{
                name: block[name].to_numpy()[is_candidate]
                for name in ("set_id", "size", "weight")
            },
            "n_prefix": n_prefix.astype(np.int32),
            "shared": to_list_column(shingles, n_shared),
            "family": compute_minhash(shingles),
            "kin": compute_minhash(mix64(shingles.view(np.uint64)).view(np.int64)),
        }
    )


def _assign_tiles(sets: DataFrame, min_percent: int, tile_size: int) -> DataFrame:
    """Add each set's ``tile``, its ``in_core`` flag and the ``unit`` that represents it in the inverted index.

    ``family`` groups with the same most common ``kin`` form a cluster (``crowd``). Clusters that exceed `tile_size`
    are split into core and non-core tiles; all other sets get one tile per ``family``.
    """
    slots_expr = f"1 + size DIV {_SHINGLES_PER_PLACE}"
    slot_counts = summarize(sets, ["family", "kin"], f"sum({slots_expr}) AS n")
    families = summarize(
        slot_counts, ["family"], "max_by(kin, struct(n, kin)) AS crowd", "sum(n) AS n"
    )
    cluster_sizes = families.selectExpr(
        "family", "crowd", "sum(n) OVER (PARTITION BY crowd) AS n_places"
    )
    large_clusters = settle(cluster_sizes.filter(f"n_places > {tile_size}"))

    columns = "set_id", "size", "weight", "n_prefix", "shared"
    single_tile_exprs = "false AS in_core", "family AS tile", "family AS unit"
    if large_clusters.isEmpty():
        return sets.selectExpr(*columns, *single_tile_exprs)
    clustered_sets = _mark_cluster_cores(
        settle(join_lookup(sets, large_clusters, "family", "inner")),
        slots_expr,
        min_percent,
    )
    tile_expr = "xxhash64(crowd, in_core, part)"
    multi_tile_exprs = (
        "in_core",
        f"{tile_expr} AS tile",
        f"if(in_core, crowd, {tile_expr}) AS unit",
    )
    salted = salt_large_groups(
        clustered_sets, ["crowd", "in_core"], "set_id", slots_expr, tile_size
    ).selectExpr(*columns, *multi_tile_exprs)
    return (
        sets.join(large_clusters, "family", "anti")
        .selectExpr(*columns, *single_tile_exprs)
        .union(salted)
    )


def _mark_cluster_cores(
    clustered_sets: DataFrame, slots_expr: str, min_percent: int
) -> DataFrame:
    """Add ``in_core`` to flag sets close to their cluster's centroid, the shingles found in a weighted majority of it.

    Two sets share at least the centroid shingles that neither is missing, so they are guaranteed to link if each,
    for its size, is missing no more than half of what the threshold allows.
    """
    postings = clustered_sets.selectExpr(
        "crowd", "n_places", f"{slots_expr} AS places", "explode(shared) AS shingle"
    )
    support = summarize(postings, ["crowd", "n_places", "shingle"], "sum(places) AS n")
    centroids = settle(
        summarize(
            support.filter("2 * n > n_places"),
            ["crowd"],
            "collect_list(shingle) AS centre",
        )
    )
    min_overlap_expr = "2 * size(array_intersect(shared, centre)) - size(centre)"
    in_core_expr = f"centre IS NOT NULL AND {100 + min_percent}L * ({min_overlap_expr}) >= {2 * min_percent} * size AS in_core"
    return settle(
        join_lookup(clustered_sets, centroids, "crowd").selectExpr(
            *clustered_sets.columns, in_core_expr
        )
    )


def _count_core_links(members: DataFrame) -> DataFrame:
    core_sets = members.filter("in_core").select("unit", "set_id", "weight")
    totals = settle(
        summarize(core_sets, ["unit"], "min(set_id) AS root", "sum(weight) AS total")
    )
    return join_lookup(core_sets, totals, "unit").selectExpr(
        "set_id", "root", "total - weight AS n_links"
    )


def _delta_encode_tiles(members: DataFrame) -> DataFrame:
    """Return one row per tile, delta-encoded against its pivot: the member with the most shared shingles."""
    sets_expr = (
        "collect_list(struct(size(shared), set_id, size, weight, shared)) AS sets"
    )
    tiles = summarize(members, ["tile", "unit", "in_core"], sets_expr)
    delta_expr = (
        "named_struct('set_id', one.set_id, 'size', one.size, 'weight', one.weight,"
        " 'added', array_except(one.shared, base), 'dropped', array_except(base, one.shared))"
    )
    content_expr = (
        f"named_struct('pivot', base, 'members', transform(sets, one -> {delta_expr}))"
    )
    content_expr = let("base", "array_max(sets).shared", content_expr)
    return tiles.selectExpr(
        "unit",
        "size(sets) > 1 AND NOT in_core AS has_open_pairs",
        f"{content_expr} AS content",
    )


def _probe_index(members: DataFrame, min_percent: int) -> DataFrame:
    """Return the candidate pairs of distinct units, ``a`` and ``b``, that pass the prefix, length and position filters.

    If two sets first match at some position, only the shingles from that position on can overlap. This gives an
    upper bound on the size of the other set, the entry's ``reach``, which decreases as the position grows. The
    larger set of a pair probes for the smaller one, so only entries whose ``reach`` is at least their own size are
    indexed.
    """
    postings = members.selectExpr(
        "unit",
        "size",
        "size(shared) AS n_shared",
        "posexplode(slice(shared, 1, n_prefix)) AS (position, shingle)",
    )
    # Linked sets are in the same or adjacent size classes; the margin covers rounding error.
    size_class_expr = f"floor(log({100.1 / min_percent}D, size)) AS size_class"
    max_size_expr = f"max((n_shared - position) * {100 + min_percent}L DIV {min_percent} - size) AS reach"
    entries = settle(
        summarize(
            postings,
            ["shingle", size_class_expr, "unit"],
            max_size_expr,
            "min(size) AS smallest",
            "max(size) AS largest",
        )
    )

    index_keys = ["shingle", "size_class"]
    indexed = salt_large_groups(
        entries.filter("reach >= smallest"), index_keys, "unit", "1", _ENTRIES_PER_BLOCK
    )
    sorted_block_expr = (
        "sort_array(collect_list(struct(reach, smallest, unit)), false) AS block"
    )
    blocks = settle(summarize(indexed, [*index_keys, "part"], sorted_block_expr))

    probes = entries.withColumn(
        "size_class", expr("explode(array(size_class - 1, size_class))")
    )
    next_count_expr = "n + shiftleft(1, step)"
    bisect_expr = f"(n, step) -> if(get(block, {next_count_expr} - 1).reach >= smallest, {next_count_expr}, n)"
    n_matches_expr = (
        f"aggregate(sequence(int(ceil(log2(size(block)))), 0, -1), 0, {bisect_expr})"
    )
    matches = probes.join(blocks, index_keys).withColumn(
        "other", expr(f"explode(slice(block, 1, {n_matches_expr}))")
    )
    matches = matches.filter(
        "other.unit != unit AND other.smallest <= least(reach, largest)"
    )
    return matches.selectExpr(
        "least(unit, other.unit) AS a", "greatest(unit, other.unit) AS b"
    ).distinct()


class _Tile(NamedTuple):
    """Sets delta-encoded against a pivot: member `rows[i]` adds (`signs[i]` = 1) or removes (-1) `shingles[i]`."""

    pivot: np.ndarray
    set_ids: np.ndarray
    sizes: np.ndarray
    weights: np.ndarray
    rows: np.ndarray
    shingles: np.ndarray
    signs: np.ndarray


def _decode_tile(content: pa.StructScalar) -> _Tile:
    *fields, added, dropped = content["members"].values.flatten()
    deltas = [added.flatten().to_numpy(), dropped.flatten().to_numpy()]
    rows = [
        np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        for lists in (added, dropped)
    ]
    signs = np.repeat([1, -1], [len(shingles) for shingles in deltas])
    fields = [column.to_numpy() for column in (content["pivot"].values, *fields)]
    return _Tile(*fields, np.concatenate(rows), np.concatenate(deltas), signs)


def _compare_tiles(pairs: DataFrame, tiles: DataFrame, min_percent: int) -> DataFrame:
    """Compare sets within each non-core tile and across the tiles of each candidate pair.

    Returns one row per comparison and linked ``set_id``, with ``n_links`` (the total weight of the sets it links
    with) and a ``root`` shared by connected sets.
    """

    def find_links(left: _Tile, right: _Tile) -> np.ndarray:
        overlaps = _compute_intersection_sizes(left, right)
        adjacency = (100 + min_percent) * overlaps >= min_percent * (
            left.sizes[:, None] + right.sizes
        )
        if left is right:
            # Tiles omit each set's unique shingles, so a set could otherwise fail to link with itself.
            np.fill_diagonal(adjacency, True)
        left_roots, right_roots = _spanning_forest(adjacency)
        links = np.stack(
            [left.set_ids, left.set_ids[left_roots], adjacency @ right.weights]
        )
        if left is right:
            links[2] -= left.weights
        else:
            links = np.hstack(
                [
                    links,
                    np.stack(
                        [
                            right.set_ids,
                            left.set_ids[right_roots],
                            left.weights @ adjacency,
                        ]
                    ),
                ]
            )
        return links[:, links[2] > 0]

    def compare_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for left_content, right_content in zip(batch["one"], batch["other"]):
                left = _decode_tile(left_content)
                results.append(
                    find_links(
                        left,
                        _decode_tile(right_content) if right_content.is_valid else left,
                    )
                )
            yield pa.record_batch(
                list(np.hstack(results)), ["set_id", "root", "n_links"]
            )

    left_tiles = tiles.selectExpr("unit AS a", "content AS one")
    right_tiles = tiles.selectExpr("unit AS b", "content AS other")
    cross_pairs = (
        pairs.join(left_tiles, "a").join(right_tiles, "b").select("one", "other")
    )
    self_pairs = tiles.filter("has_open_pairs").selectExpr(
        "content AS one", "NULL AS other"
    )
    return cross_pairs.union(self_pairs).mapInArrow(
        compare_partition, "set_id bigint, root bigint, n_links bigint"
    )


def _compute_intersection_sizes(left: _Tile, right: _Tile) -> np.ndarray:
    """Return the intersection size of every pair of left and right members, using only the pivots and deltas."""

    def compute_overlap_delta(tile: _Tile, other_pivot: np.ndarray) -> np.ndarray:
        in_pivot = np.isin(tile.shingles, other_pivot)
        return np.bincount(
            tile.rows[in_pivot], tile.signs[in_pivot], len(tile.sizes)
        ).astype(np.int64)

    pivot_overlap = len(np.intersect1d(left.pivot, right.pivot, assume_unique=True))
    left_pivot_overlaps = pivot_overlap + compute_overlap_delta(right, left.pivot)
    overlaps = left_pivot_overlaps + compute_overlap_delta(left, right.pivot)[:, None]

    # Correct for the shingles in which both members differ from their pivots.
    def build_delta_matrix(tile: _Tile, shingles: np.ndarray) -> np.ndarray:
        columns = np.minimum(
            np.searchsorted(shingles, tile.shingles), len(shingles) - 1
        )
        is_present = shingles[columns] == tile.shingles
        matrix = np.zeros((len(tile.sizes), len(shingles)), np.float32)
        matrix[tile.rows[is_present], columns[is_present]] = tile.signs[is_present]
        return matrix

    common_shingles = np.intersect1d(left.shingles, right.shingles)
    for start in range(0, len(common_shingles), _COLUMNS_PER_CHUNK):
        shingles = common_shingles[start : start + _COLUMNS_PER_CHUNK]
        overlaps += (
            build_delta_matrix(left, shingles) @ build_delta_matrix(right, shingles).T
        ).astype(np.int64)
    return overlaps


def _spanning_forest(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of the bipartite `adjacency` matrix with its component's first row, or -1 if isolated."""
    row_roots = np.full(adjacency.shape[0], -1)
    column_roots = np.full(adjacency.shape[1], -1)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        rows = [root] if row_roots[root] < 0 else []
        while len(rows):
            row_roots[rows] = root
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & (column_roots < 0))
            column_roots[columns] = root
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & (row_roots < 0))
    return row_roots, column_roots


def _find_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``leader`` (the component's smallest row key) for each ``digest`` whose rows have links."""
    components = connected_components(
        links.selectExpr("set_id AS a", "root AS b")
    ).selectExpr("node AS set_id", "group_id")
    link_counts = summarize(links, ["set_id"], "sum(n_links) AS n_partners")
    labelled_sets = sets.join(link_counts, "set_id", "left").join(
        components, "set_id", "left"
    )
    n_links_expr = "weight - 1 + coalesce(n_partners, 0) AS n_links"
    linked_sets = labelled_sets.selectExpr(
        "digest",
        "first",
        n_links_expr,
        "set_id",
        "coalesce(group_id, set_id) AS group_id",
    )
    linked_sets = settle(linked_sets.filter("n_links > 0"))
    canonical_keys = settle(
        summarize(linked_sets, ["group_id"], "min(first) AS leader")
    )
    return settle(
        join_lookup(linked_sets, canonical_keys, "group_id").select(
            "digest", "leader", "n_links"
        )
    )
