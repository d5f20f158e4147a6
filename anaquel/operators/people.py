"""Entity resolution: match registrations of the same person despite variations in name and contact data.

Neither a name nor a contact value is enough on its own, as households share contact values. Registrations are grouped
into *blocks* by each contact value and address, and names are compared only within a block, once per spelling.
"""

from pyspark.sql import DataFrame

from anaquel.functions import text
from anaquel.operators.components import connected_components
from anaquel.operators.reports import summarize
from anaquel.operators.skew import join_lookup, ensure_parallelism
from anaquel.operators.spelling import restore_accents
from anaquel.scratch import materialize

CONTACT_COLUMNS = ("correo", "telefono", "rfc")

# A value shared by more spellings than this is a placeholder, unless at least half its rows match its most common name.
MAX_NAMES = 20

_NAME_COLUMNS = ("nombre", "apellido_paterno", "apellido_materno")
_PHONE_DIGITS = 10
_MIN_LETTERS_FOR_TYPO = 5

# Approximate number of spellings per comparison tile. Affects only parallelism, not the matches.
_NAMES_PER_TILE = 64

_BLOCK_HASH_EXPR = "xxhash64(block) AS hash"


def match_people(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return one row per customer that matches another, directly or transitively, with ``person_id`` (the cluster's
    lowest id), ``n_registrations``, the ``name`` with accents restored, and ``matched_on`` (the match key types).
    """
    people = materialize(
        _normalize_customers(
            restore_accents(ensure_parallelism(customers), _NAME_COLUMNS)
        )
    )
    contacts = people.selectExpr(
        "holder",
        "spelling",
        f"stack(3, {_named_struct_args(CONTACT_COLUMNS)}) AS (clue, value)",
    )
    address_key_expr = _composite_key_expr(
        text.normalize_text("calle"),
        f"ltrim('0', {text.normalize_text('codigo_postal')})",
    )
    address_keys = addresses.selectExpr(
        "id_cliente AS holder", "'address' AS clue", f"{address_key_expr} AS value"
    )
    address_keys = join_lookup(
        address_keys, people.select("holder", "spelling"), "holder", "inner"
    )
    holdings = _drop_placeholder_values(contacts.unionByName(address_keys))

    edges = materialize(_link_alike(_prune_singleton_blocks(holdings)))
    match_reasons = summarize(
        edges.selectExpr("explode(array(a, b)) AS id_cliente", "clue"),
        ["id_cliente"],
        "array_join(sort_array(collect_set(clue)), ',') AS matched_on",
    )
    clusters = connected_components(edges).toDF(
        "id_cliente", "person_id", "n_registrations"
    )
    return clusters.join(
        people.selectExpr("holder AS id_cliente", "name"), "id_cliente"
    ).join(match_reasons, "id_cliente")


def _normalize_customers(customers: DataFrame) -> DataFrame:
    """Normalize names and contact values for comparison. Empty or incomplete values become null."""
    phone_digits = text.replace_pattern(
        text.normalize_text("telefono"), r"(ext|x).*|\D"
    )
    email = text.replace_pattern(
        text.normalize_text("correo"), r"\s|\+[^@]*(?=@)|[._-](?=[^@]*@)|\.+\z"
    )
    phonetic_keys = (
        f"nullif({text.spanish_phonetic_key(text.normalize_text(column))}, '')"
        for column in _NAME_COLUMNS
    )
    return customers.selectExpr(
        "id_cliente AS holder",
        f"concat_ws(' ', {', '.join(_NAME_COLUMNS)}) AS name",
        f"array({', '.join(phonetic_keys)}) AS spelling",
        f"regexp_substr({email}, '^[^@]+@[^@]+$') AS correo",
        f"regexp_substr({phone_digits}, '[0-9]{{{_PHONE_DIGITS}}}$') AS telefono",
        f"regexp_substr({text.remove_chars(text.normalize_text('rfc'), ' -')}, '^.{{10,}}$') AS rfc",
    )


def _add_blocking_key(holdings: DataFrame) -> DataFrame:
    return holdings.filter("value IS NOT NULL").selectExpr(
        "*", "concat(clue, ':', value) AS block"
    )


def _filter_frequent_hashes(hashed: DataFrame, count_threshold: int) -> DataFrame:
    frequent = (
        summarize(hashed, ["hash"], "count(*) AS n")
        .filter(f"n > {count_threshold}")
        .drop("n")
    )
    return join_lookup(hashed, materialize(frequent), "hash", "semi")


def _drop_placeholder_values(holdings: DataFrame) -> DataFrame:
    holdings = _add_blocking_key(materialize(holdings))
    frequent = materialize(
        _filter_frequent_hashes(
            holdings.selectExpr("block", "spelling", _BLOCK_HASH_EXPR), MAX_NAMES
        )
    )
    name_counts = summarize(frequent, ["block", "spelling"], "count(*) AS n")
    block_stats = summarize(
        name_counts,
        ["block"],
        "count(*) AS n_names",
        "max_by(spelling, struct(n, spelling)) AS usual",
    )
    large_blocks = join_lookup(
        frequent,
        materialize(block_stats.filter(f"n_names > {MAX_NAMES}")),
        "block",
        "inner",
    )
    match_rates = summarize(
        large_blocks,
        ["block"],
        f"avg(int({_names_match_expr('spelling', 'usual')})) AS share",
    )
    return materialize(
        join_lookup(
            holdings, materialize(match_rates.filter("share < 0.5")), "block", "anti"
        ).drop("block")
    )


def _prune_singleton_blocks(holdings: DataFrame) -> DataFrame:
    """Return `holdings` and their derived match keys, dropping most rows that are alone in their block.

    Singletons produce no matches and are the vast majority, so they are detected by hash before any names are shuffled.
    Each customer's shared blocks are encoded in the ``bits`` bitmask. Hash or bit collisions only retain extra rows.
    """
    bit_expr = "shiftleft(1L, int(hash & 63))"
    hashed = materialize(
        _add_blocking_key(_add_derived_match_keys(holdings)).selectExpr(
            "holder", _BLOCK_HASH_EXPR
        )
    )
    bitmasks = materialize(
        summarize(
            _filter_frequent_hashes(hashed, 1),
            ["holder"],
            f"bit_or({bit_expr}) AS bits",
        )
    )
    with_bitmasks = materialize(join_lookup(holdings, bitmasks, "holder", "inner"))
    blocks = _add_blocking_key(
        _add_derived_match_keys(with_bitmasks, "bits")
    ).selectExpr("*", _BLOCK_HASH_EXPR)
    return materialize(
        blocks.filter(f"(bits & {bit_expr}) != 0").select(
            "holder", "spelling", "clue", "block"
        )
    )


def _add_derived_match_keys(holdings: DataFrame, *extra_cols: str) -> DataFrame:
    """Add fuzzy match keys (same email local part, phone with one wrong digit), which require a complete
    name, and composite match keys (tax id plus another contact value), which match regardless of name.

    `extra_cols` are additional columns to carry through. They must have one value per ``holder``.
    """
    holder_cols = ["holder", *extra_cols]
    # A local part without digits usually just repeats the name.
    email_local_part = "array(regexp_substr(value, '^[^@]*[0-9][^@]*'))"
    masked_phones = f"transform(sequence(1, {_PHONE_DIGITS}), place -> overlay(value PLACING '_' FROM place))"
    exploded = holdings.filter(
        "clue IN ('correo', 'telefono') AND forall(spelling, part -> part IS NOT NULL)"
    ).selectExpr(
        "*",
        f"explode(if(clue = 'correo', {email_local_part}, {masked_phones})) AS loose",
    )
    fuzzy_keys = exploded.selectExpr(
        *holder_cols, "spelling", "concat('near_', clue) AS clue", "loose AS value"
    )

    pivoted = summarize(
        holdings,
        holder_cols,
        *(
            f"max(if(clue = '{column}', value, NULL)) AS {column}"
            for column in CONTACT_COLUMNS
        ),
    )
    stack_args = ", ".join(
        f"'rfc+{column}', {_composite_key_expr('rfc', column)}"
        for column in ("correo", "telefono")
    )
    composite_keys = pivoted.selectExpr(
        *holder_cols,
        "array('anyone') AS spelling",
        f"stack(2, {stack_args}) AS (clue, value)",
    )
    return holdings.unionByName(fuzzy_keys).unionByName(composite_keys)


def _link_alike(holdings: DataFrame) -> DataFrame:
    """Build match edges from each customer to the lowest id with the same block and spelling, whatever the group size,
    and between those representatives where their names are similar."""
    variant_expr = "concat(block, to_json(spelling)) AS variant"
    variants = materialize(
        summarize(
            holdings, ["block", "clue", "spelling"], "min(holder) AS a", "count(*) AS n"
        )
    )
    keyed = holdings.selectExpr("holder", "clue", variant_expr)
    exact_matches = join_lookup(
        keyed,
        variants.filter("n > 1").selectExpr(variant_expr, "a"),
        "variant",
        "inner",
    )

    # Relatives don't share a tax id, so tax id blocks allow an edit distance of up to a quarter of the name's length.
    left_name = "array_join(spelling, ' ')"
    right_name = "array_join(other.spelling, ' ')"
    is_rfc_match = f"clue = 'rfc' AND 4 * levenshtein({left_name}, {right_name}) <= length({left_name})"
    matching_ids = f"filter(partners, other -> other.a != a AND ({is_rfc_match} OR {_names_match_expr('spelling', 'other.spelling')})).a"
    candidates = _add_match_candidates(_assign_candidate_pools(variants))
    edges = exact_matches.selectExpr("a", "holder AS b", "clue").union(
        candidates.selectExpr("a", f"explode({matching_ids})", "clue")
    )
    return edges.filter("a != b")


def _assign_candidate_pools(variants: DataFrame) -> DataFrame:
    """Assign each block's spellings to candidate pools, so that any two that could match share a ``pool``.

    Matching names have at least two comparable parts and differ in at most one, so a large block gets one pool per
    value of each name part. Tax id blocks are not split, because every part may differ there.
    """
    block_sizes = summarize(variants, ["block"], "count(*) AS n_names").filter(
        "n_names > 1"
    )
    multi_name_blocks = join_lookup(
        variants.select("block", "clue", "a", "spelling"),
        materialize(block_sizes),
        "block",
        "inner",
    )
    name_parts = (
        "array_compact(transform(spelling, (part, place) -> concat(place, ':', part)))"
    )
    pool_key_expr = f"explode(if(clue = 'rfc' OR n_names <= {_NAMES_PER_TILE}, array(''), {name_parts})) AS in_common"
    pooled = multi_name_blocks.selectExpr("*", pool_key_expr)
    return materialize(
        pooled.selectExpr(
            "to_json(array(block, in_common)) AS pool", "clue", "a", "spelling"
        )
    )


def _add_match_candidates(pooled: DataFrame) -> DataFrame:
    """Pair each spelling with all spellings in its pool, with one tile of ``partners`` per row.

    Each pair of tiles has its own join key, so the self-join of a large pool is distributed across tasks.
    """
    tile_counts = summarize(
        pooled, ["pool"], f"ceil(count(*) / {_NAMES_PER_TILE}) AS n_tiles"
    ).filter("n_tiles > 1")
    with_tile_counts = join_lookup(pooled, materialize(tile_counts), "pool").fillna(
        1, ["n_tiles"]
    )
    group_keys = [
        "pool",
        "clue",
        "n_tiles",
        "pmod(xxhash64(spelling), n_tiles) AS tile",
    ]
    tiles = summarize(
        with_tile_counts, group_keys, "collect_list(struct(a, spelling)) AS members"
    )
    left_tiles = tiles.selectExpr("*", "explode(sequence(0, n_tiles - 1)) AS facing")
    right_tiles = left_tiles.selectExpr(
        "pool", "facing AS tile", "tile AS facing", "members AS partners"
    )
    joined = left_tiles.join(right_tiles.hint("merge"), ["pool", "tile", "facing"])
    return joined.selectExpr("clue", "inline(members)", "partners")


def _names_match_expr(left: str, right: str) -> str:
    """Build a predicate for whether two names share the first name and a surname, with at most one typo overall.

    First names that differ only in a final a or o don't match, as they usually belong to a brother and a sister.
    """
    sorted_chars = "sort_array(split({}, ''))".format
    is_single_edit = f"levenshtein(x, y) = 1 AND greatest(length(x), length(y)) >= {_MIN_LETTERS_FOR_TYPO}"
    is_transposition = (
        f"levenshtein(x, y) = 2 AND {sorted_chars('x')} = {sorted_chars('y')}"
    )
    edit_cost = f"CASE WHEN (x = y) IS NOT FALSE THEN 0 WHEN {is_single_edit} OR {is_transposition} THEN 1 ELSE 2 END"
    part_costs = f"zip_with({left}, {right}, (x, y) -> {edit_cost})"
    stems_equal = " = ".join(
        text.replace_pattern(f"{name}[0]", "[ao]$") for name in (left, right)
    )
    both_present = [
        f"concat({left}[{i}], {right}[{i}]) IS NOT NULL"
        for i in range(len(_NAME_COLUMNS))
    ]
    return (
        f"{both_present[0]} AND ({' OR '.join(both_present[1:])}) AND ({left}[0] = {right}[0] OR NOT {stems_equal})"
        f" AND aggregate({part_costs}, 0, (total, n) -> total + n) <= 1"
    )


def _named_struct_args(columns: tuple[str, ...]) -> str:
    return ", ".join(f"'{column}', {column}" for column in columns)


def _composite_key_expr(*parts: str) -> str:
    """Build an expression that concatenates `parts` into one key, which is null if any part is null or empty."""
    return "concat(" + ", '|', ".join(f"nullif({part}, '')" for part in parts) + ")"
