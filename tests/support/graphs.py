def find_connected_components(edges) -> dict[int, set[int]]:
    """Map each node in `edges` to the set of nodes in its connected component."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return components
