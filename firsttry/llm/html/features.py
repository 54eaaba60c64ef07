"""DOM node features for the classifier: subtree, attribute, position and sibling statistics."""

import numpy as np

from firsttry.llm.html.dom import HINT_FLAGS, KIND_IDS, Forest

BOILERPLATE_HINTS = sum(HINT_FLAGS.values()) - HINT_FLAGS["content"]

_LANDMARKS = (
    "article",
    "main",
    "header",
    "furniture",
    "form",
    "control",
    "list",
    "title",
)


def node_features(forest: Forest) -> np.ndarray:
    """Return a matrix of language-independent features with shape ``(n_features, n_nodes)``."""
    parent = forest.parent
    page = forest.page
    kind = forest.kind
    root = np.flatnonzero(forest.depth == 0)[page]
    n_nodes = len(parent)
    own_chars = np.array([len(text.strip()) for text in forest.text], np.int64)
    is_text = kind == KIND_IDS["text"]
    is_title = kind == KIND_IDS["title"]
    chars = forest.subtree_sums(own_chars)
    link_chars = forest.subtree_sums(forest.link_chars)
    n_runs = forest.subtree_sums(is_text)
    n_elements = forest.subtree_sums(~is_text)
    n_titles = forest.subtree_sums(is_title)
    n_controls = forest.subtree_sums(forest.n_inputs + (kind == KIND_IDS["control"]))
    non_link_chars = np.maximum(chars - link_chars, 0)

    content_root = _find_content_roots(forest, own_chars - forest.link_chars, n_titles)
    is_content_root = np.zeros(n_nodes, bool)
    is_content_root[content_root] = True
    on_content_path = forest.subtree_sums(is_content_root) > 0
    content_root = content_root[page]
    # Class names on the path to the content root describe the whole layout, e.g. "has-sidebar".
    hints = forest.inherited(
        np.where(on_content_path, forest.hints & HINT_FLAGS["content"], forest.hints)
    )
    inherited_kinds, off_path_kinds = (
        forest.inherited(flags << kind) for flags in (1, ~on_content_path)
    )
    block = np.where(is_text, parent, np.arange(n_nodes))
    branch = _find_branch_roots(forest, on_content_path)

    n_children = np.bincount(parent, minlength=n_nodes)
    _, sibling_group, group_sizes = np.unique(
        parent * len(KIND_IDS) + kind, False, True, True
    )
    chars_before = np.cumsum(own_chars) - own_chars
    titles_before = np.cumsum(is_title)

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    link_density = safe_divide(link_chars, chars)
    text_density = safe_divide(chars, n_elements)
    subtree_features = [
        chars,
        n_runs,
        text_density,
        link_density,
        safe_divide(chars, n_runs),
        n_titles,
        n_controls,
    ]
    attribute_features = [
        *((hints & bit) > 0 for bit in (*HINT_FLAGS.values(), BOILERPLATE_HINTS)),
        *(
            kind[block] == KIND_IDS[name]
            for name in ("box", "paragraph", "heading", "item", "cell")
        ),
        *(inherited_kinds >> KIND_IDS[name] & 1 for name in ("article", "main")),
        *(
            off_path_kinds >> KIND_IDS[name] & 1
            for name in (*_LANDMARKS, "box", "quote", "table")
        ),
    ]
    position_features = [
        is_text,
        forest.depth,
        forest.depth[block] - forest.depth[content_root],
        forest.depth[branch] - forest.depth[content_root],
        on_content_path,
        forest.inherited(is_content_root),
        np.arange(n_nodes) > content_root,
        titles_before - titles_before[root],
        safe_divide(chars_before - chars_before[root], chars[root]),
        safe_divide(non_link_chars, non_link_chars[root]),
        inherited_kinds[content_root] >> KIND_IDS["article"] & 1,
    ]
    sibling_features = [
        n_children[parent[block]],
        group_sizes[sibling_group][block],
        safe_divide(group_sizes[sibling_group], n_children[parent])[block],
        safe_divide(group_sizes[sibling_group], n_children[parent])[branch],
        safe_divide(chars, chars[parent])[block],
        link_density[parent[block]],
        n_titles[parent[branch]],
        *(
            values[branch]
            for values in (link_density, text_density, n_runs, n_controls, n_titles)
        ),
        kind[branch] == KIND_IDS["box"],
        kind[branch] == KIND_IDS["paragraph"],
    ]
    return np.array(
        [*subtree_features, *attribute_features, *position_features, *sibling_features],
        np.float32,
    )


def _find_content_roots(
    forest: Forest, non_link_chars: np.ndarray, n_titles: np.ndarray
) -> np.ndarray:
    """Return, for each page, the element whose own blocks contain the most non-link text.

    Text near a title is weighted up, and text marked as boilerplate gets a near-zero weight.
    """
    has_boilerplate_hint = (forest.hints & BOILERPLATE_HINTS > 0) & (n_titles == 0)
    in_boilerplate = forest.inherited(
        has_boilerplate_hint
        | (forest.kind == KIND_IDS["furniture"])
        | (forest.hidden > 0)
    )
    container = forest.parent
    is_only_child = np.bincount(forest.parent, minlength=len(container))[container] == 1
    container = np.where(
        is_only_child | (forest.kind[container] == KIND_IDS["paragraph"]),
        container[container],
        container,
    )
    in_title = forest.inherited(forest.kind == KIND_IDS["title"])
    weights = np.where(in_boilerplate | in_title, 0.001, 1)
    scores = np.bincount(
        container, np.maximum(non_link_chars, 0) * weights, len(container)
    )
    scores *= np.where(n_titles > 0, 8, np.where(n_titles[forest.parent] > 0, 2, 1))
    order = np.lexsort((-scores, forest.page))
    return order[np.flatnonzero(forest.depth == 0)]


def _find_branch_roots(forest: Forest, on_content_path: np.ndarray) -> np.ndarray:
    """Return each node's highest ancestor that is not on the path to the content root.

    Nodes on that path, and their direct children, map to themselves.
    """
    branch = np.arange(len(on_content_path))
    for level in forest.levels():
        off_path_nodes = level[~on_content_path[forest.parent[level]]]
        branch[off_path_nodes] = branch[forest.parent[off_path_nodes]]
    return branch
