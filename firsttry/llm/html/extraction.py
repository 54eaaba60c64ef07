"""Train the DOM node classifier on a crawl and decode its scores into each page's main text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from firsttry.llm.batches import flatten_lists, map_text_chunks, matrix_to_list_array
from firsttry.llm.corpus import sanitize_text
from firsttry.llm.html.dom import KIND_IDS, Forest, parse_pages
from firsttry.llm.html.features import BOILERPLATE_HINTS, node_features
from firsttry.llm.html.layouts import MAIN_TEXT_MARKER, generate_page
from firsttry.llm.html.trees import BoostedTrees, fit_trees
from firsttry.llm.scratch import ScratchSpace

SAMPLE_PAGES = 100
N_LAYOUTS = 2000
MAX_NODES = 60_000

_FALLBACK_WORDS = "a page without any words of its own borrows these".split()


def fit_extractor(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    layouts: int = N_LAYOUTS,
    max_nodes: int = MAX_NODES,
) -> BoostedTrees:
    """Train a main-text classifier on at most ``max_nodes`` nodes of crawled and synthetic pages.

    ``sample_pages`` pages are sampled by hash, and those with a single article element are labelled
    from their markup. The sample's words also populate about ``layouts`` synthetic pages with known
    main text. For empty input, the model has no trees and extracts no text.
    """
    texts = pages.select(sanitize_text("html").alias("text")).withColumn(
        "seed", xxhash64("text")
    )
    with ScratchSpace(pages.sparkSession) as scratch:
        sample = scratch.store(texts.orderBy("seed").limit(sample_pages))
        layouts_per_page = -(-layouts // max(sample.count(), 1))

        def label_chunk(chunk: pa.RecordBatch) -> list:
            rows = [
                _build_training_examples(page["text"], page["seed"], layouts_per_page)
                for page in chunk.to_pylist()
            ]
            return [matrix_to_list_array(np.concatenate(rows))]

        sample = sample.repartition(pages.sparkSession.sparkContext.defaultParallelism)
        nodes = map_text_chunks(sample, label_chunk, "example array<float>")
        nodes = nodes.orderBy(xxhash64("example")).limit(max_nodes).toArrow()
    if not len(nodes):
        return BoostedTrees(*np.zeros((3, 0, 1)))
    examples = flatten_lists(nodes["example"]).reshape(len(nodes), -1).T
    return fit_trees(examples[:-1], examples[-1])


def extract_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``.

    Character references are decoded, and blocks are joined in document order with single spaces.
    The text is empty if the html is null or no block is selected. Malformed markup is parsed
    leniently. Null ids and urls are passed through, and duplicate rows are preserved.
    """

    def extract_chunk(chunk: pa.RecordBatch) -> list:
        forest = parse_pages(chunk["text"].to_pylist())
        keep_mask = decode(forest, model.margins(node_features(forest)))
        return [chunk["page_id"], chunk["url"], list(forest.page_texts(keep_mask))]

    input_df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        sanitize_text("html").alias("text"),
    )
    return map_text_chunks(
        input_df, extract_chunk, "page_id long, url string, text string"
    )


def decode(forest: Forest, margins: np.ndarray) -> np.ndarray:
    """Return a mask of the most likely node selection that is consistent with the tree structure.

    A node is kept only if its parent is, and an element only if at least one of its children is.
    Dynamic programming maximizes the sum of log-odds; a tie between keeping and dropping a node
    drops it. Hidden nodes are never kept.
    """
    gain = np.where(forest.hidden, -np.inf, margins)
    is_element = forest.kind != KIND_IDS["text"]
    positive_child_gain = np.zeros(len(gain))
    max_child_gain = np.full(len(gain), -np.inf)
    levels = [np.flatnonzero(forest.depth == 0), *forest.levels()]
    for level, parent_level in zip(levels[:0:-1], levels[-2::-1]):
        gain[level[is_element[level] & np.isinf(max_child_gain[level])]] = -np.inf
        np.add.at(positive_child_gain, forest.parent[level], np.maximum(gain[level], 0))
        np.maximum.at(max_child_gain, forest.parent[level], gain[level])
        parent_level = parent_level[is_element[parent_level]]
        gain[parent_level] += positive_child_gain[parent_level] + np.minimum(
            max_child_gain[parent_level], 0
        )
    keep_mask = (gain > 0) & ~(is_element & np.isinf(max_child_gain))
    for level in levels[1:]:
        parent = forest.parent[level]
        keep_mask[level] = keep_mask[parent] & (
            keep_mask[level] | (gain[level] == max_child_gain[parent])
        )
    return keep_mask


def _build_training_examples(page: str, seed: int, n_layouts: int) -> np.ndarray:
    """Return one row per node of a page and its synthetic layouts: the features, then the label."""
    crawled = parse_pages([page])
    words = (
        " ".join(crawled.text).replace(MAIN_TEXT_MARKER, "").split() or _FALLBACK_WORDS
    )
    synthetic = parse_pages(generate_page(words, seed + i) for i in range(n_layouts))
    labelled = [
        (synthetic, np.array([MAIN_TEXT_MARKER in text for text in synthetic.text]))
    ]
    if (article_mask := _article_text_mask(crawled)).any():
        labelled.append((crawled, article_mask))
    parts = [
        np.vstack([node_features(forest), forest.subtree_sums(is_main) > 0])
        for forest, is_main in labelled
    ]
    return np.hstack(parts).T


def _article_text_mask(forest: Forest) -> np.ndarray:
    """Return a mask of the text nodes in a page's only article element, excluding boilerplate."""
    is_article = forest.kind == KIND_IDS["article"]
    in_article = forest.inherited(is_article & (is_article.sum() == 1))
    is_boilerplate = np.isin(
        forest.kind, [KIND_IDS[name] for name in ("furniture", "form", "control")]
    )
    is_boilerplate |= (forest.hidden > 0) | (
        (forest.hints & BOILERPLATE_HINTS > 0) & ~is_article
    )
    return (
        (forest.kind == KIND_IDS["text"])
        & in_article
        & ~forest.inherited(is_boilerplate & in_article)
    )
