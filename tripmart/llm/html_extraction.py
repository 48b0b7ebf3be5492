"""Main text extraction from web pages using a graphical model over their DOM trees.

Each DOM node (see ``dom``) has a binary label: whether it contains main text. Features come from
its markup and text, parent-child potentials encourage adjacent nodes to share a label, and
sum-product inference (see ``tree_model``) gives each block's probability. The model is trained on
a bounded sample of labelled pages; extraction runs per page without a shuffle.

Pages are not truncated, and null pages are treated as empty.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif, xxhash64

from tripmart.llm import dom
from tripmart.llm.arrays import Ragged
from tripmart.llm.batches import make_text_udf
from tripmart.llm.dom import Forest
from tripmart.llm.training import bounded_sample
from tripmart.llm.tree_model import TreeModel, Trees, fit_tree_model
from tripmart.workspace import materialize

BLOCK_SEPARATOR = "\n\n"
MAX_TRAINING_PAGES = 1000
SENTENCE_ENDS = tuple('.!?…。”"')

# An element with a headline and over this fraction of the page text is a wrapper, regardless of markup.
WRAPPER_SHARE = 0.6

# Non-headline text longer than this many characters is considered more than a byline.
SUBSTANTIAL_TEXT_LENGTH = 200

LABELLED_TREE_SCHEMA = (
    "parents array<long>, kinds array<long>, features array<double>, is_on array<long>"
)


def train_extractor(
    labelled: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> TreeModel:
    """Train on up to ``max_pages`` pages with their ``html`` and ground-truth main ``text``.

    A block is labelled positive if it matches a block of ``text``, as are the elements containing
    it. Pages with a null ``text`` are dropped. A model trained on no pages extracts nothing.
    """
    pages = bounded_sample(
        labelled.select("html", "text").dropna(), ["html", "text"], max_pages
    )
    tree_udf = make_text_udf(
        labelled.sparkSession, _build_labelled_trees, LABELLED_TREE_SCHEMA
    )
    rows = pages.select(
        xxhash64("html", "text").alias("draw"), tree_udf("html", "text")
    )
    table = rows.toDF("draw", "page").select("draw", "page.*").toArrow().sort_by("draw")
    parents, kinds, features, labels = (
        Ragged.from_arrow(column.combine_chunks()) for column in table.columns[1:]
    )
    roots = parents.offsets[parents.owners]
    trees = Trees(np.where(parents.values < 0, -1, roots + parents.values))
    matrix = features.values.reshape(-1, _feature_count())
    return fit_tree_model(
        trees, matrix, kinds.values, len(dom.KINDS), labels.values > 0
    )


def extract_main_text(pages: DataFrame, model: TreeModel) -> Column:
    """Extract the ``html`` blocks with a main text probability above 0.5, in document order."""
    return make_text_udf(pages.sparkSession, partial(_extract, model), "string")(
        pages["html"]
    )


def extract_declared_text(pages: DataFrame) -> Column:
    """Extract the text marked up as an article in each row's ``html``, or null if there is none.

    This markup provides training labels without manual annotation.
    """
    declared = make_text_udf(pages.sparkSession, _extract_declared, "string")(
        pages["html"]
    )
    return nullif(declared, lit(""))


def sample_self_labelled_pages(
    pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> DataFrame:
    """Return ``html`` and declared ``text`` for up to ``max_pages`` pages with an article element.

    Pages are sampled by ``page_id`` before parsing, then deduplicated.
    """
    article_pages = pages.where(col("html").rlike(r"(?i)<article[\s>]"))
    sample = (
        bounded_sample(article_pages, ["page_id"], max_pages).select("html").distinct()
    )
    return materialize(
        sample.withColumn("text", extract_declared_text(sample))
    ).dropna()


def node_features(forest: Forest, trees: Trees) -> np.ndarray:
    """Build a matrix of markup, text and position features with one row per node."""
    page_index = Ragged(forest.parents, forest.offsets).owners
    roots = forest.offsets[:-1]
    nodes = np.arange(len(page_index))
    is_text = forest.kinds == dom.TEXT

    def max_per_page(values: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(values, roots)[page_index]

    def build_region_masks(regions: np.ndarray) -> list[np.ndarray]:
        """Return masks for nodes inside a region and for the other nodes on pages that have one."""
        inside = trees.above(regions)
        return [inside, max_per_page(inside) & ~inside]

    own_length = np.array([len(text) for text in forest.texts], float)
    length = trees.below(own_length)
    link_length = trees.below(forest.linked_characters)
    non_link_length = length - link_length
    link_density = link_length / np.maximum(length, 1)
    text_share = non_link_length / np.maximum(max_per_page(non_link_length), 1)

    is_headline = (forest.kinds == dom.HEADLINE) & (non_link_length > link_length)
    has_headline = trees.below(is_headline) > 0
    is_boilerplate = (forest.marks == dom.SIDE) & ~(
        has_headline & (text_share > WRAPPER_SHARE)
    )
    in_boilerplate = trees.above(is_boilerplate)
    is_significant = ~in_boilerplate & (has_headline | (text_share > 1 - WRAPPER_SHARE))
    is_article, is_main = (
        (forest.marks == mark) & ~in_boilerplate for mark in (dom.ARTICLE, dom.MAIN)
    )
    is_unmarked_page = ~max_per_page(is_article | is_main)

    # A block's container is its nearest ancestor with multiple blocks, scored by their text length.
    containers = trees.nearest(trees.below(is_text) > 1)
    content_score = np.bincount(
        containers, non_link_length * (is_text & ~in_boilerplate), len(nodes)
    )
    content_score = content_score / np.maximum(max_per_page(content_score), 1)

    headlines = np.flatnonzero(is_headline & ~in_boilerplate)
    has_body_text = (
        non_link_length - trees.below(non_link_length * is_headline)
        > SUBSTANTIAL_TEXT_LENGTH
    )
    cumulative_headlines = np.searchsorted(headlines, nodes, "right")
    is_past_headline = cumulative_headlines > cumulative_headlines[roots][page_index]

    block_features = [
        trees.above(is_article),
        *build_region_masks(is_article & is_significant),
        *build_region_masks(is_main),
        *build_region_masks(np.isin(nodes, containers[headlines])),
        *build_region_masks(np.isin(nodes, trees.nearest(has_body_text)[headlines])),
        max_per_page(is_past_headline) & ~is_past_headline,
        trees.above(content_score),
        content_score[containers],
        link_density,
        link_density[containers],
        link_density[containers] * (forest.kinds[forest.parents] == dom.PARAGRAPH),
        is_unmarked_page * np.log1p(length) / 5,
        is_unmarked_page
        * np.array([text.endswith(SENTENCE_ENDS) for text in forest.texts], bool),
    ]
    element_features = [link_density, text_share, has_headline, trees.above(is_article)]
    features = [
        *(forest.kinds == kind for kind in dom.KINDS),
        *(is_text * feature for feature in block_features),
        *(~is_text * feature for feature in element_features),
    ]
    # Keep only the indicator feature for boilerplate, or a long comment thread would outweigh it.
    return np.column_stack(
        [in_boilerplate, *(~in_boilerplate * feature for feature in features)]
    )


def _feature_count() -> int:
    forest = Forest.parse([""])
    return node_features(forest, Trees(forest.parents)).shape[1]


def _join_blocks(forest: Forest, mask: np.ndarray) -> pa.Array:
    blocks = Ragged(np.arange(len(mask)), forest.offsets).where(
        mask & (forest.kinds == dom.TEXT)
    )
    texts = [
        BLOCK_SEPARATOR.join([forest.texts[node] for node in row.tolist()])
        for row in blocks
    ]
    return pa.array(texts, pa.string())


def _extract(model: TreeModel, pages: list[str]) -> pa.Array:
    forest = Forest.parse(pages)
    trees = Trees(forest.parents)
    probabilities, _ = model.marginals(
        trees, node_features(forest, trees), forest.kinds
    )
    return _join_blocks(forest, probabilities > 0.5)


def _extract_declared(pages: list[str]) -> pa.Array:
    forest = Forest.parse(pages)
    trees = Trees(forest.parents)
    in_boilerplate = trees.above(forest.marks == dom.SIDE)
    return _join_blocks(
        forest, trees.above(forest.marks == dom.ARTICLE) & ~in_boilerplate
    )


def _build_labelled_trees(pages: list[str], texts: list[str]) -> pa.Array:
    forest = Forest.parse(pages)
    trees = Trees(forest.parents)
    offsets = forest.offsets
    is_main = []
    for text, (start, end) in zip(texts, pairwise(offsets)):
        blocks = set(text.split(BLOCK_SEPARATOR)) - {""}
        is_main += [block in blocks for block in forest.texts[start:end]]
    features = node_features(forest, trees)
    columns = {
        "parents": Ragged(
            forest.parents - np.repeat(offsets[:-1], np.diff(offsets)), offsets
        ),
        "kinds": Ragged(forest.kinds, offsets),
        "features": Ragged(features.ravel(), offsets * features.shape[1]),
        "is_on": Ragged(trees.below(np.array(is_main)).astype(np.int64), offsets),
    }
    return pa.StructArray.from_arrays(
        [rows.to_arrow() for rows in columns.values()], list(columns)
    )
