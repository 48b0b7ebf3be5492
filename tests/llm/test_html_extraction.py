"""Tests for HTML main text extraction. All inline pages are synthetic."""

import random
import re
from html import unescape
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import get_executed_plan, generate_text, with_conflicting_columns
from tripmart.llm.dom import Forest
from tripmart.llm.html_extraction import (
    extract_declared_text,
    extract_main_text,
    node_features,
    train_extractor,
)
from tripmart.llm.tables import read_table
from tripmart.llm.tree_model import TreeModel, Trees, fit_tree_model
from tripmart.sources.tables import create_small_dataframe

HTML_FRAGMENTS = "<p> </p> <div </div> > < <a href='x'> <li> <h1> <!-- --> <script> ' \" = & <td> w".split()


@pytest.fixture(scope="module")
def sample_model(spark, samples) -> TreeModel:
    pages = read_table(spark, f"{samples}/sf0.001", "pages")
    return train_extractor(pages.withColumn("text", extract_declared_text(pages)))


def unmarked_page(seed: int) -> tuple[str, str]:
    """Generate a page laid out with plain divs, and return its HTML and expected main text."""
    rng = random.Random(seed)

    def random_text(min_words: int, max_words: int) -> str:
        return generate_text(rng.randrange(10**9), rng.randint(min_words, max_words))

    blocks = [
        random_text(3, 8),
        *(random_text(1, 60) for _ in range(rng.randint(2, 8))),
    ]
    sections = [
        f"<h1>{blocks[0]}</h1><p>{'<p>'.join(blocks[1:])}",
        "".join(f"<div><a href=x>{random_text(1, 4)}</a></div>" for _ in range(5)),
        "".join(
            f"<div><p>{random_text(1, 2)}<p>{random_text(10, 60)}</div>"
            for _ in range(3)
        ),
        random_text(5, 25),
    ]
    return "".join(
        f"<div>{section}</div>" for section in rng.sample(sections, 4)
    ), "\n\n".join(blocks)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<P>a <b>b</b>c\n d<br>e<p>f&amp;amp;&nbsp;&#x1F600;",
            ["a bc d e", "f&amp; \U0001f600"],
        ),
        ("<div>a<p>b</p>c<hr>d</div></span></div>e", ["a", "b", "c", "d", "e"]),
        (
            "<script>'</p><p>x'</SCRIPT ><style>p{}</style><title>t</title>a<!-- <p>x -->b",
            ["ab"],
        ),
        ("<p title='a > b' data-x=it's>1 < 2 <3 &lt;p&gt;", ["1 < 2 <3 <p>"]),
        (
            "<!DOCTYPE html><svg/><ul><li>a<li>b</ul><table><tr><td>c<td>d",
            ["a", "b", "c", "d"],
        ),
        ("a<script>never closed<p>b", ["a"]),
        ("a<!-- never closed<p>b", ["a"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(html, blocks):
    assert [text for text in Forest.parse([html]).texts if text] == blocks


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS)).map(" ".join), min_size=1, max_size=3
    )
)
def test_arbitrary_markup_yields_valid_trees_with_batch_independent_features(pages):
    def compute_features(batch: list[str]) -> np.ndarray:
        forest = Forest.parse(batch)
        assert (forest.parents < np.arange(len(forest.parents))).all()
        return node_features(forest, Trees(forest.parents))

    assert np.isfinite(compute_features(pages)).all()
    assert np.allclose(
        compute_features(pages),
        np.concatenate([compute_features([page]) for page in pages]),
    )


@pytest.mark.parametrize("seed", range(5))
def test_sum_product_marginals_match_full_enumeration(seed):
    rng = np.random.default_rng(seed)
    parents = np.array([rng.integers(-1, node) for node in range(9)])
    features = rng.normal(size=(9, 3))
    types = rng.integers(0, 2, 9)
    model = TreeModel(rng.normal(size=3), 2 * rng.normal(size=(2, 2)))

    states = np.array(list(product([0, 1], repeat=9)))
    edges = model.edges[types, states[:, parents]] * (parents >= 0)
    probabilities = np.exp((states * (features @ model.weights + edges)).sum(axis=1))
    probabilities /= probabilities.sum()
    node_marginals, edge_marginals = model.marginals(Trees(parents), features, types)
    assert node_marginals == pytest.approx(probabilities @ states)
    assert edge_marginals == pytest.approx(
        probabilities @ (states * states[:, parents]) * (parents >= 0)
    )


def test_learned_edge_weights_propagate_evidence_between_siblings():
    """Only the first of each root's two children has a feature that predicts the tree's label."""
    roots = np.arange(40) * 3
    trees = Trees(np.column_stack([np.full(40, -1), roots, roots]).ravel())
    labels = np.repeat(np.arange(40) % 2 == 0, 3)
    types = np.zeros(120, int)
    features = np.column_stack(
        [np.tile([0, 1, 0], 40) * (labels - 0.5), trees.parents < 0]
    )
    model = fit_tree_model(trees, features, types, 1, labels)
    assert model.marginals(trees, features, types)[0] == pytest.approx(
        1.0 * labels, abs=0.15
    )


def test_extracts_main_text_from_unseen_pages_without_semantic_markup(spark):
    def make_pages_df(seeds: range):
        rows = map(unmarked_page, seeds)
        return with_conflicting_columns(
            create_small_dataframe(spark, rows, "html string, text string")
        )

    model = train_extractor(make_pages_df(range(200)), max_pages=100)
    test_df = make_pages_df(range(200, 260))
    assert (
        test_df.where(extract_main_text(test_df, model) == test_df["text"]).count()
        >= 58
    )


def test_extracts_exact_article_text_from_unseen_sample_pages(
    spark, samples, sample_model
):
    pages = read_table(spark, f"{samples}/sf0.01", "pages")
    extracted = pages.select("html", extract_main_text(pages, sample_model))
    assert "Exchange" not in get_executed_plan(extracted)
    for html, text in extracted.collect():
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        blocks = [
            " ".join(unescape(re.sub("<br?>", " ", part)).split()) for part in parts
        ]
        assert text == "\n\n".join(filter(None, blocks))


def test_edge_case_pages(spark, sample_model):
    long_blocks = [generate_text(seed, 30) + "." for seed in range(3000)]
    cases = {
        None: "",
        "": "",
        "<nav><a href=x>Only a menu</a></nav>": "",
        f"<article><h1>Long</h1><p>{'<p>'.join(long_blocks)}": "\n\n".join(
            ["Long", *long_blocks]
        ),
        f"{'<div>' * 3000}<article><h1>Deep</h1><p>Down here.": "Deep\n\nDown here.",
    }
    pages = with_conflicting_columns(
        create_small_dataframe(
            spark, [(html,) for html in [*cases, *cases]], "html string"
        )
    )
    actual = pages.select(extract_main_text(pages, sample_model)).collect()
    assert [text for (text,) in actual] == 2 * list(cases.values())
    assert pages.limit(0).select(extract_main_text(pages, sample_model)).collect() == []


def test_model_trained_without_labels_extracts_empty_text(spark):
    pages = create_small_dataframe(
        spark, [("<p>Some text.", None)], "html string, text string"
    )
    assert (
        pages.select(extract_main_text(pages, train_extractor(pages))).first()[0] == ""
    )
