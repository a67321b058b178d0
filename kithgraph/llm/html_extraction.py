"""Extract the main text of web pages with a graphical model over each page's DOM tree.

Each node is classified as boilerplate, content or frame (a wrapper around the content). Node features
come from its tag, attributes and descendant text. Parent-child potentials let a short line inherit
the label of its article, and a long comment that of its thread. A text block is kept if its marginal
probability of being content exceeds 0.5.
"""

from __future__ import annotations

from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.batches import make_arrow_udf, to_python_strings, sanitize_text
from kithgraph.llm.dom import ARTICLE_HINT, TAG_IDS, DomForest
from kithgraph.llm.training import SampleLimits, sample_labelled_docs
from kithgraph.llm.tree_model import TreeModel, TreeBatch

_STATES = _BOILERPLATE, _CONTENT, _FRAME = range(3)

_VALUES_PER_FEATURE = 256
_FEATURES, _EDGE_KINDS = 16, 10
_MAX_PROSE_LEVEL = 4
_ROOT_PROSE_FEATURE_ID = 8 * _VALUES_PER_FEATURE + _MAX_PROSE_LEVEL * 3 + 2
# Tags that semantically mark boilerplate, the article itself, and its paragraphs.
_BOILERPLATE_TAG_IDS = [
    TAG_IDS[tag] for tag in "aside dialog footer form header menu nav".split()
]
_ARTICLE_TAG_IDS = [TAG_IDS[tag] for tag in ("article", "main")]
_PARAGRAPH_TAG_IDS = [
    TAG_IDS[tag] for tag in ("#text", "p", "pre", "blockquote", "h2", "h3")
]


def _bucketize_by_page_max(
    forest: DomForest, values: np.ndarray, bins: list[float]
) -> np.ndarray:
    """Normalize each node's value by its page maximum and return its bucket index in ``bins``."""
    return np.digitize(values / np.maximum(forest.page_maxima(values), 1e-9), bins)


def _prose_levels(
    forest: DomForest, prose_chars: np.ndarray, in_boilerplate: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two measures of the amount of prose per node, from 0 to ``_MAX_PROSE_LEVEL``.

    The first covers the node's direct paragraph children and the second its whole subtree. Text in
    boilerplate sections is heavily downweighted in the first and excluded from the second.
    """
    is_paragraph = np.isin(forest.tags, _PARAGRAPH_TAG_IDS)
    bins = [1e-9, 0.2, 0.6, 1]
    direct = np.bincount(forest.parents, prose_chars * is_paragraph, len(prose_chars))
    direct *= np.where(in_boilerplate, 0.01, 1) * ~is_paragraph
    subtree = forest.subtree_sums(prose_chars * (forest.is_text & ~in_boilerplate))
    return _bucketize_by_page_max(forest, direct, bins), _bucketize_by_page_max(
        forest, subtree, bins
    )


def _extract_node_features(forest: DomForest) -> TreeBatch:
    """Compute each node's features: low-cardinality categoricals and their feature crosses."""
    parents = forest.parents
    tags = forest.tags
    is_text = forest.is_text
    is_headline = tags == TAG_IDS["h1"]
    is_article = np.isin(tags, _ARTICLE_TAG_IDS)
    text_lengths = np.fromiter(map(len, forest.texts), np.int64, len(tags))
    node_counts = (text_lengths, forest.link_chars, is_text, is_headline, is_article)
    chars, link_chars, blocks, headlines, articles = map(
        forest.subtree_sums, node_counts
    )
    link_density = np.digitize(link_chars / np.maximum(chars, 1), [0.01, 0.2, 0.5, 0.8])

    has_headline = headlines > 0
    is_paragraph = np.isin(tags, _PARAGRAPH_TAG_IDS)
    is_boilerplate = (forest.hints > ARTICLE_HINT) | np.isin(tags, _BOILERPLATE_TAG_IDS)
    in_boilerplate = forest.inherited(
        is_boilerplate & ~has_headline & (tags != TAG_IDS["body"])
    )
    role = np.where(is_boilerplate, 2, (forest.hints == ARTICLE_HINT) | is_article)
    direct_prose, subtree_prose = _prose_levels(
        forest, chars - link_chars, in_boilerplate
    )
    has_max_prose = forest.subtree_sums(direct_prose == _MAX_PROSE_LEVEL) > 0

    node_ids = np.arange(len(tags))
    headline_id = forest.page_maxima(np.where(is_headline, node_ids, -1))
    relative_position = np.select(
        [has_headline, headline_id < 0, node_ids < headline_id], [0, 1, 2], 3
    )
    article_presence = np.where(articles > 0, 2, forest.page_maxima(articles) > 0)
    features = [
        tags,
        tags * 2 + has_headline,
        tags * 5 + link_density,
        forest.hints * 2 + has_headline,
        link_density * 2 + is_text,
        np.digitize(chars, [1, 12, 30, 80, 200, 600]) * 2 + is_text,
        np.digitize(blocks, [1, 2, 4, 8]) * 2 + is_text,
        _bucketize_by_page_max(forest, chars - link_chars, [0.1, 0.3, 0.6, 0.9]) * 2
        + is_text,
        subtree_prose * 3 + np.where(forest.depths == 0, 2, is_text),
        direct_prose * 3 + role,
        (role * 2 + has_headline) * 2 + has_max_prose,
        (relative_position * 2 + has_max_prose) * 2 + is_text,
        (article_presence * 2 + has_max_prose) * 2 + is_text,
        (direct_prose[parents] == _MAX_PROSE_LEVEL) * 2 + is_paragraph,
        np.where(is_text, tags[parents], 0),
        (role * 2 + in_boilerplate) * 2 + is_text,
    ]
    ids = np.array(features) + _VALUES_PER_FEATURE * np.arange(_FEATURES)[:, None]

    # Parent-child coupling depends on the node type: a header, for example, may be part of an article.
    is_header = tags == TAG_IDS["header"]
    edge_masks = [
        is_text,
        (role == 0) & (link_density > 2),
        (role == 0) & is_paragraph,
        is_header,
    ]
    return TreeBatch(
        parents,
        forest.levels,
        ids,
        np.select(edge_masks, range(4), 4 + role * 2 + has_max_prose),
    )


def _label_nodes(forest: DomForest, texts: list[str]) -> np.ndarray:
    """Derive a training label for each node from the reference ``texts``.

    Nodes on a path from the deepest container of all reference lines down to one of those lines
    are content. That container's ancestors are frame, and all other nodes are boilerplate.
    """
    is_match = np.zeros(len(forest.texts), bool)
    for (start, end), text in zip(pairwise(forest.offsets), texts):
        lines = {" ".join(line.split()) for line in text.split("\n")} - {""}
        is_match[start:end] = [block in lines for block in forest.texts[start:end]]
    match_counts = forest.subtree_sums(is_match)
    has_all_matches = match_counts == forest.page_maxima(match_counts)
    states = np.where(match_counts > 0, _CONTENT, _BOILERPLATE)
    is_container = (
        has_all_matches
        & (match_counts > 0)
        & (forest.depths > 0)
        & ~np.isin(forest.tags, _PARAGRAPH_TAG_IDS)
    )
    states[forest.parents[is_container]] = _FRAME
    return states


def fit_extractor(
    labelled_pages: DataFrame,
    limits: SampleLimits = SampleLimits(2000, 16 << 20),
    steps: int = 120,
) -> TreeModel:
    """Train the extractor on a sample of ``page_id, html, text`` rows, capped by ``limits``.

    ``text`` is the page's main text, one line per block. Raises ``ValueError`` if the sample is empty.
    """
    pages = labelled_pages.select(
        F.col("page_id").alias("doc_id"),
        sanitize_text("html").alias("html"),
        sanitize_text().alias("text"),
    )
    sample = sample_labelled_docs(
        pages, pages.select("doc_id").distinct(), limits
    ).toArrow()
    if not len(sample):
        raise ValueError("there are no labelled pages")
    forest = DomForest.parse(to_python_strings(sample["html"]))
    trees = _extract_node_features(forest)
    num_states = len(_STATES)
    weights = np.zeros((num_states, _FEATURES * _VALUES_PER_FEATURE))
    model = TreeModel(weights, np.zeros((num_states, num_states, _EDGE_KINDS)))
    states = _label_nodes(forest, to_python_strings(sample["text"]))
    model.train(trees, states, steps, penalty=0.3)
    # Add a strong prior that a page with prose outside its menus, footers, etc. has some content.
    model.weights[_BOILERPLATE, _ROOT_PROSE_FEATURE_ID] -= 20
    return model


def extract_main_texts(model: TreeModel, pages: pa.Array) -> pa.Array:
    """Extract the main text of each page in an Arrow batch."""
    forest = DomForest.parse(to_python_strings(pages))
    probabilities, _ = model.marginals(_extract_node_features(forest))
    is_content = ((probabilities[_CONTENT] > 0.5) & forest.is_text).tolist()
    spans = (slice(start, end) for start, end in pairwise(forest.offsets))
    return pa.array(
        ["\n".join(compress(forest.texts[span], is_content[span])) for span in spans]
    )


def extract_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Return ``page_id, url, text`` for every row, in a single scan with no shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines; ``<br>`` also ends a block. Pages are parsed in full regardless of size or depth.
    Null or empty HTML, or a page with no content, gives an empty string. Duplicate rows and null
    ids or URLs pass through, extra columns are ignored, and empty input gives empty output.
    """
    extract_udf = make_arrow_udf(
        pages.sparkSession, lambda html: extract_main_texts(model, html), "string"
    )
    return pages.select(
        "page_id", "url", extract_udf(sanitize_text("html")).alias("text")
    )
