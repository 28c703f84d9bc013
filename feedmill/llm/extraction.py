"""Extract the main text of web pages by labelling their text blocks with a minimum cut.

Logistic regression scores each block with the log odds that it is content, which become its source
or sink capacity. Consecutive and sibling blocks are connected by edges that cost more to cut the
closer the blocks are in the DOM tree. The minimum cut therefore keeps a one-word paragraph inside
an article and drops a well-written sentence inside a sidebar.

Crawl data is unlabelled, so training uses weak supervision: the classifier learns from blocks whose
markup implies a label, and generalizes to pages without such markup.
"""

from collections import Counter
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, length, xxhash64

from feedmill.llm.columns import apply_text_udf
from feedmill.llm.html_blocks import (
    BOILERPLATE,
    CONTENT,
    GROUPING_TAGS,
    NAMED_BOILERPLATE,
    UNMARKED,
    Block,
    parse_text_blocks,
)
from feedmill.llm.min_cut import solve_min_cut
from feedmill.llm.sampling import sample_bottom_k

# Initial feature weights. Training also applies L2 regularization towards these values.
PRIOR_WEIGHTS = {
    "constant": -2.5,
    "log_length": 0.6,
    "link_share": -4.0,
    "is_paragraph": 0.7,
    "is_headline": 3.0,
    "region_weight": 4.5,
    "sibling_link_share": -3.0,
}
PRIOR_STRENGTH = 0.02

# Markup-based adjustments to a block's log odds: for boilerplate, for the section with the
# strongest content label, and for the rest of a page that has such a section.
BOILERPLATE_LOG_ODDS = {BOILERPLATE: -30.0, NAMED_BOILERPLATE: -18.0}
CLEAREST_ODDS, OUTSIDE_ODDS = 3.5, -3.0

# Edge weights for consecutive blocks, by their distance in the DOM tree, and for
# non-consecutive siblings.
NEIGHBOUR_EDGE_WEIGHTS = (3.0, 2.5, 2.5, 1.0, 0.5)
DISTANT_TIE, SIBLING_TIE = 0.2, 1.0
CAPACITY_SCALE = 100

MAX_TRAINING_PAGES = 400
MAX_TRAINING_BLOCKS = 50_000


def fit_classifier(
    pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_blocks: int = MAX_TRAINING_BLOCKS,
) -> np.ndarray:
    """Fit feature weights on up to ``max_blocks`` labelled blocks from about ``max_pages`` pages.

    Pages are sampled by a hash of ``url``. Returns the prior weights if no blocks are labelled.
    """
    examples = apply_text_udf(
        lambda htmls: pa.array(
            map(_extract_training_examples, htmls), pa.list_(pa.list_(pa.float64()))
        ),
        "html",
        "array<array<double>>",
    )
    sample = sample_bottom_k(pages.select("url", "html"), xxhash64("url"), max_pages)
    rows = sample.select(explode(examples).alias("example"))
    rows = rows.orderBy(xxhash64("example")).limit(max_blocks).toArrow()["example"]
    training_data = (
        rows.combine_chunks().flatten().to_numpy().reshape(-1, len(PRIOR_WEIGHTS) + 1)
    )
    return _fit_logistic_regression(training_data[:, 1:], training_data[:, 0])


def extract_main_text(pages: DataFrame, weights: np.ndarray | None = None) -> DataFrame:
    """Add ``text`` (the full ``html``'s content blocks, joined by blank lines) and ``n_chars``.

    ``weights`` defaults to the result of ``fit_classifier`` on the same pages. Pages that are null,
    empty or have no content get an empty string. A block whose two labels cost the same is dropped.
    Pages are processed independently without a shuffle, so duplicate rows are preserved.
    """
    weights = fit_classifier(pages) if weights is None else weights

    def extract_batch(htmls: list[bytes]) -> pa.Array:
        texts = [
            extract_page_text(html.decode(errors="replace"), weights) for html in htmls
        ]
        return pa.array(texts, pa.string())

    extracted = pages.withColumn(
        "text", apply_text_udf(extract_batch, "html", "string")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(html: str, weights: np.ndarray) -> str:
    blocks = parse_text_blocks(html)
    if not blocks:
        return ""
    features = np.array(_extract_features(blocks))
    region_weights = features[:, list(PRIOR_WEIGHTS).index("region_weight")].tolist()
    log_odds = features @ weights + _compute_markup_log_odds(blocks, region_weights)
    edges = [
        (u, v, round(cost * CAPACITY_SCALE)) for u, v, cost in _build_edges(blocks)
    ]
    content_mask = solve_min_cut(
        np.rint(log_odds * CAPACITY_SCALE).astype(int).tolist(), edges
    )
    return "\n\n".join(
        block.text for block, is_content in zip(blocks, content_mask) if is_content
    )


def _compute_markup_log_odds(
    blocks: list[Block], region_weights: list[float]
) -> list[float]:
    """Return the markup-based adjustment to each block's log odds.

    A headline directly before the section with the strongest label counts as part of it.

    Sections labelled only as ``CONTENT`` often include comments. If the region with the most prose
    contains the headline, it is treated as the article and much smaller regions get no boost.
    """
    elements = [block.home for block in blocks]
    strongest_label = max(element.marking for element in elements)
    log_odds_by_label = {
        strongest_label: CLEAREST_ODDS if strongest_label > UNMARKED else 0.0
    } | BOILERPLATE_LOG_ODDS
    log_odds = [
        log_odds_by_label.get(element.marking, OUTSIDE_ODDS) for element in elements
    ]
    headline_indices = [
        i for i, element in enumerate(elements) if element.box_tag == "h1"
    ]
    headline_indices = [i for i in headline_indices if elements[i].marking >= UNMARKED]
    if all(elements[i].marking != strongest_label for i in headline_indices):
        for i in headline_indices:
            log_odds[i] = max(log_odds[i : i + 2])
    elif strongest_label == CONTENT and any(
        region_weights[i] == 1 for i in headline_indices
    ):
        return [
            score if weight > 0.5 else min(score, 0.0)
            for score, weight in zip(log_odds, region_weights)
        ]
    return log_odds


def _extract_features(blocks: list[Block]) -> list[list[float]]:
    """Return a feature vector for each block, in ``PRIOR_WEIGHTS`` order.

    A block's region is its enclosing container. The region weight is the larger of that container's
    prose length and its parent's discounted prose length, normalized by the page's largest region.
    """
    regions = [
        element.containers[element.box_tag not in GROUPING_TAGS :]
        for _, _, element in blocks
    ]
    prose_chars = Counter()
    sibling_link_chars = Counter()
    sibling_chars = Counter()
    for (text, link_chars, element), (region, *_) in zip(blocks, regions):
        sibling_link_chars[element.boxes[1]] += link_chars
        sibling_chars[element.boxes[1]] += len(text)
        if element.marking >= UNMARKED:
            prose_chars[region] += len(text) - link_chars
    max_prose_chars = max(prose_chars.values(), default=0) or 1
    return [
        [
            1.0,
            log(len(text) / 80),
            link_chars / len(text),
            float(element.box_tag in ("p", "pre", "blockquote")),
            float(element.box_tag == "h1"),
            max(prose_chars[region], 0.8 * prose_chars[parent_region])
            / max_prose_chars,
            sibling_link_chars[element.boxes[1]] / sibling_chars[element.boxes[1]],
        ]
        for (text, link_chars, element), (region, parent_region, *_) in zip(
            blocks, regions
        )
    ]


def _build_edges(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    last_child_by_parent: dict[int, int] = {}
    for i, (_, _, element) in enumerate(blocks):
        if i:
            prev_containers = blocks[i - 1].home.containers
            common_ancestors = (
                container
                for container in element.containers
                if container in prev_containers
            )
            distances = [
                element.containers.index(container) + prev_containers.index(container)
                for container in common_ancestors
            ]
            yield i - 1, i, (
                NEIGHBOUR_EDGE_WEIGHTS[min(distances)] if distances else DISTANT_TIE
            )
        prev_sibling = last_child_by_parent.get(element.boxes[1], i)
        if prev_sibling < i - 1:
            yield prev_sibling, i, SIBLING_TIE
        last_child_by_parent[element.boxes[1]] = i


def _extract_training_examples(html: bytes) -> list[list[float]]:
    """Return ``[label, *features]`` for each block whose markup implies a label."""
    blocks = parse_text_blocks(html.decode(errors="replace"))
    return [
        [float(block.home.marking > UNMARKED), *features]
        for block, features in zip(blocks, _extract_features(blocks))
        if block.home.marking != UNMARKED
    ]


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimize mean log loss, L2-regularized towards the prior, using a fixed Hessian bound."""
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    weights = prior.copy()
    n_samples = max(len(labels), 1)
    hessian_bound = features.T @ features / (4 * n_samples) + PRIOR_STRENGTH * np.eye(
        len(prior)
    )
    for _ in range(100):
        errors = 0.5 + 0.5 * np.tanh(features @ weights / 2) - labels
        gradient = features.T @ errors / n_samples + PRIOR_STRENGTH * (weights - prior)
        weights -= np.linalg.solve(hessian_bound, gradient)
    return weights
