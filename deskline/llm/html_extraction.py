"""Main-text extraction: a minimum cut separates a page's content blocks from its boilerplate."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, shiftrightunsigned, xxhash64

from deskline.llm.batches import Columns, flat_map_texts, with_text_metrics
from deskline.llm.expressions import sanitize_text
from deskline.llm.html_blocks import (
    CONTENT,
    FURNITURE,
    HEADER,
    Block,
    Element,
    PageParser,
)
from deskline.llm.logistic import fit_logistic
from deskline.llm.min_cut import solve_min_cut
from deskline.llm.texts import TextBuffer

# Tags that contain prose, sentence-ending punctuation, and phrases typical of legal and consent notices.
_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_SENTENCE_ENDS = ".!?…。"
_BOILERPLATE_NOTICE = re.compile(
    r"©|all rights reserved|uses? cookies|privacy policy|terms of (?:use|service)",
    re.IGNORECASE,
)
_MAX_NOTICE_CHARS = 300
_CAPACITY_SCALE = 100
_OVERSAMPLING = 4
# One-hot encoding of a block's markup context, used as the classifier's last three features.
_IN_ARTICLE = (1, 0, 0)
_BESIDE_ARTICLE = (0, 1, 0)
_IN_FURNITURE = (0, 0, 1)
_UNMARKED = (0, 0, 0)


@dataclass(frozen=True)
class BlockWeights:
    """Linear classifier weights for the log-odds that a block is content, followed by two smoothness penalties.

    The penalties apply when neighbouring blocks get different labels. The defaults suit general web pages and are the
    prior for :func:`train_block_weights`.
    """

    bias: float = -4.0
    log_length: float = 0.8
    link_share: float = -6.0
    prose_tag: float = 1.0
    headline: float = 2.0
    sentence_end: float = 0.7
    notice: float = -4.0
    in_article: float = 6.0
    beside_article: float = -5.0
    in_furniture: float = -16.0
    adjacency: float = 3.0
    same_parent: float = 1.0


def train_block_weights(
    pages: DataFrame,
    max_pages: int = 1000,
    prior_strength: float = 0.1,
    html_col: str = "html",
) -> BlockWeights:
    """Fit the classifier on at most ``max_pages`` distinct pages of a crawl, sampled by lowest hash.

    Labels come from pages whose markup identifies the main article. Each block yields one example with its context
    features and one without, so the classifier also learns to handle pages without such markup. ``prior_strength`` is
    the per-block regularization towards the default weights, which are returned if no page identifies an article.
    """

    def build_examples(_: pa.RecordBatch, texts: TextBuffer) -> Columns:
        features, labels = [], []
        for page in map(PageParser, texts.to_strings().to_pylist()):
            contexts = _context_features(page)
            if _IN_ARTICLE in contexts:
                for block, context in zip(page.blocks, contexts):
                    local_features = [
                        round(float(value), 1) for value in _local_features(block)
                    ]
                    features += [
                        [*local_features, *context],
                        [*local_features, *_UNMARKED],
                    ]
                    labels += [context == _IN_ARTICLE] * 2
        return {"features": features, "is_content": labels}

    sample = sample_by_lowest_hash(
        pages.select(sanitize_text(html_col).alias("text")), max_pages
    )
    labelled = flat_map_texts(
        sample, build_examples, "features array<double>, is_content boolean"
    )
    counts = sorted(
        labelled.groupBy("features").agg(count_if("is_content"), count("*")).collect()
    )
    if not counts:
        return BlockWeights()
    features, positives, totals = map(np.array, zip(*counts))
    prior = np.array(astuple(BlockWeights())[: features.shape[1]])
    return BlockWeights(
        *fit_logistic(
            features, positives, totals, prior, prior_strength * totals.sum()
        ).tolist()
    )


def extract_main_text(
    pages: DataFrame, weights: BlockWeights = BlockWeights(), html_col: str = "html"
) -> DataFrame:
    """Add or replace the ``text`` column with the result of :func:`extract_page_text` for each full page.

    Null or empty pages, and pages without content, yield an empty string. Rows are processed independently, so
    duplicates are preserved and there is no shuffle. There is no limit on page length or nesting depth.
    """

    def extract(texts: TextBuffer) -> Columns:
        return {
            "text": [
                extract_page_text(html, weights)
                for html in texts.to_strings().to_pylist()
            ]
        }

    return with_text_metrics(pages, html_col, extract, "text string")


def extract_page_text(html: str, weights: BlockWeights = BlockWeights()) -> str:
    """Return a page's content blocks in order, joined by spaces, with entities decoded and whitespace collapsed.

    Each block's log-odds is its edge capacity from the source (content) or to the sink (boilerplate). Smoothness edges
    connect consecutive blocks, with a capacity that decreases with tree distance, and non-adjacent siblings. As a
    result, a short line inside an article is kept and a long one inside a menu is dropped. Ties count as boilerplate.
    A page with no article markup and no likely content is treated as a short article.
    """
    page = PageParser(html)
    contexts = _context_features(page)
    is_content = _classify_blocks(page.blocks, contexts, weights)
    if not any(is_content):
        is_content = _classify_blocks(
            page.blocks,
            [_IN_ARTICLE if c == _UNMARKED else c for c in contexts],
            weights,
        )
    return " ".join(block.text for block, keep in zip(page.blocks, is_content) if keep)


def sample_by_lowest_hash(texts: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct texts, pre-filtering by hash to shuffle only a small multiple of that.

    A sort with a limit alone would send ``limit`` texts from every partition to a single task.
    """
    max_hash = _OVERSAMPLING * limit * 2**32 // max(texts.count(), 1)
    text_hash = shiftrightunsigned(xxhash64("text"), 32)
    return (
        texts.filter(text_hash <= max_hash)
        .distinct()
        .orderBy(text_hash, "text")
        .limit(limit)
    )


def _classify_blocks(
    blocks: list[Block], contexts: list[tuple[int, int, int]], weights: BlockWeights
) -> list[bool]:
    features = (
        (*_local_features(block), *context) for block, context in zip(blocks, contexts)
    )
    scores = [
        round(_CAPACITY_SCALE * sum(map(mul, values, vars(weights).values())))
        for values in features
    ]
    return solve_min_cut(scores, _smoothness_edges(blocks, weights))


def _local_features(block: Block) -> tuple[float, ...]:
    """Return a block's context-independent features, in :class:`BlockWeights` field order."""
    length = len(block.text)
    return (
        1,
        math.log(length),
        min(block.link_chars / length, 1),
        block.element.tag in _PROSE_TAGS,
        block.element.tag == "h1",
        block.text[-1] in _SENTENCE_ENDS,
        length <= _MAX_NOTICE_CHARS
        and _BOILERPLATE_NOTICE.search(block.text) is not None,
    )


def _context_features(page: PageParser) -> list[tuple[int, int, int]]:
    """Derive each block's context from its ancestors. If the article has no headline, the page's headlines are used."""
    article = _find_main_article(page)
    # Treat the article's ancestors as layout wrappers, even if they are forms or have a sidebar-like name.
    wrappers, element = set(), article
    while element:
        wrappers.add(element)
        element = element.parent
    flags = {None: 0}
    for element in page.elements:
        own_flags = (
            CONTENT * (element is article) if element in wrappers else element.marks
        )
        if own_flags & HEADER and not (flags[element.parent] | own_flags) & CONTENT:
            own_flags |= FURNITURE
        flags[element] = flags[element.parent] | own_flags
    headlines = [element for element in page.elements if element.tag == "h1"]
    if article and not any(flags[headline] & CONTENT for headline in headlines):
        flags |= {headline: flags[headline] | CONTENT for headline in headlines}
    default = _BESIDE_ARTICLE if article else _UNMARKED
    block_flags = (flags[block.element] for block in page.blocks)
    return [
        (
            _IN_FURNITURE
            if mask & FURNITURE
            else _IN_ARTICLE if mask & CONTENT else default
        )
        for mask in block_flags
    ]


def _find_main_article(page: PageParser) -> Element | None:
    """Return the innermost content element that holds most of the largest candidate's text, and its headline.

    Elements with a headline or outside all boilerplate take priority, because comments and teasers are often marked up
    as articles too.
    """
    chars = Counter()
    headlines = Counter()
    in_boilerplate = {None: False}
    for element in page.elements:
        in_boilerplate[element] = in_boilerplate[element.parent] or bool(
            element.marks & FURNITURE
        )
    for block in page.blocks:
        chars[block.element] += max(len(block.text) - block.link_chars, 0)
        headlines[block.element] += block.element.tag == "h1"
    for element in reversed(page.elements):
        if not element.marks & FURNITURE:
            chars[element.parent] += chars[element]
            headlines[element.parent] += headlines[element]

    def is_candidate(element: Element) -> bool:
        if element.marks & (FURNITURE | HEADER) and element.tag not in (
            "article",
            "main",
        ):
            return False
        return bool(chars[element]) and (
            element.tag == "main"
            or bool(headlines[element])
            or not in_boilerplate[element]
        )

    candidates = [
        element
        for element in page.elements
        if element.marks & CONTENT and is_candidate(element)
    ]
    if not candidates:
        return None
    best = max(candidates, key=chars.get)
    shortlist = (
        e
        for e in candidates
        if 2 * chars[e] > chars[best] and bool(headlines[e]) >= bool(headlines[best])
    )
    return max(shortlist, key=lambda element: (bool(headlines[element]), element.depth))


def _smoothness_edges(
    blocks: list[Block], weights: BlockWeights
) -> Iterator[tuple[int, int, int]]:
    last_child = {}
    for index, block in enumerate(blocks):
        if index:
            yield index - 1, index, round(
                _CAPACITY_SCALE * weights.adjacency / max(block.hops, 2)
            )
        sibling = last_child.get(block.element.parent, index - 1)
        if sibling < index - 1:
            yield sibling, index, round(_CAPACITY_SCALE * weights.same_parent)
        last_child[block.element.parent] = index
