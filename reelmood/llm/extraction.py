"""Extract the main text of web pages by maximum subsequence (Pasternack and Roth, 2009).

Words have positive scores and tags negative ones, with one weight per token kind fitted on labelled
pages. A linear scan finds the contiguous token span with the highest total score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.llm import page_tokens as kinds
from reelmood.llm.page_tokens import ARTICLE_EDGE, IN_ARTICLE, Tokens, tokenize_page
from reelmood.llm.staging import text_or_empty, unpack_row, pack_row

# Initial weights for fitting, per token kind: (outside, inside) an article element.
_INITIAL_WEIGHTS_BY_KIND = {
    kinds.WORD: (1.0, 2.0),
    kinds.LINK_WORD: (0.2, 1.0),
    kinds.SIGNED_WORD: (0.01, 0.005),
    kinds.HEADLINE_WORD: (3.0, 6.0),
    kinds.INLINE: (-0.05, -0.01),
    kinds.LINK: (-0.5, -0.1),
    kinds.PARAGRAPH: (-0.1, -0.02),
    kinds.ITEM: (-0.2, -0.05),
    kinds.CELL: (-0.2, -0.05),
    kinds.CONTAINER: (-8.0, -0.25),
    kinds.FURNITURE: (-0.5, -0.05),
    kinds.NAVIGATION: (-24.0, -0.1),
    kinds.LANDMARK: (-16.0, -16.0),
}
_ARTICLE_EDGE_WEIGHT = -256.0
INITIAL_WEIGHTS = (
    *(
        _INITIAL_WEIGHTS_BY_KIND[kind][inside]
        for inside in (0, 1)
        for kind in range(IN_ARTICLE)
    ),
    _ARTICLE_EDGE_WEIGHT,
)

_STEP_MULTIPLIERS = (1 / 2, 2, 1 / 8, 8, 1 / 64, 64)
_FITTING_STEPS = 16
_OVERSAMPLING_FACTOR = 16


def fit_weights(
    pages: DataFrame,
    label_column: str | None = None,
    html_column: str = "html",
    sample_size: int = 256,
    max_page_bytes: int = 100_000,
    initial: Sequence[float] = INITIAL_WEIGHTS,
) -> tuple[float, ...]:
    """Fit token weights on up to ``sample_size`` labelled pages of at most ``max_page_bytes`` each.

    ``label_column`` holds the ground-truth main text, one block per line. If it is omitted, each
    page's ``<article>`` or ``<main>`` element is used as the label. Such pages are trained on both
    with and without that markup, so the weights generalise to pages that lack it.

    Uses greedy coordinate descent: each step rescales the weight that most reduces the fraction of
    misclassified words, preserving its sign. Returns ``initial`` if there are no labelled pages.
    """
    page = F.make_valid_utf8(text_or_empty(html_column))
    label = F.col(label_column) if label_column else F.lit(None).cast("string")
    is_labelled = (
        label.isNotNull() if label_column else page.rlike(r"(?i)<(article|main)[\s>]")
    )
    # Downsample first so the total task output is only a small multiple of the sample size.
    page_hash = F.xxhash64(html_column)
    modulus = max(1, pages.count() // (_OVERSAMPLING_FACTOR * sample_size))
    sample = (
        pages.filter(
            (page_hash % modulus == 0)
            & (F.octet_length(page) <= max_page_bytes)
            & is_labelled
        )
        .select(page.alias("page"), label.alias("label"), page_hash.alias("lot"))
        .distinct()
        .orderBy("lot")
        .limit(sample_size)
    )
    examples = [
        example
        for row in sample.collect()
        for example in _build_examples(row.page, row.label)
    ]
    return tuple(_optimize_weights(examples, np.array(initial, float)).tolist())


def extract_main_text(
    pages: DataFrame, weights: Sequence[float], html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's highest-scoring span, one block per line.

    Character references are decoded, and whitespace within a block is collapsed. Null pages and
    pages without content give an empty string; malformed HTML is parsed on a best-effort basis.
    Ties go to the first span. Rows are processed independently without a shuffle, so duplicates
    and ids have no effect. An existing ``text`` column is replaced.
    """
    weight_array = np.array(weights, float)

    @F.arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page.as_py(), weight_array) for page in batch],
            pa.string(),
        )

    text = extract(F.make_valid_utf8(text_or_empty(html_column)))
    return unpack_row(pages.select(pack_row(), text.alias("text")), text=F.col("text"))


def extract_page_text(page: str, weights: np.ndarray) -> str:
    tokens, article_span = tokenize_page(page)
    start, end = find_max_subarray(
        weights[_mark_article_tokens(tokens, article_span)] * tokens.counts
    )
    return "\n".join(tokens.blocks(start, end)) if start < end else ""


def find_max_subarray(scores: np.ndarray) -> tuple[int, int]:
    """Return the ``(start, end)`` bounds of the maximum-sum subarray.

    The subarray ends where the prefix sum most exceeds its running minimum.
    """
    prefix_sums = np.concatenate([[0.0], scores]).cumsum()
    end = int((prefix_sums - np.minimum.accumulate(prefix_sums)).argmax())
    return end - int(prefix_sums[end::-1].argmin()), end


@dataclass(frozen=True)
class _LabelledPage:
    """A training example. ``gains`` is the cumulative count of content words minus other words."""

    kinds: np.ndarray
    counts: np.ndarray
    gains: np.ndarray
    n_content: int


def _mark_article_tokens(tokens: Tokens, article_span: range) -> np.ndarray:
    token_kinds = np.array(tokens.kinds)
    if article_span:
        token_kinds[article_span.start : article_span.stop] += IN_ARTICLE
        token_kinds[[article_span[0], article_span[-1]]] = ARTICLE_EDGE
    return token_kinds


def _build_examples(page: str, label: str | None) -> Iterator[_LabelledPage]:
    tokens, article_span = tokenize_page(page)
    if label is None and not article_span:
        return
    token_kinds = np.array(tokens.kinds)
    counts = np.array(tokens.counts)
    is_content = np.zeros(len(token_kinds), bool)
    is_content[
        list(article_span if label is None else _labelled_tokens(tokens, label))
    ] = True
    word_counts = counts * (token_kinds <= kinds.HEADLINE_WORD)
    gains = np.concatenate(
        [[0], np.where(is_content, word_counts, -word_counts)]
    ).cumsum()
    n_content = int(word_counts[is_content].sum())
    yield _LabelledPage(
        _mark_article_tokens(tokens, article_span), counts, gains, n_content
    )
    if article_span:
        unmarked_kinds = np.where(
            token_kinds == kinds.LANDMARK, kinds.CONTAINER, token_kinds
        )
        yield _LabelledPage(unmarked_kinds, counts, gains, n_content)


def _labelled_tokens(tokens: Tokens, label: str) -> Iterator[int]:
    label_lines = {" ".join(line.split()) for line in label.split("\n")}
    breaks = [-1, *(i for i, text in enumerate(tokens.texts) if text is None)]
    for prev_break, end in zip(breaks, [*breaks[1:], len(tokens.texts)]):
        if label_lines.intersection(tokens.blocks(prev_break + 1, end)):
            yield from range(prev_break + 1, end)


def _optimize_weights(
    examples: Sequence[_LabelledPage], weights: np.ndarray
) -> np.ndarray:
    observed_kinds = sorted(
        {kind for example in examples for kind in example.kinds.tolist()}
    )
    for _ in range(_FITTING_STEPS):
        if not _extraction_loss(examples, weights):
            break
        candidates = (
            np.where(np.arange(len(weights)) == kind, weights * factor, weights)
            for factor, kind in product(_STEP_MULTIPLIERS, observed_kinds)
        )
        best = min(
            [weights, *candidates],
            key=lambda candidate: _extraction_loss(examples, candidate),
        )
        if best is weights:
            break
        weights = best
    return weights


def _extraction_loss(examples: Iterable[_LabelledPage], weights: np.ndarray) -> float:
    """Sum each page's word error ratio, ``misclassified / (misclassified + content)``."""
    loss = 0.0
    for example in examples:
        start, end = find_max_subarray(weights[example.kinds] * example.counts)
        n_misclassified = example.n_content - (
            example.gains[end] - example.gains[start]
        )
        loss += n_misclassified / max(1, n_misclassified + example.n_content)
    return loss
