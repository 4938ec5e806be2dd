"""The main text of web pages, found with a tree-structured graphical model.

Every block of a page is either part of the article or not. What a block looks like (its tag
and names, how long its text is, how much of it is links) speaks for one or the other, and so
does the label of the block around it. Messages passed from the leaves up and from the root
down combine both into the exact probability of each block. All weights are learned from
labelled pages by maximum likelihood, with the same message passing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import exp, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitledger.llm.page_examples import example_pages
from orbitledger.llm.page_tree import Block, Page, parse_page

Pair = tuple[float, float]


def signs_of(block: Block) -> list[str]:
    """What the model looks at in one block."""
    signs = ["any", f"tag {block.tag}", f"within {block.section}", *(f"name {n}" for n in block.names())]
    if block.chars:
        signs.append(f"length {min(block.chars, 2000).bit_length()}")
        signs.append(f"links {round(3 * block.linked / block.chars)}")
        signs.append("sentences" if block.stops else "no sentence")
    return signs


def _log_sum(a: float, b: float) -> float:
    high, low = (a, b) if a > b else (b, a)
    return high + log1p(exp(low - high))


@dataclass
class MainTextModel:
    """Log odds of each sign, and how well labels of a block and the one inside it go together."""

    signs: dict[str, float]
    together: tuple[Pair, Pair]  # [label outside][label inside]

    def beliefs(self, page: Page) -> tuple[list[float], list[list[float]]]:
        """Probability of each block to be main text, and the expected label pairs of the page."""
        blocks, get, t = page.blocks, self.signs.get, self.together
        own = [[0.0, sum(get(s, 0.0) for s in signs_of(b))] for b in blocks]
        sent: list[Pair] = [(0.0, 0.0)] * len(blocks)
        for n in range(len(blocks) - 1, 0, -1):  # children come after their parents
            no, yes = own[n]
            up = (_log_sum(no + t[0][0], yes + t[0][1]), _log_sum(no + t[1][0], yes + t[1][1]))
            sent[n] = up
            parent = own[blocks[n].parent]
            parent[0] += up[0]
            parent[1] += up[1]
        pairs = [[0.0, 0.0], [0.0, 0.0]]
        chance = [0.0] * len(blocks)
        # From here on ``own`` also holds what comes from above, so it is the full belief.
        for n, block in enumerate(blocks):
            if n:
                outside = [own[block.parent][k] - sent[n][k] for k in (0, 1)]
                joint = [[outside[k] + t[k][j] + own[n][j] for j in (0, 1)] for k in (0, 1)]
                own[n] = [_log_sum(joint[0][j], joint[1][j]) for j in (0, 1)]
                total = _log_sum(*own[n])
                for k in (0, 1):
                    for j in (0, 1):
                        pairs[k][j] += exp(joint[k][j] - total)
            chance[n] = exp(own[n][1] - _log_sum(*own[n]))
        return chance, pairs

    def extract(self, html: str, threshold: float = 0.5) -> str:
        page = parse_page(html)
        return page.text_of([c >= threshold for c in self.beliefs(page)[0]])


def _labels(page: Page) -> list[int]:
    """Labels given by ``data-main``, passed on to the blocks inside."""
    labels: list[int] = []
    for block in page.blocks:
        given = block.attributes.get("data-main")
        labels.append(int(given) if given in ("0", "1") else labels[block.parent] if block.parent >= 0 else 0)
    return labels


def fit_main_text(pages: Sequence[str] | None = None, steps: int = 60, rate: float = 0.3, penalty: float = 0.02) -> MainTextModel:
    """Learn from pages whose blocks are marked ``data-main="1"`` or ``"0"`` (default: the built-in examples)."""
    parsed = [parse_page(html) for html in (example_pages() if pages is None else pages)]
    labels = [_labels(page) for page in parsed]
    names = sorted({s for page in parsed for b in page.blocks for s in signs_of(b)})
    place = {s: n for n, s in enumerate(names)}
    rows = [[[place[s] for s in signs_of(b)] for b in page.blocks] for page in parsed]
    weights = np.zeros(len(names) + 4)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        gradient = -penalty * weights
        model = _model(names, weights)
        for page, known, signs in zip(parsed, labels, rows):
            chance, pairs = model.beliefs(page)
            for wanted, believed, at in zip(known, chance, signs):
                gradient[at] += wanted - believed
            seen = np.zeros((2, 2))
            for n in range(1, len(known)):
                seen[known[page.blocks[n].parent], known[n]] += 1
            gradient[-4:] += (seen - np.array(pairs)).ravel()
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient**2 - second)
        weights += rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return _model(names, weights)


def _model(names: list[str], weights: np.ndarray) -> MainTextModel:
    a, b, c, d = weights[-4:].tolist()
    return MainTextModel(dict(zip(names, weights.tolist())), ((a, b), (c, d)))


def main_text(html: Column, model: MainTextModel) -> Column:
    """The main text of a whole page; empty for a null page or one without an article."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([model.extract(h) if h else "" for h in batch.to_pylist()], pa.string())

    return F.arrow_udf(run, "string")(html)


def extract_pages(pages: DataFrame, model: MainTextModel) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page row; repeated rows are extracted each."""
    return pages.select("page_id", "url", main_text(F.col("html"), model).alias("text"))
