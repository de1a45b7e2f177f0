"""Main text of web pages, found by a linear-chain conditional random field over leaf blocks.

Each block of a page is labelled as article or clutter. Features are the tags around a block, the
names that authors gave them, and the shape of its text. The labels of neighbouring blocks depend on
each other, and the best sequence for the whole page is found by the Viterbi algorithm.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.dom import Block, leaf_blocks
from ledgerflow.llm.labelled_pages import labelled_page

TRAINING_PAGES = 800
STEPS = 120
PENALTY = 0.3
# Surroundings whose scores a task remembers.
MOST_KNOWN = 100_000


def around(block: Block) -> list[str]:
    """Features of where a block stands: the tags around it and the names that they bear."""
    return [f"in {tag}" for tag in block.tags] + [f"named {name}" for name in block.names] + [
        "any", f"tag {block.tag}"]


def shape(block: Block, first: bool, last: bool) -> list[str]:
    """Features of a block's text and of its place on the page."""
    text, size = block.text, len(block.text)
    links = 0 if not block.linked else 1 if block.linked < size / 2 else 2
    return [f"length {min(size.bit_length(), 9)}", f"links {links}", f"ends {text[-1] in '.!?:;…。'}", f"sign {'©' in text}",
            f"first {first}", f"last {last}"]


class Chain:
    """Weights of a two-label chain: one number a feature (in favour of article) and four transitions."""

    def __init__(self, weights: dict[str, float], moves: np.ndarray):
        self.weights, self.moves = weights, moves.tolist()
        self.known: dict[tuple, float] = {}

    def _around(self, block: Block) -> float:
        """The score of a block's surroundings, which a page's blocks and a site's pages share."""
        key = (block.tag, block.tags, block.names)
        if key not in self.known:
            if len(self.known) >= MOST_KNOWN:
                self.known.clear()
            self.known[key] = sum(self.weights.get(name, 0.0) for name in around(block))
        return self.known[key]

    def label(self, blocks: list[Block]) -> list[bool]:
        """The most probable labels of a page's blocks (Viterbi)."""
        (stay, enter), (leave, keep) = self.moves
        out, inside, back = 0.0, 0.0, []
        for at, block in enumerate(blocks):
            score = self._around(block) + sum(
                self.weights.get(name, 0.0) for name in shape(block, at == 0, at == len(blocks) - 1))
            back.append((inside + leave > out + stay, inside + keep > out + enter))
            out, inside = max(out + stay, inside + leave), max(out + enter, inside + keep) + score
        labels, now = [], inside > out
        for step in reversed(back):
            labels.append(now)
            now = step[now]
        return labels[::-1]


def train(pages: list[tuple[list[Block], list[bool]]], steps: int = STEPS, penalty: float = PENALTY) -> Chain:
    """Fit the chain to labelled pages by maximum likelihood with a quadratic penalty."""
    pages = [page for page in pages if page[0]]
    index: dict[str, int] = {}
    rows, columns, at = [], [], 0
    longest = max(len(blocks) for blocks, _ in pages)
    place = np.full((len(pages), longest), -1)
    for page, (blocks, _) in enumerate(pages):
        for k, block in enumerate(blocks):
            place[page, k] = at
            for name in around(block) + shape(block, k == 0, k == len(blocks) - 1):
                rows.append(at)
                columns.append(index.setdefault(name, len(index)))
            at += 1
    rows, columns = np.array(rows), np.array(columns)
    truth = np.concatenate([labels for _, labels in pages]).astype(float)
    there = place >= 0
    gold = np.where(there, truth[place], 0).astype(int)
    both = there[:, 1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (gold[:, :-1][both], gold[:, 1:][both]), 1)
    w, moves = np.zeros(len(index)), np.zeros((2, 2))
    means, squares = np.zeros(len(index) + 4), np.zeros(len(index) + 4)
    for step in range(1, steps + 1):
        score = np.bincount(rows, w[columns], minlength=at)
        local = np.zeros((*place.shape, 2))
        local[there, 1] = score[place[there]]
        forward, backward = np.zeros_like(local), np.zeros_like(local)
        forward[:, 0] = local[:, 0]
        for k in range(1, longest):
            step_in = np.logaddexp.reduce(forward[:, k - 1, :, None] + moves, axis=1) + local[:, k]
            forward[:, k] = np.where(there[:, k, None], step_in, forward[:, k - 1])
        for k in range(longest - 2, -1, -1):
            step_out = np.logaddexp.reduce(moves + (local[:, k + 1] + backward[:, k + 1])[:, None, :], axis=2)
            backward[:, k] = np.where(there[:, k + 1, None], step_out, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        inside = np.exp(forward[:, :, 1] + backward[:, :, 1] - total[:, None])
        error = np.zeros(at)
        error[place[there]] = inside[there]
        slope = np.bincount(columns, (truth - error)[rows], minlength=len(index)) - penalty * w
        pairs = np.exp(forward[:, :-1, :, None] + moves + (local[:, 1:] + backward[:, 1:])[:, :, None, :] - total[:, None, None, None])
        slope = np.concatenate([slope, (seen - pairs[both].sum(axis=0) - penalty * moves).ravel()])
        means = 0.9 * means + 0.1 * slope
        squares = 0.99 * squares + 0.01 * slope ** 2
        change = 0.1 * (means / (1 - 0.9 ** step)) / (np.sqrt(squares / (1 - 0.99 ** step)) + 1e-8)
        w, moves = w + change[:-4], moves + change[-4:].reshape(2, 2)
    return Chain({name: float(w[k]) for name, k in index.items()}, moves)


@lru_cache(maxsize=1)
def default_chain() -> Chain:
    """The chain trained on ``TRAINING_PAGES`` made-up labelled pages."""
    return train([labelled_page(seed) for seed in range(TRAINING_PAGES)])


def main_text(html: Column, chain: Chain) -> Column:
    """The article of each page: its blocks in page order, joined by a line feed; empty if there is none."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        found = []
        for page in pages:
            blocks = leaf_blocks(page)
            found.append("\n".join(block.text for block, kept in zip(blocks, chain.label(blocks)) if kept))
        return pd.Series(found, dtype=object)

    return extract(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Extract every page: ``page_id``, ``url``, ``text`` and ``n_chars`` (code points). Null html gives an empty text."""
    found = pages.select("page_id", "url", main_text(F.col("html"), default_chain()).alias("text"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
