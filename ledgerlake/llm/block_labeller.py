"""Main text of web pages: a bidirectional LSTM in numpy labels every block of a page.

A block is described by the hashed names on its tag path, its hashed words and a few figures.  The
network reads the blocks of a page in both directions, so each label depends on the whole page.
It is trained on TRAINING_PAGES made-up pages of many layouts, which takes a few seconds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.html_blocks import Block, text_blocks
from ledgerlake.llm.sample_pages import SamplePages

PATH_SLOTS, WORD_SLOTS, FIGURES = 256, 64, 6
INPUTS = PATH_SLOTS + WORD_SLOTS + FIGURES
HIDDEN = 16
TRAINING_PAGES, PASSES, PAGES_AT_ONCE = 1500, 4, 32
# Blocks, with padding, that are read at once.
BLOCKS_AT_ONCE = 8192
KNOWN_WORDS = 100_000


class WordSlots(dict):
    """Slot of each word, remembered for the first KNOWN_WORDS words of a task."""

    def __missing__(self, word: str) -> int:
        slot = crc32(word.encode("utf-8", "replace")) % WORD_SLOTS
        if len(self) < KNOWN_WORDS:
            self[word] = slot
        return slot


def describe(blocks: list[Block], slots: WordSlots) -> np.ndarray:
    """One row of inputs for each block."""
    rows = np.zeros((len(blocks), INPUTS), np.float32)
    for i, b in enumerate(blocks):
        rows[i, [crc32(name.encode()) % PATH_SLOTS for name in b.path]] = 1
        words = b.text.lower().split()
        at = np.bincount([slots[w] for w in words], minlength=WORD_SLOTS)
        rows[i, PATH_SLOTS:PATH_SLOTS + WORD_SLOTS] = at / math.sqrt(len(words))
        rows[i, -FIGURES:] = (math.log1p(len(b.text)) / 5, b.link_share, b.text[-1] in ".?!", i / len(blocks), "©" in b.text, 1)
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _turned(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each page's steps in reverse; what follows its last step stays."""
    step = np.arange(len(rows))[:, None]
    return rows[np.where(step < sizes, sizes - 1 - step, step), np.arange(rows.shape[1])]


class BlockLabeller:
    """Weights of the network, and its training by Adam."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.weights = {"out": np.zeros(2 * HIDDEN + 1, np.float32)}
        for way in "fb":
            self.weights[way + "in"] = rng.normal(0, 0.08, (INPUTS, 4 * HIDDEN)).astype(np.float32)
            self.weights[way + "own"] = rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)).astype(np.float32)
        self.weights["out"][:-1] = rng.normal(0, 0.2, 2 * HIDDEN)

    def _read(self, way: str, inputs: np.ndarray, learning: bool) -> tuple[np.ndarray, list]:
        """States after each step and, if they are to be learned from, the gates that led to them."""
        steps, pages, _ = inputs.shape
        entering = inputs @ self.weights[way + "in"]
        state = cell = np.zeros((pages, HIDDEN), np.float32)
        states, kept = np.zeros((steps, pages, HIDDEN), np.float32), []
        for t in range(steps):
            z = entering[t] + state @ self.weights[way + "own"]
            gates, new = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
            let_in, keep, let_out = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
            before, cell = cell, keep * cell + let_in * new
            shown = np.tanh(cell)
            if learning:
                kept.append((state, before, let_in, keep, let_out, new, shown))
            state = states[t] = let_out * shown
        return states, kept

    def _learn(self, way: str, inputs: np.ndarray, kept: list, blame: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients by going back through the steps; blame is the loss's gradient at each state."""
        own, entering = np.zeros_like(self.weights[way + "own"]), np.zeros((*inputs.shape[:2], 4 * HIDDEN), np.float32)
        d_state = d_cell = np.zeros_like(blame[0])
        for t in range(len(kept) - 1, -1, -1):
            state, before, let_in, keep, let_out, new, shown = kept[t]
            d_state = d_state + blame[t]
            d_cell = d_cell + d_state * let_out * (1 - shown**2)
            entering[t] = np.concatenate((d_cell * new * let_in * (1 - let_in), d_cell * before * keep * (1 - keep),
                                          d_state * shown * let_out * (1 - let_out), d_cell * let_in * (1 - new**2)), axis=1)
            own += state.T @ entering[t]
            d_state, d_cell = entering[t] @ self.weights[way + "own"].T, d_cell * keep
        return {way + "own": own, way + "in": np.tensordot(inputs, entering, ((0, 1), (0, 1)))}

    def _run(self, pages: list[np.ndarray], learning: bool = True) -> tuple:
        sizes = np.array([len(p) for p in pages])
        inputs = np.zeros((sizes.max(), len(pages), INPUTS), np.float32)
        for i, p in enumerate(pages):
            inputs[:len(p), i] = p
        back = _turned(inputs, sizes)
        (ahead, kept_f), (behind, kept_b) = self._read("f", inputs, learning), self._read("b", back, learning)
        states = np.concatenate((ahead, _turned(behind, sizes)), axis=2)
        return sizes, inputs, back, kept_f, kept_b, states, _sigmoid(states @ self.weights["out"][:-1] + self.weights["out"][-1])

    def chances(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Chance of each block to be main text, page by page; pages of like length run together."""
        found: list[np.ndarray] = [np.zeros(0, np.float32)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: len(pages[i]))
        while order:
            # The longest page sets the size of all that run with it, so long pages run in small company or alone.
            some = order[-max(1, min(PAGES_AT_ONCE, BLOCKS_AT_ONCE // len(pages[order[-1]]))):]
            del order[-len(some):]
            chance = self._run([pages[i] for i in some], learning=False)[-1]
            for at, i in enumerate(some):
                found[i] = chance[:len(pages[i]), at]
        return found

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], passes: int = PASSES, rate: float = 0.01) -> BlockLabeller:
        rng = np.random.default_rng(1)
        mean, square = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        step = 0
        for _ in range(passes):
            order = rng.permutation(len(pages))
            for first in range(0, len(order), PAGES_AT_ONCE):
                some = order[first:first + PAGES_AT_ONCE]
                sizes, inputs, back, kept_f, kept_b, states, chance = self._run([pages[i] for i in some])
                error = np.zeros_like(chance)
                for at, i in enumerate(some):
                    error[:sizes[at], at] = (chance[:sizes[at], at] - labels[i]) / len(some)
                blame = error[..., None] * self.weights["out"][:-1]
                slopes = {"out": np.append(np.tensordot(error, states, ((0, 1), (0, 1))), error.sum())}
                slopes |= self._learn("f", inputs, kept_f, blame[..., :HIDDEN])
                slopes |= self._learn("b", back, kept_b, _turned(blame[..., HIDDEN:], sizes))
                step += 1
                for k, w in self.weights.items():
                    mean[k] += 0.1 * (slopes[k] - mean[k])
                    square[k] += 0.001 * (slopes[k] ** 2 - square[k])
                    w -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
        return self


def labelled_pages(seed: int, count: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Inputs and labels of made-up pages."""
    source, slots, pages, labels = SamplePages(seed), WordSlots(), [], []
    for _ in range(count):
        blocks = text_blocks(source.page())
        labels.append(np.array([b.text.startswith("@@") for b in blocks], np.float32))
        pages.append(describe([b._replace(text=b.text.removeprefix("@@") or ".") for b in blocks], slots))
    return pages, labels


def train_labeller(seed: int = 0, pages: int = TRAINING_PAGES) -> BlockLabeller:
    return BlockLabeller(seed).fit(*labelled_pages(seed, pages))


def main_texts(labeller: BlockLabeller, pages: list[str | None], slots: WordSlots) -> list[str]:
    blocks = [text_blocks(p) for p in pages]
    chances = labeller.chances([describe(b, slots) for b in blocks])
    return ["\n".join(b.text for b, c in zip(page, chance) if c > 0.5) for page, chance in zip(blocks, chances)]


def extract_main_text(pages: DataFrame, labeller: BlockLabeller, html: str = "html", to: str = "text") -> DataFrame:
    """pages with the main text of each: its blocks in page order, joined by a line break.

    Null and empty pages, and pages without main text, give an empty text.  A column named like the
    new one is replaced.
    """
    sent = pages.sparkSession.sparkContext.broadcast(labeller)

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        slots = WordSlots()
        for batch in batches:
            yield pd.Series([t for i in range(0, len(batch), 256)
                             for t in main_texts(sent.value, batch.iloc[i:i + 256].tolist(), slots)], dtype=object)

    return pages.withColumn(to, F.pandas_udf(extract, "string")(F.col(html)))
