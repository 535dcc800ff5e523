"""The main text of web pages, found by a recurrent labeller of text blocks.

A page is read as the sequence of its text blocks. Each block is described by
the tags above it, its words and its share of links; a bidirectional LSTM
reads the sequence and labels every block in view of the whole page. It learns
from page layouts composed at random from the building blocks of web pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from aroundtime.llm.textblocks import word_blocks
from aroundtime.sources.tables import read_table

# Elements that hold no text to read, that have no end, and that begin a new
# block of text.
HIDDEN = {"script", "style", "noscript", "template", "svg", "iframe"}
VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr",
}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "button", "caption", "center", "dd", "details", "dialog",
    "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
    "head", "header", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "option", "p", "pre", "section",
    "select", "summary", "table", "tbody", "td", "textarea", "tfoot", "th", "thead", "title", "tr", "ul",
}
# An element of these is closed by the next of its kind.
SELF_CLOSING = {"p", "li", "dd", "dt", "option", "td", "th", "tr"}


class Block(NamedTuple):
    path: tuple[str, ...]  # names of the open tags, and words of their class, id and role
    text: str
    linked: float  # share of the text inside links


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.blocks: list[Block] = []
        self.text: list[str] = []
        self.links = self.linked = self.hidden = 0

    def finish_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            path = tuple(dict.fromkeys(word for _, words in self.open for word in words))
            self.blocks.append(Block(path, text, min(1.0, self.linked / len(text))))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.finish_block()
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if tag in SELF_CLOSING or tag == "p":
            for place in range(len(self.open) - 1, -1, -1):
                if self.open[place][0] == tag:
                    self._close(place)
                if place < len(self.open) and self.open[place][0] in BLOCKS:
                    break
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        self.open.append((tag, (tag, *re.findall(r"[a-z]+", named))))
        self.links += tag == "a"
        self.hidden += tag in HIDDEN

    def _close(self, place: int) -> None:
        for tag, _ in self.open[place:]:
            self.links -= tag == "a"
            self.hidden -= tag in HIDDEN
        del self.open[place:]

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.finish_block()
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] == tag:
                self._close(place)
                break
            if self.open[place][0] in BLOCKS and tag not in BLOCKS:
                break  # a stray end tag does not close the blocks around it

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            if self.links:
                self.linked += len(data)


def text_blocks(html: str) -> list[Block]:
    """The blocks of text of a page, in order, with white space collapsed and
    character references decoded. Any text is accepted, however malformed."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.finish_block()
    return reader.blocks


PATH_SIZE, WORD_SIZE = 64, 16
INPUTS = PATH_SIZE + WORD_SIZE + 4
HIDDEN_SIZE = 24
STEPS = 16_384  # blocks that are labelled at once, padding included


def _signs(name: str) -> np.ndarray:
    """A fixed random vector for a tag or class name."""
    seed = [ord(c) for c in name[:64]]
    return np.random.default_rng(seed).choice([-1.0, 1.0], PATH_SIZE).astype(np.float32)


class Describer:
    """Turns blocks into input vectors; keeps the vectors of names it met."""

    def __init__(self) -> None:
        self.names: dict[str, np.ndarray] = {}
        self.paths: dict[tuple[str, ...], np.ndarray] = {}
        self.words = np.random.default_rng(3).normal(0, 1, (256, WORD_SIZE)).astype(np.float32)

    def path(self, names: tuple[str, ...]) -> np.ndarray:
        if names not in self.paths:
            if len(self.paths) > 100_000:
                self.names, self.paths = {}, {}
            own = [self.names.setdefault(n, _signs(n) if n not in self.names else self.names[n]) for n in names]
            self.paths[names] = np.sum(own, axis=0) / 4 if own else np.zeros(PATH_SIZE, np.float32)
        return self.paths[names]

    def __call__(self, blocks: Sequence[Block]) -> np.ndarray:
        out = np.zeros((len(blocks), INPUTS), dtype=np.float32)
        for part, words in word_blocks([b.text for b in blocks]):
            sums = np.zeros((len(words.hashes) + 1, WORD_SIZE), dtype=np.float64)
            np.cumsum(self.words[(words.hashes & np.uint64(255)).astype(np.int64)], axis=0, out=sums[1:])
            count = np.diff(words.first)
            mean = (sums[words.first[1:]] - sums[words.first[:-1]]) / np.maximum(count, 1)[:, None]
            out[part, PATH_SIZE : PATH_SIZE + WORD_SIZE] = mean
            out[part, -4] = np.log1p(count) / 3
        for i, block in enumerate(blocks):
            out[i, :PATH_SIZE] = self.path(block.path)
            out[i, -3:] = block.linked, block.text[-1] in ".!?:…。", 1
        return out


class Labeller:
    """A bidirectional LSTM with one output per block, in numpy."""

    def __init__(self, seed: int = 1) -> None:
        random = np.random.default_rng(seed)

        def weights(*shape: int) -> np.ndarray:
            return random.normal(0, 0.15, shape).astype(np.float32)

        self.weights = {
            side + part: weights(size, 4 * HIDDEN_SIZE)
            for side in ("forward ", "backward ")
            for part, size in (("input", INPUTS), ("state", HIDDEN_SIZE))
        }
        self.weights["output"] = weights(2 * HIDDEN_SIZE)
        self.weights["bias"] = np.zeros(1, dtype=np.float32)

    def _run(self, side: str, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        """States at each step of ``x`` (steps, pages, inputs), and what the
        gradient needs. Steps beyond a page's end leave its state at zero."""
        state = cell = np.zeros((x.shape[1], HIDDEN_SIZE), dtype=np.float32)
        given, saved, states = x @ self.weights[side + "input"], [], np.empty((*x.shape[:2], HIDDEN_SIZE), np.float32)
        for t in range(len(x)):
            gates = given[t] + state @ self.weights[side + "state"]
            gates[:, : 3 * HIDDEN_SIZE] = 1 / (1 + np.exp(-gates[:, : 3 * HIDDEN_SIZE]))
            gates[:, 3 * HIDDEN_SIZE :] = np.tanh(gates[:, 3 * HIDDEN_SIZE :])
            keep, write, show, new = np.split(gates, 4, axis=1)
            before = (state, cell)
            cell = (keep * cell + write * new) * mask[t]
            state = show * np.tanh(cell) * mask[t]
            saved.append((keep, write, show, new, *before, cell))
            states[t] = state
        return states, saved

    def logits(self, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, tuple]:
        forward = self._run("forward ", x, mask)
        backward = self._run("backward ", x[::-1], mask[::-1])
        both = np.concatenate((forward[0], backward[0][::-1]), axis=2)
        return both @ self.weights["output"] + self.weights["bias"], (both, forward[1], backward[1])

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over all blocks."""
        logits, (both, *saved) = self.logits(x, mask)
        error = ((1 / (1 + np.exp(-logits)) - labels) * mask[:, :, 0] / mask.sum()).astype(np.float32)
        out = {"output": np.einsum("tp,tph->h", error, both), "bias": np.array([error.sum()])}
        into = error[:, :, None] * self.weights["output"]
        sides = (("forward ", x, mask, into[:, :, :HIDDEN_SIZE]), ("backward ", x[::-1], mask[::-1], into[::-1, :, HIDDEN_SIZE:]))
        for (side, inputs, alive, error_in), steps in zip(sides, saved):
            given, recurrent = np.zeros_like(self.weights[side + "input"]), np.zeros_like(self.weights[side + "state"])
            to_state = to_cell = np.zeros((x.shape[1], HIDDEN_SIZE), dtype=np.float32)
            for t in range(len(x) - 1, -1, -1):
                keep, write, show, new, state, before, cell = steps[t]
                shown = np.tanh(cell)
                to_state = (to_state + error_in[t]) * alive[t]
                to_cell = (to_cell + to_state * show * (1 - shown**2)) * alive[t]
                gates = np.concatenate(
                    (
                        to_cell * before * keep * (1 - keep),
                        to_cell * new * write * (1 - write),
                        to_state * shown * show * (1 - show),
                        to_cell * write * (1 - new**2),
                    ),
                    axis=1,
                )
                given += inputs[t].T @ gates
                recurrent += state.T @ gates
                to_state, to_cell = gates @ self.weights[side + "state"].T, to_cell * keep
            out[side + "input"], out[side + "state"] = given, recurrent
        return out

    def label(self, pages: Sequence[np.ndarray]) -> list[np.ndarray]:
        """For each page whether its blocks are main text. Pages of about the
        same length are read together, as many as stay within ``STEPS`` once
        they are padded to the longest."""
        out: list[np.ndarray] = [np.zeros(0, dtype=bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        start = 0
        while start < len(order):
            end = start + 1
            while end < len(order) and (end + 1 - start) * len(pages[order[end]]) <= STEPS:
                end += 1
            rows, start = order[start:end], end
            logits, _ = self.logits(*padded([pages[i] for i in rows]))
            for k, i in enumerate(rows):
                out[i] = logits[: len(pages[i]), k] > 0
        return out


def padded(pages: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages as one array (steps, pages, inputs) and a mask of real steps."""
    steps = max(map(len, pages))
    x = np.zeros((steps, len(pages), pages[0].shape[1]), dtype=np.float32)
    mask = np.zeros((steps, len(pages), 1), dtype=np.float32)
    for k, page in enumerate(pages):
        x[: len(page), k], mask[: len(page), k] = page, 1
    return x, mask


# The parts that training pages are made of. Each entry: tags and class words
# that may enclose such a part, tags of its blocks, words in a block (least,
# most), blocks (least, most) and the usual share of links.
MAIN = {
    "around": ["article", "main", "div article", "div content", "div post body", "div entry content", "section story", "div", "div main text"],
    "blocks": ["p", "p", "p", "p", "p b", "h", "h", "li", "blockquote", "pre", "td", ""],
    "words": (1, 150), "count": (1, 25), "linked": 0.03,
}
OTHER = [
    {"around": ["nav", "ul menu", "div nav", "div navigation", "header nav", "div navbar", "div breadcrumb", "div"],
     "blocks": ["li a", "li a", "a"], "words": (1, 4), "count": (2, 12), "linked": 1.0},
    {"around": ["header", "div header", "div masthead", "div banner"],
     "blocks": ["h", "p", "div", "a"], "words": (1, 12), "count": (1, 3), "linked": 0.5},
    {"around": ["footer", "div footer", "div copyright", "footer legal"],
     "blocks": ["", "p", "li a", "small"], "words": (1, 30), "count": (1, 5), "linked": 0.3},
    {"around": ["aside", "div sidebar", "aside related", "div widget", "div related", "section recommended", "div share social"],
     "blocks": ["h", "p", "li a", "li", ""], "words": (1, 40), "count": (1, 8), "linked": 0.6},
    {"around": ["div ad", "div ads", "div advert", "div advertisement", "div sponsored promo", "aside ad", "section sponsor"],
     "blocks": ["", "p", "a"], "words": (1, 30), "count": (1, 2), "linked": 0.2},
    {"around": ["div cookie notice", "div consent", "div notice", "div alert", "dialog", "div modal popup", "div newsletter subscribe"],
     "blocks": ["", "p", "button"], "words": (2, 40), "count": (1, 3), "linked": 0.1},
    {"around": ["form", "form search", "form login", "div form", "form comment"],
     "blocks": ["label", "button", "p", "option", "textarea", "legend"], "words": (1, 15), "count": (1, 6), "linked": 0.0},
    {"around": ["section comments", "div comments", "div comment", "ol comment list", "div disqus thread", "div replies discussion"],
     "blocks": ["p", "div comment", "li comment", "h"], "words": (1, 80), "count": (1, 10), "linked": 0.05},
]


def _part(random: np.random.Generator, kind: dict, outside: tuple[str, ...]) -> list[Block]:
    around = tuple(random.choice(kind["around"]).split())
    blocks = []
    for _ in range(random.integers(kind["count"][0], kind["count"][1] + 1)):
        own = tuple(f"h{random.integers(1, 5)}" if t == "h" else t for t in random.choice(kind["blocks"]).split())
        least, most = kind["words"] if "h" != own[:1] else (1, 12)
        count = int(np.exp(random.uniform(np.log(least), np.log(most + 1))))
        words = ["".join(chr(97 + c) for c in random.integers(0, 26, random.integers(1, 9))) for _ in range(count)]
        text = " ".join(words) + ("." if count > 4 and random.random() < 0.9 else "")
        linked = float("a" in own or random.random() < kind["linked"] / 4)
        blocks.append(Block(tuple(dict.fromkeys((*outside, *around, *own))), text, linked))
    return blocks


def training_page(random: np.random.Generator) -> tuple[list[Block], list[int]]:
    """A made-up page: its blocks, and which of them are main text (1)."""
    top = ("html", "body", *(("div",) if random.random() < 0.4 else ()))
    parts = [([Block(("html", "head", "title"), "Some words of a title", 0.0)], 0)]
    for _ in range(random.integers(0, 5)):
        parts.append((_part(random, OTHER[random.integers(0, len(OTHER) - 1)], top), 0))
    if random.random() < 0.97:
        main = _part(random, MAIN, top)
        inside = main[0].path[: len(top) + 1]
        cut = random.integers(0, len(main) + 1) if random.random() < 0.4 else len(main)
        parts.append((main[:cut], 1))
        if cut < len(main):  # something else within the article
            parts += [(_part(random, OTHER[random.integers(0, len(OTHER))], inside), 0), (main[cut:], 1)]
        if random.random() < 0.2:
            parts.append((_part(random, OTHER[-1], inside), 0))
    for _ in range(random.integers(0, 5)):
        parts.append((_part(random, OTHER[random.integers(0, len(OTHER))], top), 0))
    return [b for blocks, _ in parts for b in blocks], [label for blocks, label in parts for _ in blocks]


def train_labeller(pages: int = 2400, epochs: int = 5, batch: int = 32, seed: int = 2) -> Labeller:
    """A labeller trained on made-up pages with Adam; the same every time."""
    random, describe, model = np.random.default_rng(seed), Describer(), Labeller()
    examples = [training_page(random) for _ in range(pages)]
    vectors = [describe(blocks) for blocks, _ in examples]
    first = {k: np.zeros_like(w) for k, w in model.weights.items()}
    second = {k: np.zeros_like(w) for k, w in model.weights.items()}
    by_length = sorted(range(pages), key=lambda i: len(vectors[i]))
    groups = [by_length[i : i + batch] for i in range(0, pages, batch)]
    step, total = 0, epochs * len(groups)
    for _ in range(epochs):
        for g in random.permutation(len(groups)):
            x, mask = padded([vectors[i] for i in groups[g]])
            labels = np.zeros(mask.shape[:2], dtype=np.float32)
            for k, i in enumerate(groups[g]):
                labels[: len(vectors[i]), k] = examples[i][1]
            step += 1
            for name, gradient in model.gradients(x, mask, labels).items():
                first[name] = 0.9 * first[name] + 0.1 * gradient
                second[name] = 0.99 * second[name] + 0.01 * gradient**2
                change = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
                model.weights[name] -= (0.02 * (1 - step / (total + 1)) * change).astype(np.float32)
    return model


def extract_main_text(pages: DataFrame, model: Labeller) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages`` (page_id, url,
    html): the blocks labelled as main text, in page order, one to a line.

    The whole html is read. A null one counts as empty; a page without main
    text has the empty text.
    """

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        describe = Describer()
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch.iloc[start : start + 256]
                blocks = [text_blocks(html) for html in rows["html"].fillna("")]
                ends = np.cumsum([len(b) for b in blocks])
                vectors = np.split(describe([b for page in blocks for b in page]), ends[:-1])
                texts = [
                    "\n".join(b.text for b, main in zip(page, labels) if main)
                    for page, labels in zip(blocks, model.label(vectors))
                ]
                yield pd.DataFrame(
                    {"page_id": rows["page_id"], "url": rows["url"], "text": texts, "n_chars": [len(t) for t in texts]}
                )

    return pages.select("page_id", "url", "html").mapInPandas(run, "page_id long, url string, text string, n_chars long")


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_main_text(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]), train_labeller())
