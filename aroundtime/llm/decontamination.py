"""Search for benchmark items in training documents.

The items form an inverted index with BM25 weights. Every passage of every
document is a query to it: block-max WAND finds all items that score above a
threshold while it skips those that can't. What it finds is verified by the
share of the item's question and of its answer that the document contains, or
by that of the whole item.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aroundtime.llm.textblocks import ngram_hashes, word_blocks
from aroundtime.sources.tables import read_table

PASSAGE = 96  # words; passages overlap by half
PART = 48  # words of an item that are indexed as one entry; they fit into one passage
SCORE = 0.6  # of the score that the entry itself would get
OVERLAP = 0.5  # of the question's and of the answer's word n-grams
WORDS = 5
# One changed word can spoil most n-grams of an answer of up to this many words,
# so its single words count too, where the document has them after the question.
SHORT = 13
WHOLE = 0.8  # of all the item's n-grams; it is then contained even without its answer
K1, B = 1.2, 0.75
BLOCK = 32  # postings with a common upper bound
REGIONS = 32  # of the entries, for a first test of whole passages
# Items in one index. The index is sent to every task, so a larger benchmark is
# searched slice by slice; document frequencies are those of the slice.
SLICE_ITEMS = 20_000


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's last sentence is its answer; an item of one sentence has none."""
    cut = [m.end() for m in re.finditer(r"[.?!:]\s+|\n", text.rstrip())]
    return (text[: cut[-1]], text[cut[-1] :]) if cut else (text, "")


class _Postings:
    """A term's entries in order, with the largest weight of each block."""

    __slots__ = ("entries", "weights", "most", "block_most", "at")

    def __init__(self, entries: list[int], weights: list[float]) -> None:
        self.entries, self.weights, self.most, self.at = entries, weights, max(weights), 0
        self.block_most = [max(weights[i : i + BLOCK]) for i in range(0, len(weights), BLOCK)]


class ItemIndex:
    """Inverted index of benchmark items (id and text)."""

    def __init__(self, ids: Sequence[int], texts: Sequence[str]) -> None:
        self.ids, self.owner, self.sides = list(ids), [], []
        entries: list[np.ndarray] = []
        for part, block in word_blocks(texts):
            for k, (a, b) in enumerate(zip(block.first[:-1], block.first[1:])):
                parts = np.array_split(block.hashes[a:b], -(-(b - a) // PART)) if b > a else []
                entries += parts
                self.owner += [part.start + k] * len(parts)
        for side in zip(*map(question_and_answer, texts)):
            words = []  # of each item
            for _, block in word_blocks(side):
                words += [block.hashes[a:b].copy() for a, b in zip(block.first[:-1], block.first[1:])]
            self.sides.append(words)
        self._weigh(entries)

    def _weigh(self, entries: list[np.ndarray]) -> None:
        counted = [np.unique(e, return_counts=True) for e in entries]
        together = np.concatenate([t for t, _ in counted]) if counted else np.zeros(0, np.uint64)
        self.terms, found = np.unique(together, return_counts=True)
        rarity = np.log(1 + (len(entries) - found + 0.5) / (found + 0.5))
        mean = np.mean([len(e) for e in entries]) if entries else 1
        postings: list[tuple[list, list]] = [([], []) for _ in self.terms]
        for i, (terms, times) in enumerate(counted):
            place = np.searchsorted(self.terms, terms)
            weight = rarity[place] * times * (K1 + 1) / (times + K1 * (1 - B + B * len(entries[i]) / mean))
            for t, w in zip(place.tolist(), (weight / weight.sum()).tolist()):
                postings[t][0].append(i)
                postings[t][1].append(w)
        self.postings = [_Postings(e, w) for e, w in postings]
        # Largest weight of each term in each region of the entries; the last
        # row is for words that no item has.
        self.width = width = max(1, -(-len(entries) // REGIONS))
        self.regions = np.zeros((len(self.terms) + 1, REGIONS), dtype=np.float32)
        for t, (own, weights) in enumerate(postings):
            np.maximum.at(self.regions[t], np.array(own) // width, weights)

    def promising(self, terms: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, np.ndarray, int]]:
        """Passages and regions of the index that may reach the threshold: the
        text a passage lies in, its distinct terms and the region. The words
        of text i are ``terms[first[i]:first[i + 1]]``."""
        step = PASSAGE // 2
        starts = [np.arange(a, max(a + 1, b - step), step) for a, b in zip(first[:-1], first[1:])]
        text = np.repeat(np.arange(len(starts)), [len(s) for s in starts])
        starts = np.concatenate(starts)
        none = len(self.terms)
        padded = np.concatenate((terms, np.full(PASSAGE, none)))
        for k in range(0, len(starts), 256):
            at = starts[k : k + 256, None] + np.arange(PASSAGE)
            rows = np.sort(np.where(at < first[text[k : k + 256] + 1][:, None], padded[at], none), axis=1)
            rows[:, 1:][rows[:, 1:] == rows[:, :-1]] = none
            for row, region in zip(*np.nonzero(self.regions[rows].sum(axis=1) >= SCORE - 1e-4)):
                distinct = rows[row]
                yield int(text[k + row]), distinct[self.regions[distinct, region] > 0], int(region)

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Term number of each word; the number of terms where it has none."""
        if not len(self.terms):
            return np.zeros(len(hashes), dtype=np.int64)
        place = np.searchsorted(self.terms, hashes)
        place[place == len(self.terms)] = 0
        return np.where(self.terms[place] == hashes, place, len(self.terms))

    def search(self, terms: Iterable[int], least: float, start: int = 0, end: int | None = None) -> list[int]:
        """All entries from ``start`` up to ``end`` that score at least
        ``least`` for these distinct terms."""
        end = len(self.owner) if end is None else end
        lists = [self.postings[t] for t in terms]
        for p in lists:
            p.at = bisect_left(p.entries, start)
        lists = [p for p in lists if p.at < len(p.entries) and p.entries[p.at] < end]
        found = []
        while lists:
            lists.sort(key=lambda p: p.entries[p.at])
            bound, pivot = 0.0, None
            for k, p in enumerate(lists):
                bound += p.most
                if bound >= least:
                    pivot = k
                    break
            if pivot is None:
                break
            entry = lists[pivot].entries[lists[pivot].at]
            while pivot + 1 < len(lists) and lists[pivot + 1].entries[lists[pivot + 1].at] == entry:
                pivot += 1
            # The blocks in which the pivot lies bound its score more closely.
            block_bound, following = 0.0, None if pivot + 1 == len(lists) else lists[pivot + 1].entries[lists[pivot + 1].at]
            for p in lists[: pivot + 1]:
                at = p.at
                while at // BLOCK < len(p.block_most) - 1 and p.entries[(at // BLOCK + 1) * BLOCK - 1] < entry:
                    at = (at // BLOCK + 1) * BLOCK
                block_bound += p.block_most[at // BLOCK]
                after = p.entries[min(len(p.entries), (at // BLOCK + 1) * BLOCK) - 1] + 1
                following = after if following is None else min(following, after)
            if block_bound < least:
                target = max(entry + 1, following)
            else:
                score = 0.0
                for p in lists[: pivot + 1]:
                    p.at = bisect_left(p.entries, entry, p.at)
                    if p.at < len(p.entries) and p.entries[p.at] == entry:
                        score += p.weights[p.at]
                if score >= least:
                    found.append(entry)
                target = entry + 1
            for p in lists[: pivot + 1]:
                p.at = bisect_left(p.entries, target, p.at)
            lists = [p for p in lists if p.at < len(p.entries) and p.entries[p.at] < end]
        return found

    def verified(self, entries: Iterable[int], hashes: np.ndarray) -> Iterator[tuple[int, float, float]]:
        """Of the items behind ``entries`` those that the words of a document
        contain, with the shares of question and answer found."""
        own: dict[int, np.ndarray] = {}

        def share(words: np.ndarray) -> float:
            n = min(WORDS, len(words))
            if not n:
                return 1.0
            if n not in own:
                own[n] = ngram_hashes(hashes, n)
            return float(np.isin(np.unique(ngram_hashes(words, n)), own[n]).mean())

        for item in sorted({self.owner[e] for e in entries}):
            words = [side[item] for side in self.sides]
            question, answer = map(share, words)
            if question >= OVERLAP > answer and len(words[1]) <= SHORT:
                answer = max(answer, words_after(*words, hashes))
            if min(question, answer) >= OVERLAP or share(np.concatenate(words)) >= WHOLE:
                yield self.ids[item], question, answer


def words_after(question: np.ndarray, answer: np.ndarray, document: np.ndarray) -> float:
    """Largest share of the answer's words that stand where the answer would,
    judging by an n-gram of the question in the document."""
    n = min(WORDS, len(question))
    if not n:
        return 0.0
    grams, places = np.unique(ngram_hashes(question, n), return_index=True)
    found = ngram_hashes(document, n)
    at = np.minimum(np.searchsorted(grams, found), len(grams) - 1)
    met = np.flatnonzero(grams[at] == found)
    starts = np.unique(met - places[at[met]] + len(question))
    near = (document[max(0, a - 1) : max(0, a + len(answer) + 1)] for a in starts)
    return max((float(np.isin(answer, words).mean()) for words in near), default=0.0)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Columns: doc_id, item_id, question_overlap and answer_overlap (shares of
    the item's five-word runs found in the document, for a short answer also
    of its words after the question; 1 for a part without words). ``docs`` has doc_id and text, ``items`` item_id and text; null
    texts and items without words match nothing. A document without any leak
    has no row.
    """
    items = items.where("text is not null and item_id is not null").select("item_id", "text")
    slices = max(1, -(-items.count() // SLICE_ITEMS))
    found = None
    for k in range(slices):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(slices)) == k).orderBy("item_id", "text").toPandas()
        pairs = _search_slice(docs, ItemIndex(own["item_id"].tolist(), own["text"].tolist()))
        found = pairs if found is None else found.unionByName(pairs)
    return found


def _search_slice(docs: DataFrame, index: ItemIndex) -> DataFrame:

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, rows = batch["doc_id"].tolist(), []
            for part, block in word_blocks(batch["text"].fillna("").tolist()):
                found: dict[int, set[int]] = {}
                for text, terms, region in index.promising(index.lookup(block.hashes), block.first):
                    near = (region * index.width, (region + 1) * index.width)
                    found.setdefault(text, set()).update(index.search(terms.tolist(), SCORE - 1e-4, *near))
                for text, entries in found.items():
                    words = block.hashes[block.first[text] : block.first[text + 1]]
                    rows += [(ids[part.start + text], *leak) for leak in index.verified(entries, words)]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "question_overlap", "answer_overlap"])

    schema = "doc_id long, item_id long, question_overlap double, answer_overlap double"
    return docs.select("doc_id", "text").mapInPandas(run, schema)


def find_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return find_leaks(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]))
