"""Toxicity scores from a convolutional text classifier.

A word's vector is the sum of hashed embeddings of the word and its first
letters, so that unseen inflections of a known stem still count. Filters of
several widths run over the words, the maximum of each over the whole text is
kept, and a linear layer turns the maxima into a logit. The decision threshold
is calibrated for each language, which is recognised from the words too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from copy import deepcopy
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aroundtime.llm.sampling import held_out
from aroundtime.llm.textblocks import WordBlock, word_blocks
from aroundtime.sources.tables import read_table

TEXTS_TOGETHER = 4000  # labelled texts that train one copy of the network, about
BUCKETS = 1 << 15
SIZE = 16  # of a word vector
FILTERS = 16  # of each width
WIDTHS = (1, 2, 3)
PREFIXES = (4, 6)  # letters
BATCH = 64
TURNS = 3  # of training copies and averaging them
STEPS = 240  # batches in all turns, at least: few texts come round several times a turn
PIECE = 8192  # weights averaged together
LOGIT_STEP = 1 / 1024
FAMILIAR = 3  # texts that a word must stand in to get a vector
SUREST = 3.0  # largest start value of a word's tie to a label
TOXIC = 0.7  # score from which a text counts as toxic


def _buckets(block: WordBlock) -> np.ndarray:
    """Embedding rows of each word: its own and those of its prefixes."""
    hashes = [block.hashes, *(block.prefix_hashes(n) for n in PREFIXES)]
    mask = np.uint64(BUCKETS - 1)
    return np.stack([((h >> np.uint64(8 * k)) & mask).astype(np.int32) for k, h in enumerate(hashes)], axis=1)


@dataclass
class Classifier:
    """Network weights, language word weights and thresholds."""

    embedding: np.ndarray
    filters: list[np.ndarray]  # per width: (width, SIZE, FILTERS)
    offsets: np.ndarray  # (widths, FILTERS)
    output: np.ndarray
    bias: np.ndarray = field(default_factory=lambda: np.zeros(1, np.float32))
    language_words: np.ndarray = field(default_factory=lambda: np.zeros((BUCKETS, 1), np.float32))
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(1))

    def _trained(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, self.offsets, self.output, self.bias]

    def flat(self) -> np.ndarray:
        """All weights that training changes, in one row."""
        return np.concatenate([weights.ravel() for weights in self._trained()])

    def add(self, change: np.ndarray) -> None:
        """Add to each weight its number in ``change``, a row like ``flat``."""
        start = 0
        for weights in self._trained():
            weights += change[start : start + weights.size].reshape(weights.shape)
            start += weights.size

    def vectors(self, buckets: np.ndarray) -> np.ndarray:
        """The vector of each word."""
        return sum(self.embedding[rows] for rows in buckets.T)

    def responses(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Each width's filter responses at each word; ``vectors`` ends in
        zero rows, so that windows may run over the end."""
        count = len(vectors) - WIDTHS[-1] + 1
        for kernel, offset in zip(self.filters, self.offsets):
            yield sum(vectors[k : k + count] @ part for k, part in enumerate(kernel)) + offset

    def logits(self, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Logit of each text of a block; minus infinity without words."""
        out = np.full(len(first) - 1, -np.inf)
        filled = np.flatnonzero(np.diff(first))
        if not len(filled):
            return out
        # Zero rows after each text keep windows from reaching the next one.
        gap = WIDTHS[-1] - 1
        text = np.repeat(np.arange(len(filled)), np.diff(first)[filled])
        place = np.arange(len(buckets)) + text * gap
        vectors = np.zeros((len(buckets) + gap * len(filled), SIZE), dtype=np.float32)
        vectors[place] = self.vectors(buckets)
        starts = first[filled] - first[0]
        pooled = [np.maximum.reduceat(r[place], starts, axis=0) for r in self.responses(vectors)]
        out[filled] = np.maximum(np.concatenate(pooled, axis=1), 0) @ self.output + self.bias
        return out

    def languages(self, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The most likely language of each text, as an index."""
        sums = np.zeros((len(buckets) + 1, self.language_words.shape[1]))
        np.cumsum(self.language_words[buckets[:, 0]], axis=0, out=sums[1:])
        return (sums[first[1:]] - sums[first[:-1]]).argmax(axis=1)

    def scores(self, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 that pass ``TOXIC`` at the language's threshold."""
        shifted = self.logits(buckets, first) - self.thresholds[self.languages(buckets, first)]
        scores = 1 / (1 + np.exp(-np.clip(shifted + np.log(TOXIC / (1 - TOXIC)), -700, 700)))
        return np.where(np.diff(first) > 0, scores, 0.0)


def _step(model: Classifier, texts: Sequence[np.ndarray], labels: np.ndarray, speed: dict, rate: float) -> None:
    """One gradient step on a batch. Only the word windows that gave a maximum
    have a gradient, and so only their words' embeddings change."""
    gap = WIDTHS[-1] - 1  # zero rows after each text
    buckets = np.concatenate(texts)
    lengths = np.array([len(t) for t in texts])
    shift = np.arange(len(texts)) * gap
    ends = np.cumsum(lengths) + shift
    vectors = np.zeros((len(buckets) + gap * len(texts), SIZE), dtype=np.float32)
    vectors[np.arange(len(buckets)) + np.repeat(shift, lengths)] = model.vectors(buckets)
    pooled = np.zeros((len(texts), len(WIDTHS), FILTERS), dtype=np.float32)
    windows = []  # per width: first row under each text's maxima
    for w, response in enumerate(model.responses(vectors)):
        windows.append(np.stack([response[a:b].argmax(axis=0) + a for a, b in zip(ends - lengths, ends)]))
        pooled[:, w] = response[windows[w], np.arange(FILTERS)]
    flat = np.maximum(pooled, 0).reshape(len(texts), -1)
    error = (1 / (1 + np.exp(-(flat @ model.output + model.bias))) - labels) / len(texts)
    back = (error[:, None] * model.output).reshape(pooled.shape) * (pooled > 0)

    def descend(name: str, weights: np.ndarray, gradient: np.ndarray, rows=slice(None)) -> None:
        seen = speed.setdefault(name, np.zeros(weights.shape, dtype=np.float32))
        seen[rows] += gradient**2
        weights[rows] -= rate * gradient / (np.sqrt(seen[rows]) + 1e-6)

    touched, changes, kernels = [], [], []
    for w, width in enumerate(WIDTHS):
        kernel = np.zeros_like(model.filters[w])
        for k in range(width):
            rows = windows[w] + k
            kernel[k] = np.einsum("tfs,tf->sf", vectors[rows], back[:, w])
            inside = (rows < ends[:, None]) & (back[:, w] != 0)
            touched.append(buckets[(rows - shift[:, None])[inside]])
            changes.append((model.filters[w][k].T * back[:, w, :, None])[inside])
        kernels.append(kernel)
    rows = np.concatenate(touched)
    distinct, place = np.unique(rows, return_inverse=True)
    gradient = np.zeros((len(distinct), SIZE), dtype=np.float32)
    np.add.at(gradient, place.reshape(rows.shape), np.concatenate(changes)[:, None, :])
    known = model.embedding[distinct].any(axis=1)  # the others keep their zero vector
    descend("embedding", model.embedding, gradient[known], distinct[known])
    for w, kernel in enumerate(kernels):
        descend(f"filter {w}", model.filters[w], kernel)
    descend("offsets", model.offsets, back.sum(axis=0))
    descend("output", model.output, flat.T @ error)
    model.bias -= rate * float(error.sum())


def _threshold(steps: pd.DataFrame) -> float:
    """The logit that separates the labels with the fewest errors, given the
    ``toxic`` and ``clean`` texts at each ``step``; in the middle of the gap
    between the texts on its two sides."""
    steps = steps.groupby("step")[["toxic", "clean"]].sum()  # in order
    logits = (steps.index.to_numpy() + 0.5) * LOGIT_STEP
    missed = np.concatenate(([0], np.cumsum(steps["toxic"])))
    wrong = np.concatenate((np.cumsum(steps["clean"][::-1])[::-1], [0]))
    edges = np.concatenate(([logits[0] - 2], logits, [logits[-1] + 2]))
    errors = missed + wrong
    best = np.flatnonzero(errors == errors.min())
    widest = best[np.argmax(np.diff(edges)[best])]
    return float((edges[widest] + edges[widest + 1]) / 2)


def _start_vectors(seen: np.ndarray, texts: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Embeddings to start from, given in how many texts of each label every
    word stands, and how many texts of each label there are.

    The first number of a vector says how surely the word or stem goes with
    one label: the signed root of its likelihood ratio over the texts, less
    what chance alone gives among so many words. Words of fewer than
    ``FAMILIAR`` texts stay zero, as unseen ones do, so that single texts are
    not learned by heart.
    """
    total = seen.sum(axis=0)
    share = texts[:, None] / texts.sum()
    surprise = 2 * (seen * np.log(np.maximum(seen, 1e-9) / np.maximum(total * share, 1e-9))).sum(axis=0)
    chance = 2 * np.log(max(2, np.count_nonzero(total)))
    signal = np.sqrt(np.maximum(surprise - chance, 0)) * np.sign(seen[1] - total * share[1])
    vectors = random.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32)
    vectors[:, 0] = np.clip(signal, -SUREST, SUREST)
    vectors[total < FAMILIAR] = 0
    return vectors


def _labelled_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, lang, toxic and words (embedding rows) of every labelled text
    with a word. A fifth, ``checked``, only calibrates the thresholds. Texts
    are dealt out and ordered by their id, however the files are split."""
    marked = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    parts = max(1, -(-marked.count() // TEXTS_TOGETHER))

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, block in word_blocks(batch["text"].tolist()):
                buckets = _buckets(block).astype(np.uint16)
                words = [buckets[a:b].tobytes() for a, b in zip(block.first[:-1], block.first[1:])]
                yield batch[["doc_id", "lang", "toxic"]].iloc[part].assign(words=words)

    texts = docs.where("text is not null").join(marked, "doc_id").select("doc_id", "lang", "toxic", "text")
    return (
        texts.mapInPandas(run, "doc_id long, lang string, toxic int, words binary")
        .where("length(words) > 0")
        .withColumn("checked", F.pmod(F.xxhash64("doc_id", F.lit("checked")), F.lit(5)) == 0)
        .repartition(parts, "doc_id")
        .sortWithinPartitions("doc_id")
    )


def _unpacked(words: Iterable[bytes]) -> list[np.ndarray]:
    return [np.frombuffer(w, dtype=np.uint16).reshape(-1, 1 + len(PREFIXES)).astype(np.int32) for w in words]


def _word_counts(texts: DataFrame) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """In how many taught texts of each label every word or stem stands, and
    how often every word occurs in each language."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[tuple[int, str], np.ndarray] = {}
        for batch in batches:
            for lang, toxic, checked, words in zip(
                batch["lang"], batch["toxic"], batch["checked"], _unpacked(batch["words"])
            ):
                if not checked:
                    counts.setdefault((toxic, ""), np.zeros(BUCKETS, dtype=np.int64))[np.unique(words)] += 1
                if lang is not None:
                    spoken = counts.setdefault((-1, lang), np.zeros(BUCKETS, dtype=np.int64))
                    spoken += np.bincount(words[:, 0], minlength=BUCKETS)
        for (toxic, lang), found in counts.items():
            rows = np.flatnonzero(found)
            yield pd.DataFrame({"toxic": toxic, "lang": lang, "bucket": rows, "n": found[rows]})

    counted = texts.select("lang", "toxic", "checked", "words").mapInPandas(run, "toxic int, lang string, bucket int, n long")
    rows = counted.groupBy("toxic", "lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    seen, spoken = np.zeros((2, BUCKETS)), {}
    for (toxic, lang), found in rows.groupby(["toxic", "lang"]):
        into = seen[toxic] if toxic >= 0 else spoken.setdefault(lang, np.zeros(BUCKETS))
        into[found["bucket"]] = found["n"]
    return seen, spoken


def _batches(labels: np.ndarray, random: np.random.Generator) -> Iterator[np.ndarray]:
    """Every text at least once, in batches with as many texts of each label;
    those of the rarer label come round again."""
    sides = [random.permutation(np.flatnonzero(labels == k)) for k in (0, 1)]
    longest = max(map(len, sides))
    together = np.stack([np.resize(side, longest) for side in sides if len(side)], axis=1)
    for start in range(0, longest, BATCH // 2):
        yield together[start : start + BATCH // 2].ravel()


def _taught(model: Classifier, texts: DataFrame, turn: int) -> np.ndarray:
    """How the weights change when every part of ``texts`` goes on learning
    from ``model`` by itself: the mean over the parts that changed a weight."""

    def learn(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId()
        random = np.random.default_rng([5, turn, task])
        own, speed = deepcopy(model), {}
        for batch in batches:
            labels, words = batch["toxic"].to_numpy(), _unpacked(batch["words"])
            longest = max((labels == 0).sum(), (labels == 1).sum())
            passes = -(-STEPS * BATCH // (2 * TURNS * longest))
            for k in range(passes):
                rate = 0.1 * (1 - (turn + k / passes) / TURNS)
                for rows in _batches(labels, random):
                    _step(own, [words[i] for i in rows], labels[rows].astype(np.float32), speed, rate)
        change = own.flat() - model.flat()
        pieces = [change[i : i + PIECE] for i in range(0, len(change), PIECE)]
        yield pd.DataFrame({"task": task, "piece": range(len(pieces)), "change": pieces})

    def mean(rows: pd.DataFrame) -> pd.DataFrame:
        changes = np.stack(rows.sort_values("task")["change"].tolist())
        change = changes.sum(axis=0) / np.maximum(1, np.count_nonzero(changes, axis=0))
        return pd.DataFrame({"piece": rows["piece"].iloc[:1], "change": [change.astype(np.float32)]})

    changes = texts.select("toxic", "words").mapInPandas(learn, "task int, piece int, change array<float>")
    means = changes.groupBy("piece").applyInPandas(mean, "piece int, change array<float>").toPandas()
    return np.concatenate(means.sort_values("piece")["change"].tolist())


def _calibrate(model: Classifier, texts: DataFrame) -> np.ndarray:
    """The threshold of each language, from the number of texts of each label
    at every logit, in steps of ``LOGIT_STEP``."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = _unpacked(batch["words"])
            first = np.concatenate(([0], np.cumsum([len(w) for w in words])))
            together = np.concatenate(words)
            step = np.floor(model.logits(together, first) / LOGIT_STEP)
            yield pd.DataFrame({"spoken": model.languages(together, first), "step": step, "toxic": batch["toxic"]})

    judged = texts.select("toxic", "words").mapInPandas(run, "spoken int, step long, toxic int")
    toxic = F.sum("toxic").alias("toxic")
    steps = judged.groupBy("spoken", "step").agg(toxic, F.count_if(F.col("toxic") == 0).alias("clean")).toPandas()
    thresholds = np.full(model.language_words.shape[1], _threshold(steps))
    for k, own in steps.groupby("spoken"):
        if min(own["toxic"].sum(), own["clean"].sum()) >= 20:
            thresholds[k] = _threshold(own)
    return thresholds


def fit_on(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Train on all documents (doc_id, text, lang) that ``labels`` (doc_id,
    toxic) marks.

    Word counts and thresholds are sums over all these texts. The network
    learns in ``TURNS``: each time every part of the texts trains a copy of
    it, and the changes are averaged.
    """
    random = np.random.default_rng(5)
    model = Classifier(
        embedding=np.zeros((BUCKETS, SIZE), dtype=np.float32),
        filters=[random.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS],
        offsets=np.zeros((len(WIDTHS), FILTERS), dtype=np.float32),
        output=random.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32),
    )
    texts = _labelled_words(docs, labels).persist(StorageLevel.DISK_ONLY)
    try:
        sizes = {(r["toxic"], r["checked"]): r["count"] for r in texts.groupBy("toxic", "checked").count().collect()}
        if len({toxic for toxic, _ in sizes}) < 2:
            model.bias[:], model.output[:] = -20.0, 0
            return model
        seen, spoken = _word_counts(texts)
        taught = np.array([sizes.get((k, False), 0) for k in (0, 1)])
        if taught.all():
            model.embedding = _start_vectors(seen, taught, random)
            for turn in range(TURNS):
                model.add(_taught(model, texts.where("not checked"), turn))
        counts = np.stack([spoken[k] for k in sorted(spoken)] or [np.zeros(BUCKETS)], axis=1) + 1
        model.language_words = np.log(counts / counts.sum(axis=0)).astype(np.float32)
        any_checked = any(checked for _, checked in sizes)
        model.thresholds = _calibrate(model, texts.where("checked") if any_checked else texts)
        return model
    finally:
        texts.unpersist()


def score_toxicity(docs: DataFrame, model: Classifier) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from ``TOXIC`` on) of every
    whole text of ``docs``. A null text or one without words scores 0."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, block in word_blocks(batch["text"].fillna("").tolist()):
                scores = model.scores(_buckets(block), block.first)
                yield pd.DataFrame(
                    {"doc_id": batch["doc_id"].iloc[part], "score": scores, "predicted": (scores >= TOXIC).astype(int)}
                )

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, score double, predicted int")


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from those not held out."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"])
    scored = score_toxicity(docs, fit_on(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
