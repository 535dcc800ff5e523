"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. The vector of a letter
n-gram binds its letters' vectors, each permuted by its place, and a text's
profile bundles (sums) the vectors of all its n-grams. A language prototype is
the sum of the profiles of sample texts; a text has the language whose
prototype has the largest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aroundtime.llm.sampling import held_out, sample_per_class
from aroundtime.llm.textblocks import classify, code_points, compact, text_slices
from aroundtime.sources.tables import read_table

DIMENSIONS = 1024
LETTERS = 3  # in an n-gram
TRAINING_TEXTS = 1024  # of each language, at most
UNKNOWN = "und"
_STRIP = 4096  # distinct n-grams bound at a time


def letter_vectors(points: np.ndarray) -> np.ndarray:
    """The random vector of each code point; the same in every task."""
    rows = [np.random.default_rng([11, int(p)]).integers(0, 2, DIMENSIONS, dtype=np.int8) for p in points]
    return np.array(rows, dtype=np.int8) * 2 - 1


def profiles(texts: Sequence[str]) -> np.ndarray:
    """One bundled vector per text; zeros where a text has no letter."""
    points, begins = code_points([t.lower() for t in texts])
    letter = classify(points, np.char.isalpha)
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # one mark closes each word
    keep[begins - 1] = True  # and one stands before each text
    marked = np.where(letter, points, 32)[keep]
    owner = np.searchsorted(np.flatnonzero(keep), begins[:-1])
    text = np.repeat(np.arange(-1, len(texts)), np.diff([0, *owner, len(marked)]))

    known, code = compact(marked, 0x110000)
    vectors = letter_vectors(known)
    count = len(marked) - LETTERS + 1
    grams = np.zeros(max(count, 0), dtype=np.int64)
    for k in range(LETTERS):
        grams = grams * len(known) + code[k : k + len(grams)]
    text, last = text[: len(grams)], text[LETTERS - 1 :]
    whole = (text == last) & (text >= 0)
    grams, text = grams[whole], text[whole]

    distinct, column = compact(grams, len(known) ** LETTERS)
    out = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    for start in range(0, len(distinct), _STRIP):
        part = distinct[start : start + _STRIP]
        bound = np.ones((len(part), DIMENSIONS), dtype=np.int8)
        for k in range(LETTERS):
            bound *= np.roll(vectors, k, axis=1)[part // len(known) ** k % len(known)]
        inside = slice(None)
        if len(distinct) > _STRIP:
            inside = (column >= start) & (column < start + _STRIP)
        cells = text[inside] * len(part) + (column[inside] - start)
        counts = np.bincount(cells, minlength=len(texts) * len(part)).reshape(len(texts), len(part))
        out += counts.astype(np.float32) @ bound.astype(np.float32)
    has_letter = np.add.reduceat(letter, begins[:-1]) > 0 if len(texts) else np.zeros(0, dtype=bool)
    return out * has_letter[:, None]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _bundles(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum of the texts' unit profiles per language, one row per task."""
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        texts = batch["text"].tolist()
        for part in text_slices(texts):
            for lang, vector in zip(batch["lang"].iloc[part], _unit(profiles(texts[part]))):
                total[lang] = total.get(lang, 0) + vector
    yield pd.DataFrame({"lang": list(total), "bundle": [v.astype(np.float64) for v in total.values()]})


def language_prototypes(docs: DataFrame, texts_per_language: int = TRAINING_TEXTS) -> tuple[list[str], np.ndarray]:
    """Names and unit prototypes of the languages in ``docs`` (doc_id, text,
    lang), from at most about ``texts_per_language`` texts of each."""
    labelled = docs.where("lang is not null and text is not null")
    chosen = sample_per_class(labelled.select("doc_id", "lang"), "lang", texts_per_language)
    rows = (
        labelled.join(chosen.select("doc_id"), "doc_id", "left_semi")
        .select("text", "lang")
        .mapInPandas(_bundles, "lang string, bundle array<double>")
        .collect()
    )
    total: dict[str, np.ndarray] = {}
    for row in rows:
        total[row["lang"]] = total.get(row["lang"], 0) + np.array(row["bundle"])
    names = sorted(total)
    return names, _unit(np.array([total[n] for n in names], dtype=np.float32).reshape(len(names), DIMENSIONS))


def identify_languages(docs: DataFrame, names: Sequence[str], prototypes: np.ndarray) -> DataFrame:
    """doc_id, lang_pred and score (the cosine, 0 at least) for every row of
    ``docs`` (doc_id, text), from the whole text.

    A null text, or one without letters, is ``und`` with score 0, as is every
    text when there is no prototype. Of equal cosines the first name wins.
    """

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for part in text_slices(texts):
                vectors = _unit(profiles(texts[part]))
                cosine = vectors @ prototypes.T if len(names) else np.zeros((len(vectors), 1))
                lettered = vectors.any(axis=1) & (len(names) > 0)
                best = cosine.argmax(axis=1)
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[part],
                        "lang_pred": [names[b] if ok else UNKNOWN for b, ok in zip(best, lettered)],
                        "score": np.where(lettered, cosine.max(axis=1).clip(0, 1), 0.0).astype(np.float64),
                    }
                )

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, lang_pred string, score double")


def language_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    names, prototypes = language_prototypes(docs.where(~held_out()))
    found = identify_languages(docs, names, prototypes)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
