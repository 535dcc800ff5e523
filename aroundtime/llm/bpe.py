"""Byte-level BPE encoding and decoding of whole corpora.

Running text repeats its words, so a table of distinct words is encoded once
and the token ids are joined back to the words' positions. The table belongs
to a task: a table for the whole corpus would need one shuffled row per word.
Decoding joins each id with the bytes of its piece.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aroundtime.llm.textblocks import SpanHasher, classify, code_points, text_slices
from aroundtime.sources.tables import read_table

TABLE_WORDS = 200_000  # distinct words kept between blocks of texts

_EDGE, _SPACE, _LETTER, _NUMBER, _OTHER = range(5)


def _kinds(chars: np.ndarray) -> list[int]:
    """Space, letter, number or other, by Unicode category."""
    kinds = {"L": _LETTER, "N": _NUMBER}
    return [
        _SPACE if c.isspace() and c not in "\x1c\x1d\x1e\x1f" else kinds.get(unicodedata.category(c)[0], _OTHER)
        for c in chars.tolist()
    ]


def word_starts(points: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where words start, as byte-level BPE splits text ahead of merging.

    A word is a run of letters, of numbers or of other characters, with one
    space before it if there is one; the English endings 's 't 're 've 'm 'll
    'd; or what is left of a run of white space. The marks between texts
    (just before each of ``begins``) come out as words of their own.
    """
    kind = classify(points, _kinds).astype(np.int8)
    kind[begins - 1] = _EDGE
    start = np.ones(len(points), dtype=bool)
    start[1:] = kind[1:] != kind[:-1]
    start[begins - 1] = True
    start[begins[:-1]] = True
    # The last character of white space before a word stands alone; a plain
    # space joins the word.
    last = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] > _SPACE))
    start[last] = True
    start[last[points[last] == 32] + 1] = False

    quote = np.flatnonzero(start & (points == 39))
    follow = np.concatenate((points, [0, 0]))
    one, two = follow[quote + 1], follow[quote + 2]
    pair = np.zeros(len(quote), dtype=bool)
    for a, b in ("re", "ve", "ll"):
        pair |= (one == ord(a)) & (two == ord(b))
    ending = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, np.where(pair, 2, 0))
    quote, ending = quote[ending > 0], ending[ending > 0]
    start[quote + 1] = False
    start[quote + 1 + ending] = True
    return np.flatnonzero(start)


def differ(points: np.ndarray, starts: np.ndarray, ends: np.ndarray, model: np.ndarray) -> np.ndarray:
    """Whether each span of ``points`` has other characters than the span
    whose number ``model`` gives."""
    length = ends - starts
    out = length != length[model]
    owner = np.flatnonzero(~out & (model != np.arange(len(model))))
    size = length[owner]
    shift = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    same = points[np.repeat(starts[owner], size) + shift] == points[np.repeat(starts[model[owner]], size) + shift]
    out[np.repeat(owner, size)[~same]] = True
    return out


def _byte_letters() -> list[str]:
    """The character that stands for each byte in the vocabulary: printable
    Latin-1 characters for themselves, the others from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class BytePairs:
    """A byte-level BPE vocabulary file of the tokenizers library."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        config = json.loads(definition)
        before = config.get("pre_tokenizer") or {}
        if before.get("type") != "ByteLevel" or before.get("add_prefix_space") or config.get("normalizer"):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        letters = _byte_letters()
        self.letters = dict(enumerate(letters))
        value = {c: b for b, c in enumerate(letters)}
        vocabulary = config["model"]["vocab"]
        added = {t["content"]: t["id"] for t in config.get("added_tokens", [])}
        self.pieces = [b""] * (max([*vocabulary.values(), *added.values()]) + 1)
        for piece, i in vocabulary.items():
            self.pieces[i] = bytes(value[c] for c in piece)
        for piece, i in added.items():
            self.pieces[i] = piece.encode()
        self.packed = [i.to_bytes(4, "little") for i in range(len(self.pieces))]
        self.added = added
        self.reserved = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")")
        self.table: dict[str, bytes] = {}
        self.hasher = SpanHasher()

    def _word(self, word: str) -> bytes:
        piece = word.encode("utf-8", "replace").decode("latin-1").translate(self.letters)
        return b"".join([self.packed[t.id] for t in self.tokenizer.model.tokenize(piece)])

    def encode_words(self, texts: Sequence[str]) -> list[bytes]:
        """Packed ids of texts in which reserved strings are ordinary text."""
        points, begins = code_points(texts)
        starts = word_starts(points, begins)
        ends = np.append(starts[1:], len(points))
        real = ~np.isin(starts, begins - 1)
        starts, ends = starts[real], ends[real]
        _, first, place = np.unique(
            self.hasher.spans(self.hasher.sums(points), starts, ends), return_index=True, return_inverse=True
        )
        # A word that only shares the hash of another is a distinct word too.
        other = np.flatnonzero(differ(points, starts, ends, first[place]))
        place[other] = len(first) + np.arange(len(other))
        first = np.concatenate((first, other))
        if len(self.table) > TABLE_WORDS:
            self.table = {}
        encoded, text = [], "\n" + "\n".join(texts)
        for a, b in zip(starts[first].tolist(), ends[first].tolist()):
            word = text[a:b]
            ids = self.table.get(word)
            if ids is None:
                ids = self.table[word] = self._word(word)
            encoded.append(ids)
        # Join by position: copy each word's run of ids to where it belongs.
        size = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded)) // 4
        flat = np.frombuffer(b"".join(encoded), dtype="<u4")
        offset = np.cumsum(size) - size
        length = size[place]
        end = np.cumsum(length)
        ids = flat[np.repeat(offset[place] - end + length, length) + np.arange(end[-1] if len(end) else 0)]
        bounds = np.concatenate(([0], end))[np.searchsorted(starts, begins)]
        return [ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Ids of each text, packed as little-endian unsigned 32-bit integers."""
        parts, owner = [], []
        for i, text in enumerate(texts):
            found = self.reserved.split(text) if any(a in text for a in self.added) else [text]
            parts += found
            owner += [i] * len(found)
        plain = self.encode_words(["" if p in self.added else p for p in parts])
        out = [b""] * len(texts)
        for i, part, ids in zip(owner, parts, plain):
            ids = self.packed[self.added[part]] if part in self.added else ids
            out[i] = out[i] + ids if out[i] else ids
        return out

    def decode(self, packed: bytes) -> str:
        ids = np.frombuffer(packed, dtype="<u4").tolist()
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


def read_definition(path: str) -> str:
    """The text of a vocabulary file, to hand to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` (doc_id, text) with ``ids``: the whole text's token ids as
    little-endian unsigned 32-bit integers. A null text counts as empty and
    has no ids. Strings of reserved tokens in a text become those tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = BytePairs(shared.value)
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for part in text_slices(texts):
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part], "ids": pairs.encode(texts[part])})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the decoded ``text``."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = BytePairs(shared.value)
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.iloc[start : start + 500]
                yield rows.assign(text=[pairs.decode(ids) for ids in rows["ids"]])

    return encoded.select("doc_id", "ids").mapInPandas(run, "doc_id long, ids binary, text string")


def round_trip(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` (doc_id, text) as (doc_id, ids, text), with the text that the
    ids decode to. One Python worker does both, with a single vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = BytePairs(shared.value)
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for part in text_slices(texts):
                ids = pairs.encode(texts[part])
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part], "ids": ids, "text": [*map(pairs.decode, ids)]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, ids binary, text string")


def token_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Per document: number of tokens and digests of its ids and of the text
    decoded from them, to compare runs or check a round trip."""
    return round_trip(docs, definition).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def token_digests_job(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token digests of all documents, with the vocabulary file at
    ``vocabulary`` (default: byte_bpe_50k.json in TOKENIZER_DIR)."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return token_digests(docs, read_definition(vocabulary or default_vocabulary()))


def default_vocabulary() -> str:
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
