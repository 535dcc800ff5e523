"""Token alignment against a version that compares every pair of tokens."""

from __future__ import annotations

import collections
import hashlib
import os
import random

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from aroundtime.llm.alignment import align_tokens
from aroundtime.llm.bpe import default_vocabulary, read_definition

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, block long, links string"


def spans(pieces):
    out, at = [], 0
    for i, piece in pieces:
        out.append((i, at, at + len(piece)))
        at += len(piece)
    return out


def expected(rows):
    tokenizer = Tokenizer.from_file(default_vocabulary())
    tokenizer.encode_special_tokens = True
    model = SentencePieceProcessor(model_file=MODEL)
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    byte = {chr(b) if b in plain else chr(next(spare)): b for b in range(256)}

    def piece_b(i):
        piece = model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()

    found, count = {}, collections.Counter()
    for doc, text in rows:
        a = b = []
        if text:
            a = [(i, bytes(byte[c] for c in tokenizer.id_to_token(i))) for i in tokenizer.encode(" " + text).ids]
            b = [(i, piece_b(i)) for i in model.encode(text)]
            if not b"".join(p for _, p in a) == b"".join(p for _, p in b) == b" " + text.encode():
                a = b = []
        a, b = spans(a), spans(b)
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        count.update(links)
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [
            "|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b))
            for start, end in zip([0, *cuts], cuts)
        ]
        found[doc] = (len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")
    best = collections.defaultdict(int)
    for (_, j), n in count.items():
        best[j] = max(best[j], n)
    return {
        doc: (doc, a, b, g, len(links), sum(count[l] == best[l[1]] for l in links), sum(count[l] for l in links), digest)
        for doc, (a, b, g, links, digest) in found.items()
    }


def test_alignment_equals_all_pairs(spark):
    r = random.Random(3)
    words = ["the", "Zebra", "l'été", "naïve", "中文字", "🙂", "1234", "<|endoftext|>", "</s>", "<0x41>", "don't", "\t", "  ", "\n"]
    texts = [" ".join(r.choices(words, k=r.randrange(1, 40))) for _ in range(60)]
    texts += [None, "", " ", "a▁b", "é", "\x00", "x" * 500, texts[0], texts[0]]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in rows], SCHEMA).repartition(3)
    with open(MODEL, "rb") as f:
        model = f.read()
    definition = read_definition(default_vocabulary())
    want = expected(rows)
    assert {row["doc_id"]: tuple(row) for row in align_tokens(docs, definition, model).collect()} == want
    assert want[63][1] == 0 and want[0][1] > 0
    assert align_tokens(docs.limit(0), definition, model).collect() == []


def test_a_long_run_of_spaces(spark):
    docs = spark.createDataFrame([(1, " " * 1_000_000, 0, "")], SCHEMA)
    with open(MODEL, "rb") as f:
        row = align_tokens(docs, read_definition(default_vocabulary()), f.read()).first()
    assert row["n_a"] > 0 and row["n_b"] > 0
