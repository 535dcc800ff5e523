"""Exact duplicates, similar documents and repeated passages, against
brute-force versions on small made-up corpora."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import pytest

from aroundtime.llm.exact_duplicates import exact_duplicates
from aroundtime.llm.repeated_lines import line_chunks, remove_repeated_lines
from aroundtime.llm.similar_documents import prefix_length, similar_documents
from corpus_pipeline import drop_repeated_passages

SCHEMA = "doc_id long, text string, label string, size long, hash string"


def table(spark, texts):
    """Documents with extra columns named like those the operators use."""
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in texts], SCHEMA).repartition(3)


def prose(random_, words):
    return " ".join("".join(random_.choices("abcdefghij", k=6)) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    r = random.Random(4)
    rows = [prose(r, r.randrange(5, 80)) for _ in range(60)]
    base = prose(r, 120).split()
    for k in range(40):  # near copies with a few changed words
        edited = list(base)
        for _ in range(k % 5):
            edited[r.randrange(len(edited))] = "changed"
        rows.append(" ".join(edited))
    rows += [rows[0]] * 5 + [rows[1].upper(), f"  {rows[2]}\n", None, "", " \t", "...", "one", "one", prose(r, 30_000)]
    return list(enumerate(rows))


def test_exact_duplicates(spark, texts):
    groups = collections.defaultdict(list)
    for i, text in texts:
        text = text or ""
        same = hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text).encode()).hexdigest()
        groups[same].append((-len(text), i))
    expected = {
        i: (i, min(rows)[1], len(rows), i == min(rows)[1], same) for same, rows in groups.items() for _, i in rows
    }
    found = exact_duplicates(table(spark, texts)).collect()
    assert {r["doc_id"]: tuple(r) for r in found} == expected
    assert len(found) == len(texts)


def similarity_classes(texts):
    grams = {}
    for i, text in texts:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        grams[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root, links = {i: i for i in grams}, collections.Counter()
    for a in sorted(grams):
        for b in sorted(grams):
            if a < b and grams[a] and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (root[i], links[i]) for i in grams}


@pytest.mark.parametrize("block_rows", [1024, 7])
def test_similar_documents(spark, texts, block_rows):
    found = similar_documents(table(spark, texts), block_rows=block_rows).collect()
    assert {r["doc_id"]: (r["class_id"], r["links"]) for r in found} == similarity_classes(texts)
    assert len(found) == len(texts)


def test_prefixes_shorten_until_the_recall_is_met():
    assert prefix_length(0.8, 0.5) > prefix_length(0.8, 0.99) > prefix_length(0.8, 0.99999)
    length = prefix_length(0.8, 0.999, trees=16)
    assert 1 - (1 - 0.8**length) ** 16 >= 0.999 > 1 - (1 - 0.8 ** (length + 1)) ** 16


def test_repeated_passages_stay_once(spark):
    r = random.Random(9)
    long_line = prose(r, 60)
    several = "\n".join(prose(r, 12) for _ in range(30))
    own = ["\n".join(prose(r, 12) for _ in range(6)) for _ in range(8)]
    texts = [(i, f"{own[i]}\n{long_line}\n{own[i][::-1]}") for i in range(4)]
    texts += [(i, f"{own[i]}\n{several}\n{own[i][::-1]}") for i in range(4, 8)]
    texts += [(8, None), (9, ""), (10, "same heading"), (11, "same heading"), (12, f"{long_line}\n{long_line}")]
    rows = {r["doc_id"]: r for r in remove_repeated_lines(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    after = {i: r["text"] for i, r in rows.items()}
    assert [i for i in after if after[i] and long_line in after[i]] == [0]
    assert after[4] == texts[4][1]
    for i in (5, 6, 7):
        assert not set(several.split("\n")) & set(after[i].split("\n"))
        assert set(own[i].split("\n")) <= set(after[i].split("\n"))
    assert after[8] is None and after[9] == "" and after[10] == after[11] == "same heading"


def test_passages_of_few_short_lines_go_whatever_stands_around_them(spark):
    r = random.Random(3)
    shared = [[prose(r, 55 // n + 1) for _ in range(n)] for n in (2, 3, 4) for _ in range(10)]
    shared += [[prose(r, n) for n in (45, 10, 4)], [prose(r, n) for n in (4, 10, 45)], [prose(r, 60), "", prose(r, 7)]]
    own = [[prose(r, r.randrange(5, 40)) for _ in range(r.randrange(1, 6))] for _ in range(4 * len(shared))]
    texts = []
    for k, passage in enumerate(shared):
        texts.append((2 * k, "\n".join(own[4 * k] + passage + own[4 * k + 1])))
        texts.append((2 * k + 1, "\n".join(own[4 * k + 2] + passage + own[4 * k + 3])))
    after = {r["doc_id"]: r["text"] for r in remove_repeated_lines(table(spark, texts)).collect()}
    for k in range(len(shared)):
        assert after[2 * k] == texts[2 * k][1]
        assert after[2 * k + 1] == "\n".join(own[4 * k + 2] + own[4 * k + 3])


def test_a_passage_that_repeats_itself_stays_once(spark):
    r = random.Random(5)
    line, copied = prose(r, 20), "\n".join([prose(r, 60), prose(r, 12), "", prose(r, 80), ""])
    texts = [(0, "\n".join([line] * 9)), (1, copied), (2, copied)]
    after = {r["doc_id"]: r["text"] for r in remove_repeated_lines(table(spark, texts)).collect()}
    assert after == {0: "\n".join([line] * 3), 1: copied, 2: ""}


def test_copies_leave_no_fragment_in_the_pipeline(spark):
    r = random.Random(7)
    text = "\n".join(["", "", prose(r, 60), prose(r, 12), prose(r, 80), ""])
    docs = spark.createDataFrame([(i, text, len(text)) for i in range(3)], "doc_id long, text string, n_chars long")
    assert [tuple(d) for d in drop_repeated_passages(spark, docs, "").collect()] == [(0, text, len(text))]


def test_chunks_give_the_text_again():
    r = random.Random(2)
    for text in ["", "\n", "\n\n a\n", prose(r, 70), "\n".join(prose(r, r.randrange(0, 70)) for _ in range(300))]:
        assert "\n".join(line_chunks(text)) == text


@pytest.mark.parametrize("operator", [exact_duplicates, similar_documents, remove_repeated_lines])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
