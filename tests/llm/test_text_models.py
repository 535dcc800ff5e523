"""Language identification, toxicity and main text: held-out accuracy on texts
and pages made up for the tests."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest

from aroundtime.llm.language_id import identify_languages, language_prototypes
from aroundtime.llm.main_text import INPUTS, extract_main_text, text_blocks, train_labeller
from aroundtime.llm.toxicity import fit_on, score_toxicity

SYLLABLES = {"aa": ["tho", "wer", "ing", "the"], "bb": ["sch", "eit", "ung", "der"], "cc": ["ció", "ado", "los", "que"]}
SCHEMA = "doc_id long, text string, lang string, score double, predicted string"


def sentence(r, lang, words):
    return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randrange(1, 4))) for _ in range(words))


def test_languages(spark):
    r = random.Random(1)
    rows = [(i, sentence(r, lang, r.randrange(3, 60)), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 80)]
    rows += [(900, None, "aa"), (901, "12 + 3!", "aa"), (902, "", None), (903, sentence(r, "bb", 30_000), None)]
    docs = spark.createDataFrame([(*row, 0.5, "x") for row in rows], SCHEMA)
    names, prototypes = language_prototypes(docs.where("doc_id % 2 = 0"))
    found = {x["doc_id"]: x for x in identify_languages(docs, names, prototypes).collect()}
    assert len(found) == len(rows) and names == ["aa", "bb", "cc"]
    assert np.mean([found[i]["lang_pred"] == lang for i, _, lang in rows[:240] if i % 2]) > 0.98
    assert [found[i]["lang_pred"] for i in (900, 901, 902, 903)] == ["und", "und", "und", "bb"]
    assert all(0 <= x["score"] <= 1 for x in found.values())

    nothing = docs.where("false")
    assert identify_languages(nothing, *language_prototypes(nothing)).count() == 0
    assert {x["lang_pred"] for x in identify_languages(docs, *language_prototypes(nothing)).collect()} == {"und"}


def test_toxicity(spark):
    r = random.Random(2)
    rows, labels = [], []
    for i in range(900):
        lang, toxic = r.choice(["aa", "bb"]), int(r.random() < 0.3)
        words = sentence(r, lang, r.randrange(10, 80)).split()
        for _ in range(3 * toxic):  # a made-up insult with many endings
            words.insert(r.randrange(len(words)), {"aa": "zorgle", "bb": "klumpf"}[lang] + r.choice("abcdefgh"))
        rows.append((i, " ".join(words), lang, 0.0, "x"))
        labels.append((i, toxic))
    rows += [(900, None, None, 0.0, "x"), (901, "", "aa", 0.0, "x"), (902, "?!", "aa", 0.0, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    marks = spark.createDataFrame([*labels, *labels[:5], (901, None)], "doc_id long, toxic int")
    found = {x["doc_id"]: x for x in score_toxicity(docs, fit_on(docs, marks.where("doc_id % 3 != 1"))).collect()}
    assert len(found) == len(rows)
    assert np.mean([found[i]["predicted"] == toxic for i, toxic in labels if i % 3 == 1]) > 0.95
    assert [found[i]["score"] for i in (900, 901, 902)] == [0, 0, 0]
    assert all((x["score"] >= 0.7) == (x["predicted"] == 1) for x in found.values())

    untaught = fit_on(docs, marks.where("false"))
    assert {x["predicted"] for x in score_toxicity(docs, untaught).collect()} == {0}


def test_toxicity_learns_from_every_labelled_text(spark):
    """Word counts and thresholds are those of 10,000 texts made up here."""
    docs = spark.range(10_000).selectExpr(
        "id as doc_id", "if(id % 10 = 0, 'klumpf', if(id % 10 < 4, 'zorgle', 'mild')) as text", "'aa' as lang"
    )
    model = fit_on(docs, docs.selectExpr("doc_id", "int(text = 'klumpf') as toxic"))
    common = np.sort(np.exp(model.language_words[:, 0].astype(float)))[-3:]
    assert np.allclose(common * (10_000 + len(model.language_words)), [1001, 3001, 6001], rtol=1e-4)
    predicted = score_toxicity(docs, model).where("predicted = 1")
    assert predicted.join(docs, "doc_id").groupBy("text").count().collect() == [("klumpf", 1000)]


@pytest.fixture(scope="module")
def labeller():
    return train_labeller()


PARAGRAPHS = [
    "The first paragraph of the story has a good number of words, and ends with a full stop.",
    "A second one says caf&eacute; &amp; bar &lt;here&gt;, with <b>bold\n  words</b> and a <a href='/x'>link</a> in it.",
    "The third closes what the second began, at some length, so that nobody could take it for a menu.",
]
MAIN = (
    "The first paragraph of the story has a good number of words, and ends with a full stop.\n"
    "A second one says café & bar <here>, with bold words and a link in it.\n"
    "The third closes what the second began, at some length, so that nobody could take it for a menu."
)
MENU = "<ul class='menu'><li><a href='/'>Home</a><li><a href='/n'>News</a><li><a href='/s'>Sports</a></ul>"


@pytest.mark.parametrize("around", ["article", "main", "div class='post-content'"])
def test_main_text_of_a_page(spark, labeller, around):
    story = "<p>".join(["", *PARAGRAPHS])
    page = (
        f"<html><head><title>A title</title><script>var a = '<p>no</p>';</script></head><body><nav>{MENU}</nav>"
        f"<div class='cookie-notice'>We use cookies on this site.</div><{around}>{story}</{around.split()[0]}>"
        "<aside class='sidebar'><h3>Related</h3><ul><li><a href='/1'>Another story</a></ul></aside>"
        "<section class='comments'><p>I do not agree with this at all.</p></section>"
        "<footer>&copy; 2020 Some Company</footer></body></html>"
    )
    rows = [(1, "u", page, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", f"<nav>{MENU}</nav>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r["page_id"]: r for r in extract_main_text(pages, labeller).collect()}
    assert found[1]["text"] == MAIN and found[1]["n_chars"] == len(MAIN)
    assert [found[i]["text"] for i in (2, 3, 4)] == ["", "", ""]
    assert extract_main_text(pages.where("false"), labeller).count() == 0


def test_formulas_stay_in_their_sentence():
    assert [b.text for b in text_blocks("<p>Let <math><mi>x</mi>=3</math> hold.<svg><text>icon</text></svg>")] == ["Let x=3 hold."]


def test_very_long_pages_are_labelled_in_little_memory(labeller):
    """Short pages beside one of 20,000 blocks get the labels they get alone."""
    drawn = np.random.default_rng(5)
    pages = [drawn.normal(0, 0.5, (n, INPUTS)).astype(np.float32) for n in (3, 40, 0, 700, 20_000, *[9] * 60)]
    tracemalloc.start()
    together = labeller.label(pages)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150e6
    for page, labels in zip(pages, together):
        assert np.array_equal(labels, labeller.label([page])[0])


def test_blocks_of_malformed_html():
    assert [b.text for b in text_blocks("<p>a<p>b</div></b><br>c <!-- x --> d<td>e < f")] == ["a", "b", "c d", "e < f"]
    assert text_blocks("") == []
    assert len(text_blocks("<div>" * 2000 + "deep")) == 1
