"""Language profiles: bound vectors by hand, held-out accuracy, odd texts. All texts are made up for these tests."""

from __future__ import annotations

import random

import numpy as np

from strata.llm import languages

SCHEMA = "doc_id long, text string, lang string, score string, i int"
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "an"], "bb": ["sch", "ung", "ein", "ver", "an"], "cc": ["ção", "nh", "es", "lo", "eu"]}


def made_up_text(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 5))) for _ in range(words))


def test_a_text_is_the_sum_of_its_bound_letters():
    text = "Añ 1b!  c"
    letters = [0, ord("a"), ord("ñ"), 0, ord("b"), 0, ord("c"), 0]
    vector = lambda point, turns: np.roll(languages._letter_vector(point, 64), turns)
    want = sum(vector(a, 2) * vector(b, 1) * vector(c, 0) for a, b, c in zip(letters, letters[1:], letters[2:]))
    assert (languages._bundles([(0, text)], 1, 64)[0] == want).all()


def test_long_texts_are_read_whole(monkeypatch):
    text = made_up_text(random.Random(2), "cc", 300)
    whole = languages._bundles([(0, text)], 1, 64)
    monkeypatch.setattr(languages, "SLICE", 97)
    assert (languages._bundles([(0, text)], 1, 64) == whole).all()


def test_held_out_texts_are_recognised(spark):
    rng = random.Random(1)
    rows = [(i, made_up_text(rng, lang, rng.randrange(3, 80)), lang, "clash", 1) for i, lang in enumerate("aa bb cc".split() * 100)]
    learned = languages.language_prototypes(spark.createDataFrame(rows[:150], SCHEMA).repartition(4))
    assert learned[0] == ["aa", "bb", "cc"]
    got = {r.doc_id: r for r in languages.predict_languages(spark.createDataFrame(rows[150:], SCHEMA), *learned).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang, *_ in rows[150:]) >= 145
    assert all(0 <= r.score <= 1 for r in got.values())


def test_odd_texts(spark):
    odd = spark.createDataFrame([(1, None, "aa", "", 1), (2, "", None, "", 1), (3, "12 !\n", "bb", "", 1), (4, "kalomi", "aa", "", 1),
                                 (4, "kalomi", "aa", "", 1), (None, "verungein", "bb", "", 1), (6, "x" * 300_000, None, "", 1)], SCHEMA)
    got = languages.predict_languages(odd, *languages.language_prototypes(odd)).collect()
    assert {(r.doc_id, r.lang_pred) for r in got if r.doc_id != 6} == {
        (1, "und"), (2, "und"), (3, "und"), (4, "aa"), (None, "bb")} and len(got) == 7
    nothing = odd.where("doc_id = 0")
    assert languages.predict_languages(nothing, *languages.language_prototypes(odd)).collect() == []
    assert {r.lang_pred for r in languages.predict_languages(odd, *languages.language_prototypes(nothing)).collect()} == {"und"}
