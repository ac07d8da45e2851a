"""Toxicity: disguises, exception phrases, and matching against a plain search."""

from __future__ import annotations

import math
import random

from burnrate.llm.toxicity import ToxicityModel, _automaton, _counting_hits, fold, score_toxicity, train_toxicity

CURVE = (-3.0, 6.0, 0.0, 0.0)  # toxic as soon as any entry counts


def _verdicts(spark, texts, weights, exceptions=()):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.predicted for r in score_toxicity(rows, ToxicityModel(weights, exceptions, CURVE)).orderBy("doc_id").collect()]


def test_exception_phrases_cover_whole_words_and_all_entries_inside(spark):
    texts = ["a trash can", "trash cannot speak", "trash candidate", "this is idiot proof", "an idiot", "trash can trash can", "trash can, you trash"]
    got = _verdicts(spark, texts, {"trash": 1.0, "idiot": 1.0}, ("trash can", "is idiot proof"))
    assert got == [0, 1, 1, 0, 1, 0, 1]


def test_whole_words_and_beginnings(spark):
    # Made-up words stand in for insults.
    long_word = "zonkwitteringsome"
    assert _verdicts(spark, ["zo", "zone", "bramble", "bramb", long_word, long_word + "x"], {"zo ": 1.0, "bramb": 1.0, long_word + " ": 1.0}) == [1, 0, 1, 1, 1, 0]


def test_disguised_words_are_read_plainly():
    for text in ("i-d-i-o-t", "1D10T", "i.d.i.o.t!", "ｉｄｉｏｔ", "id\u200biot", "іdiоt"):
        assert fold(f"you {text}") == " you idiot "
    hits = lambda text: len(_counting_hits(fold(text), _automaton({"idiot": 1.0, "thé": 1.0}, ("ídiot proof",))))
    assert [hits(t) for t in ("ídiot", "i\u0301diot", "idiot", "thé", "the", "ídiot proof")] == [1, 1, 1, 1, 0, 0]
    assert fold("").strip() == "" and fold("a b") == " a b "


def test_matching_equals_a_plain_search():
    draw = random.Random(2)
    word = lambda: "".join(draw.choices("abc", k=draw.randint(1, 5)))
    for _ in range(300):
        weights = {word() + draw.choice(["", " "]): 1.0 + i for i in range(6)}
        phrases = [" ".join(word() for _ in range(draw.randint(1, 3))) for _ in range(4)]
        text = fold(" ".join(word() for _ in range(40)))
        spans = [(i, i + len(fold(p))) for p in phrases for i in range(len(text)) if text.startswith(fold(p), i)]
        want = [(i, w) for t, w in weights.items() for i in range(len(text)) if text.startswith(f" {t}", i)
                and not any(a <= i and i + len(t) + 1 <= b for a, b in spans)]
        assert sorted(_counting_hits(text, _automaton(weights, phrases))) == sorted(want)


def test_every_telling_word_and_harmless_phrase_is_learnt(spark):
    # Made-up insults: one of two letters, one of 15; the second is harmless before "lamp".
    draw = random.Random(8)
    prose = lambda: draw.choices(["".join(draw.choices("defghij", k=5)) for _ in range(50)], k=30)
    rows = [(" ".join(prose() + ["qz", "kk"]), 1) for _ in range(40)] + [(" ".join(prose() + ["vonkwitterings"]), 1) for _ in range(100)]
    rows += [(" ".join(prose() + (["vonkwitterings", "lamp"] if i < 12 else [])), 0) for i in range(400)]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, toxic int")
    model = train_toxicity(table, table.select("doc_id", "toxic"))
    assert "qz " in model.weights and "vonkwitterings lamp" in model.exceptions
    new = spark.createDataFrame([(1, "oh qz"), (2, "a vonkwitterings lamp"), (3, "vonkwitterings"), (4, "fine words"), (5, None)], "doc_id long, text string")
    assert {r.doc_id: r.predicted for r in score_toxicity(new, model).collect()} == {1: 1, 2: 0, 3: 1, 4: 0, 5: 0}
    assert all(math.isfinite(w) for w in model.weights.values())
