"""The filter audit against a simulation that runs every order on every document."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from burnrate.llm.filter_interactions import audit_filters

DOCS = "doc_id long, text string, lang string, mask string, part string, good long"
LABELS = "doc_id long, quality int, toxic int"


def _fails(doc_id, text, docs) -> set[str]:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    rules = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
             "E": any(other is not None and other < doc_id and (t or "") == text for other, t, *_ in docs)}
    return {letter for letter, bad in rules.items() if bad}


def _simulated(docs, labels) -> dict:
    fails = {d[0]: _fails(d[0], d[1], docs) for d in docs}
    out, shapley = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        left = {d[0]: d[2] or "" for d in docs}
        for step, letter in enumerate(order, start=1):
            for part in {d[2] or "" for d in docs}:
                inside = [d[0] for d in docs if (d[2] or "") == part]
                gone = [i for i in inside if i in left and letter in fails[i]]
                earlier = [i for i in inside if i not in left and letter in fails[i]]
                kept = [i for i in inside if i in left and i not in gone]
                only = sum(fails[i] == {letter} for i in inside)
                lost = [sum(labels.get(i, (0, 0))[k] == 1 for i in gone) for k in (0, 1)]
                out[part, order, step] = [len(kept), len(gone), len(earlier), only, *lost]
                shapley[part, letter] += len(gone)
            left = {i: p for i, p in left.items() if letter not in fails[i]}
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_all_orders_equal_a_simulation(spark):
    plain = " ".join(f"w{i}" for i in range(230))
    docs = [(1, plain, "en"), (2, plain, "en"), (3, plain, "de"), (4, None, None), (5, "", "en"), (6, "Ab C", "de"),
            (7, "x " * 300, "en"), (8, plain + " #", "de"), (9, " \t" + plain.upper(), "en"), (10, "same $ text", None),
            (11, "same $ text", ""), (12, plain + " é" * 50_000, "de"), (13, plain + "\n", "en")]
    labels = {1: (1, 0), 2: (1, 1), 5: (0, 1), 7: (1, 0), 9: (None, 1), 11: (1, None)}
    rows = spark.createDataFrame([(*d, "x", "y", 7) for d in docs], DOCS)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] * 2, LABELS)
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in audit_filters(rows, marks).collect()}
    assert got == _simulated(docs, labels)


def test_repeated_rows_and_empty_tables(spark):
    marks = spark.createDataFrame([], LABELS)
    assert audit_filters(spark.createDataFrame([], DOCS), marks).count() == 0
    rows = spark.createDataFrame([(1, "a", "en", "", "", 0)] * 3 + [(None, "a", "en", "", "", 0)], DOCS)
    first = audit_filters(rows, marks).where("filter_order = 'EABCD' and step = 1").first()
    assert (first["kept"], first["removed"]) == (1, 3)
