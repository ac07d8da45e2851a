"""Token alignment against encoding whole texts and adding up the bytes of their tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from burnrate.llm import token_alignment as ta

SCHEMA = "doc_id long, text string, n_a string, link string"
TEXTS = ["a  b\tcé漢🙂 x  ", "plain words, plain words.", "<|endoftext|> stays text </s> <s>", None, "", " ", "\n", "\n lead", "x\n\ny z ",
         "literal ▁ mark", "ok ▁x ok", "naïve    no-break", "é combining", "tab\t tab", "\x00\x1f control", "👩‍👩‍👧 family 🙂🙂",
         "don't we'll 123456 3.14", "plain words, plain words."]


@pytest.fixture(scope="module")
def pair():
    folder = os.environ["TOKENIZER_DIR"]
    return ta.TokenizerPair(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def _aligned(text, pair):
    """Groups and links of a text, from running sums of token lengths."""
    if not text:
        return None
    ids = [pair.first.encode(" " + text, add_special_tokens=False).ids, pair.second.encode(text)]
    ends = []
    for tokens, table in zip(ids, (pair.first_bytes, pair.second_bytes)):
        if b"".join(table[t] for t in tokens) != (" " + text).encode():
            return None
        at, mine = 0, {}
        for i, t in enumerate(tokens):
            at += len(table[t])
            mine[at] = i
        ends.append(mine)
    groups, links, a, b = [], [], 0, 0
    for cut in sorted(ends[0].keys() & ends[1].keys()):
        to_a, to_b = ends[0][cut] + 1, ends[1][cut] + 1
        groups.append(",".join(map(str, ids[0][a:to_a])) + "|" + ",".join(map(str, ids[1][b:to_b])))
        links.append((ids[0][to_a - 1], ids[1][to_b - 1]))
        a, b = to_a, to_b
    return len(ids[0]), len(ids[1]), ";".join(groups), links


def _expected(texts, pair):
    found = [_aligned(t, pair) for t in texts]
    counts = Counter(link for x in found if x for link in x[3])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for x in found:
        if x is None:
            yield (0, 0, 0, 0, 0, 0, "", "")
        else:
            n_a, n_b, groups, links = x
            yield (n_a, n_b, len(links), len(links), sum(counts[k] == most[k[1]] for k in links), sum(counts[k] for k in links),
                   groups, hashlib.sha256(groups.encode()).hexdigest())


def test_equals_whole_texts(spark, pair):
    rng = random.Random(3)
    signs = "ab cd  éñ漢字🙂\t\n.,'s!▁0129  "
    texts = TEXTS + ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(300)]
    rows = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r["doc_id"]: tuple(r)[1:] for r in ta.align_tokens(rows).collect()}
    assert got == dict(enumerate(_expected(texts, pair)))
    brief = ta.align_tokens(rows, with_groups=False).select("doc_id", "groups", "groups_sha256")
    assert all(r["groups"] is None and r["groups_sha256"] == got[r["doc_id"]][-1] for r in brief.collect())


def test_long_texts_in_segments_and_forgetting(pair, monkeypatch):
    monkeypatch.setattr(ta, "SEGMENT", 50)
    text = "one two, three " * 40 + "x" * 300 + " four"
    words = ta._Words(pair)
    parts = list(ta._segments(text, True))
    assert len(parts) > 5 and " ".join(w for p in parts for w in p) == text
    places = [words[w] for p in parts for w in p]
    words.learn()
    assert "".join(words.groups[p] for p in places) == _aligned(text, pair)[2] + ";"
    places = ta._placed([text], ta._Words(pair))
    assert [len(p) for p in places] == [sum(map(len, parts))]


def test_vocabularies_with_tokens_across_cuts_take_whole_texts(pair):
    words = ta._Words(pair)
    pair.by_word, kept = False, pair.by_word
    try:
        assert list(ta._segments("a b", False)) == [["a b"]]
        place = words["a b"]
        words.learn()
        assert words.groups[place] == _aligned("a b", pair)[2] + ";"
    finally:
        pair.by_word = kept


def test_empty_table_and_repeated_rows(spark):
    assert ta.align_tokens(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(None, "word", "", "")] * 2, SCHEMA)
    assert ta.align_tokens(rows).select(F.sum("count_sum")).first()[0] == 4
