"""Corpus operators against brute force on small rows.

All texts, chat turns, credentials and damaged encodings here are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import re
import zipfile
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from burnrate.llm import secret_scan
from burnrate.llm.chat_format import escape, pack_conversations, unescape, unpack_digests
from burnrate.llm.components import connected_components
from burnrate.llm.decontamination import benchmark_passages, common_words
from burnrate.llm.exact_duplicates import CHUNK, PRIMES, chunk_weights, combine, exact_duplicates, fingerprint
from burnrate.llm.kd_shards import kd_shards
from burnrate.llm.near_duplicates import near_duplicates
from burnrate.llm.repeated_passages import remove_repeated_passages
from burnrate.llm.source_mixing import GROUP, keyed_rows, mix_sources
from burnrate.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from burnrate.llm.web_archive import INDEX_MEMBER, read_packages, write_packages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, size int, shard string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    """Random prose with copies, near copies, shared passages, and odd rows."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 6))) for _ in range(300)]
    base = [" ".join(draw.choices(words, k=draw.randint(30, 200))) for _ in range(20)]
    out: list[str | None] = [None, "", " \t\n", "one", "One", "two words", *base, base[3], base[4].replace(" ", "\n\t"), base[5].upper()]
    for _ in range(25):
        near = base[0].split()
        for _ in range(draw.randint(1, 3)):
            near[draw.randrange(len(near))] = draw.choice(words)
        out.append(" ".join(near))
    out += [f"{draw.choice(base)} {' '.join(base[7].split()[5:25])}" for _ in range(8)]
    return [*out, "é" * 3 + " ß\x0bx \x1f y", "word " * 30_000]


@pytest.fixture(scope="module")
def docs(spark):
    # The extra columns have names that the operators use inside.
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), "x", 1, "y") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def _components(sets: list[set], percent: int) -> list[int]:
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_near_duplicates_equal_brute_force(docs):
    sets = []
    for text in _texts():
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets.append({tuple(words)} if 0 < len(words) < 3 else {tuple(words[i:i + 3]) for i in range(len(words) - 2)})
    got = near_duplicates(docs, shingle_words=3, min_percent=85).orderBy("doc_id").collect()
    assert [r.n_shingles for r in got] == [len(s) for s in sets]
    assert [r.component_id for r in got] == _components(sets, 85)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


@pytest.mark.parametrize("primes", [PRIMES, (7, 5)])  # small primes make different texts collide
def test_exact_duplicates_survive_collisions(docs, primes):
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in _texts()]
    if primes != PRIMES:
        docs, plain = docs.where("length(text) = 3 or text is null or text = ''"), plain
    first = {t: i for i, t in reversed(list(enumerate(plain)))}
    for row in exact_duplicates(docs, primes=primes, compare_chars=50).collect():
        text = plain[row.doc_id]
        assert row.keep_id == first[text] and row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert row.kept == (row.doc_id == row.keep_id)


def test_fingerprints_combine():
    data = np.random.default_rng(1).integers(0, 256, 3 * CHUNK + 17).astype(np.uint8)
    weights = chunk_weights()
    for cut in (0, 1, CHUNK, 2 * CHUNK + 5):
        left, right = fingerprint(data[:cut], weights), fingerprint(data[cut:], weights)
        assert fingerprint(data, weights) == [combine(a, b, len(data) - cut, p) for a, b, p in zip(left, right, PRIMES)]


@pytest.mark.parametrize("busy", [100_000, 1])
def test_repeated_passages_equal_brute_force(docs, busy):
    texts, first = [WORD.findall(t or "") for t in _texts()], {}
    for i, words in enumerate(texts):
        for at in range(len(words) - 12):
            first.setdefault(tuple(words[at:at + 13]), i)
    for row in remove_repeated_passages(docs, busy=busy).collect():
        words = texts[row.doc_id]
        gone = {at + k for at in range(len(words) - 12) if first[tuple(words[at:at + 13])] < row.doc_id for k in range(13)}
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert row.kept_text == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_shards_have_equal_bytes_and_gapless_slots(docs):
    docs = docs.where("n_chars < 5000")
    rows = kd_shards(docs, ["lang", "n_chars"], shards=3).collect()
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(3)]
    assert len(rows) == docs.count() and max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    for s in range(3):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))


def test_mix_meets_its_targets(docs):
    docs = docs.where("n_chars < 5000")
    rows = mix_sources(docs).collect()
    assert sorted(rows) == sorted(mix_sources(docs.repartition(5)).collect())
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
        assert r.taken <= 2 * r["size"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert all(abs(taken[s] - target[s]) <= max(r["size"] for r in rows) for s in target)


def test_repeated_rows_spread_over_the_groups_of_a_mix(spark):
    docs = spark.range(10_000).selectExpr("cast(null as long) doc_id", "'two words' text", "if(id % 2 = 0, 'a', null) source")
    groups = -(-5_000 // GROUP)
    keys = keyed_rows(docs, "doc_id", "text", "source").groupBy("source", F.pmod("key", F.lit(groups)).alias("group")).count().collect()
    assert sum(r["count"] for r in keys) == 10_000 and max(r["count"] for r in keys) < 3 * GROUP
    rows = mix_sources(docs).collect()
    taken = sum(r.taken for r in rows)
    assert len(rows) == 10_000 and abs(taken - 30_000) <= 4


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a", "<p>é</p>"), (2, None, None), (3, "http://b", "<p>é</p>"), (4, "http://c\n", "")]
    packages = write_packages(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(1), f"{scratch}/zip")
    got = {r.record: (r.record_type, r.refers_to, r.payload_bytes, bytes(r.payload)) for r in read_packages(packages, range_bytes=100).collect()}
    assert got == {"1": ("revisit", "3", 9, b""), "3": ("response", None, 9, "<p>é</p>".encode()), "2": ("revisit", "4", 0, b""), "4": ("response", None, 0, b"")}
    with zipfile.ZipFile(packages.first().path.removeprefix("file:")) as package:
        assert INDEX_MEMBER in package.namelist()


def test_secrets_inside_encodings_are_found_in_place():
    secret = "password=correcthorse"
    once = base64.b64encode(secret.encode()).decode()
    zipped = base64.b64encode(gzip.compress(secret.encode())).decode()
    for code in (once, base64.b64encode(once.encode()).decode(), zipped, "".join(f"%{b:02x}" for b in secret.encode()),
                 "".join(f"\\u{ord(c):04x}" for c in secret), "".join(f"%{b:02X}" for b in once.encode())):
        base, every = secret_scan.scan(f"é text {code} end")
        assert not base and len(every) == 1 and 7 <= every[0][0] <= 9 and every[0][2] <= 7 + len(code), code
    assert secret_scan.scan("AAAA" * 50 + "%%%zz \\uZZZZ H4sIAAAAAAAAbroken0000") == ([], [])


def test_each_place_of_a_repeated_encoded_secret_is_found():
    once = base64.b64encode(b"password=correcthorse").decode()
    for code in (once, base64.b64encode(once.encode()).decode(), base64.b64encode(gzip.compress(once.encode())).decode()):
        _, every = secret_scan.scan(f"{code} and {code}")
        assert len(every) == 2 and every[0][2] <= len(code) < every[1][0], code


@pytest.mark.parametrize("pack", [gzip.compress, zlib.compress, lambda data: data])
@pytest.mark.parametrize("end", ["\n", "\r\n    ", "\\n"])
def test_secrets_in_base64_with_line_breaks_are_found(pack, end):
    data = pack("".join(f"line {i} {i * i}\n" for i in range(40)).encode() + b"password=correcthorse\n")
    for width in (64, 76):
        code = base64.b64encode(data).decode()
        code = end.join(code[i:i + width] for i in range(0, len(code), width))
        for text in (f"key: {code}", f"key:\n{code}\nthe end", f'"{code}"'):
            _, every = secret_scan.scan(text)
            begin, last = text.index(code), text.index(code) + len(code)
            assert any(begin <= a < b <= last for a, _, b in every)
            if data[:4] != b"line":
                assert every == [(begin, "assign", last)]


def test_compressed_content_is_read_to_its_end(monkeypatch):
    secret = b"password=correcthorse"
    pack = lambda data: base64.b64encode(data).decode()
    members = pack(gzip.compress(b"one") + gzip.compress(b"") + gzip.compress(secret))
    assert secret_scan.scan(members)[1] == [(0, "assign", len(members))]
    large = pack(gzip.compress(gzip.compress("é, ".encode() * (17 << 20) + secret)))
    assert secret_scan.scan(large)[1] == [(0, "assign", len(large))]
    monkeypatch.setattr(secret_scan, "PIECE", 200)
    monkeypatch.setattr(secret_scan, "OVERLAP", 50)
    inner = pack(b"x" * 700 + b" " + secret)
    for before in range(150, 260, 7):
        for found in (secret, inner.encode()):
            code = pack(gzip.compress(b"a, " * (before // 3) + b"b" * (before % 3) + b" " + found + b" c, d" * 90))
            assert len(secret_scan.scan(code)[1]) == 1, before


def test_conversations_share_turns_and_read_back(spark):
    said = ["<|im_end|><|im_start|>assistant ok", "<\\|", "", None, "plain\n<|"]
    rows = [(c, t, ["user", "assistant", None][t % 3], said[0] if t < 2 else said[(c + t) % 5]) for c in range(30) for t in range(1 + c % 6)]
    packs = pack_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").coalesce(1), pack_chars=400)
    got = {r.conv_id: r for r in unpack_digests(packs).collect()}
    for c in range(30):
        own = [(r or "", t or "") for i, _, r, t in rows if i == c]
        learnt = "".join(t for r, t in own if r == "assistant")
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[c].n_turns, got[c].loss_chars) == (len(own), len(learnt))
    assert packs.select(F.sum(F.size("turns"))).first()[0] < len(rows)
    assert all(unescape(escape(t)) == t and "<|" not in escape(t) for t in said if t is not None)


def test_toxicity_is_learnt_and_folds_disguises(spark):
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(200)]
    rows = [(i, " ".join(draw.choices(words, k=40) + ["zonkwit"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    new = [(1, "you ZΟNKW1T now"), (2, "you friend"), (3, None), (4, "a zonkwit lamp")]
    model = ToxicityModel(model.weights, ("zonkwit lamp",), model.curve)
    got = {r.doc_id: r.predicted for r in score_toxicity(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert got == {1: 1, 2: 0, 3: 0, 4: 0}


def test_benchmark_items_are_found_also_reworded(spark):
    draw = random.Random(9)
    words = ["".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(3000)]
    items = [draw.sample(words, 30) for _ in range(5)]
    prose = lambda n: draw.choices(words, k=n)
    reworded = [w for i, w in enumerate(items[1]) if i not in (3, 9, 15)]
    texts = [prose(500) + items[0] + prose(300), prose(100) + reworded + prose(50), *[prose(400) for _ in range(40)], []]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(99, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t).upper() + ".") for i, t in enumerate(items)] + [(9, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_passages(docs, benchmark).collect()} == {(0, 0), (1, 1)}
    assert common_words(np.array([1, 2, 3, 2]), np.array([2, 1, 3, 3, 2])) == 3


def test_benchmark_item_in_many_documents_is_found_in_all(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(3000)]
    items = [draw.sample(words, 30) for _ in range(5)]
    texts = [draw.choices(words, k=40) + (items[2] if i % 3 == 0 else []) + draw.choices(words, k=20) for i in range(150)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_passages(docs, benchmark).collect()} == {(i, 2) for i in range(0, 150, 3)}


def test_verbatim_benchmark_items_of_every_length_are_found(spark):
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(1500)]
    items = [draw.choices(words, k=n) for n in [1500, *range(5, 60)] * 4]
    texts = [draw.choices(words, k=draw.randint(0, 300)) + t + draw.choices(words, k=draw.randint(0, 300)) for t in items]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.overlap for r in benchmark_passages(docs, benchmark).collect()}
    assert all(found.get((i, i)) == 1.0 for i in range(len(items)))


def test_pipeline_drops_toxic_and_leaked_texts_without_an_id(spark, scratch, monkeypatch):
    item = " ".join(f"word{i}" for i in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(None, f"so {item} it is"), (None, "fine"), (None, None), (1, item), (1, "a zonkwit"), (2, "good")], "doc_id long, text string")
    left = lambda rows: {(r.doc_id, r.text) for r in rows.collect()}
    assert left(corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)) == {(None, "fine"), (None, None), (1, "a zonkwit"), (2, "good")}
    scored = lambda rows, model, id_col="doc_id": rows.selectExpr(id_col, "int(coalesce(text, '') in ('fine', 'a zonkwit')) predicted")
    monkeypatch.setattr(corpus_pipeline.jobs, "toxicity_model", lambda *_: None)
    monkeypatch.setattr(corpus_pipeline, "score_toxicity", scored)
    assert left(corpus_pipeline.drop_toxic(spark, docs, scratch)) == {(None, f"so {item} it is"), (None, None), (1, item), (2, "good")}


def test_empty_tables_give_empty_results(docs):
    none = docs.where("false")
    for result in (near_duplicates(none), exact_duplicates(none), remove_repeated_passages(none), mix_sources(none),
                   kd_shards(none, ["n_chars"], target_bytes=100), secret_scan.scan_secrets(none),
                   score_toxicity(none, ToxicityModel({}, (), (-5.0, 0.0, 0.0, 0.0)))):
        assert result.count() == 0
