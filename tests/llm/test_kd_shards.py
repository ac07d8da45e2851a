"""Shards by a k-d tree: equal sizes, copies together, and as many passes for many shards as for few."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from burnrate.llm import kd_shards as kd

SCHEMA = "doc_id long, text string, lang string, n_chars long, cell long, shard string, id string"


def _rows(texts):
    return [(i, t, "en" if i % 3 else "de", len(t or ""), 1, "x", "y") for i, t in enumerate(texts)]


@pytest.mark.parametrize("shards", [1, 2, 7, 64])
def test_sizes_slots_and_copies(spark, shards):
    draw = random.Random(4)
    texts = ["".join(draw.choices("abcdé ", k=draw.randint(0, 300))) for _ in range(4000)] + [None, ""] + ["few copies"] * 5 + ["hot " * 20] * 2000
    rows = kd.kd_shards(spark.createDataFrame(_rows(texts), SCHEMA).repartition(3), ["lang", "n_chars"], shards=shards).collect()
    size, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        text = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        homes[text, r["doc_id"] % 3 > 0].add(r["shard"])
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts))) and set(size) == set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(size.values()) / shards
    # Copies of the hot text are dealt by chance, which moves a boundary by some of them.
    assert max(abs(s - mean) for s in size.values()) < 2 * 301 + 0.02 * mean + 5 * 81 * (shards > 1) * 2000 ** 0.5 / 2
    assert len(homes[b"few copies", True]) == len(homes[b"few copies", False]) == 1


def test_tree_cuts_weighted_medians_along_the_widest_axis():
    places = np.array([[0, 0], [0, 9], [1, 0], [1, 9]])
    cells, start, leaf = kd.build_tree(places, np.array([10, 30, 10, 10]), 2)
    # Along the second axis the lower half ends inside the cell (0, 9), after 10 of its bytes.
    assert list(zip(cells.tolist(), start.tolist(), leaf.tolist())) == [(0, 0, 0), (1, 0, 0), (1, 10, 1), (2, 0, 0), (3, 0, 1)]


def test_jobs_do_not_grow_with_shards(spark):
    docs = spark.createDataFrame(_rows([f"text {i}" * (i % 9) for i in range(500)]), SCHEMA)
    tracker, jobs = spark.sparkContext.statusTracker(), []
    for shards in (2, 64):
        spark.sparkContext.setJobGroup(f"shards-{shards}", "")
        kd.kd_shards(docs, ["lang", "n_chars"], shards=shards).collect()
        jobs.append(len(tracker.getJobIdsForGroup(f"shards-{shards}")))
    assert abs(jobs[0] - jobs[1]) <= 2


def test_empty_table(spark):
    assert kd.kd_shards(spark.createDataFrame([], SCHEMA), ["lang", "n_chars"], target_bytes=100).count() == 0
