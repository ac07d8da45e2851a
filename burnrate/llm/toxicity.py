"""Toxicity scores from a weighted lexicon.

The lexicon holds words and word beginnings that are much more common in
texts marked toxic. Texts are folded first: look-alike letters and digits that
stand for letters become the plain letter, and letters set apart
(``i-d-i-o-t``) become one word. One Aho-Corasick pass finds all entries and
exception phrases, a second one those disguised by accents; an entry inside a
phrase does not count. Weights are normalised by length and turned into a
probability.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters of other scripts that look like Latin ones, and signs used in place of letters.
LOOK_ALIKES = dict(zip("авекмнорстухіјѕԁοαεικνρτυ", "abekmhopctyxijsdoaeikvptu")) | dict(zip("013457@$", "oieastas"))
PUNCTUATION = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~"
_FOLD = str.maketrans(LOOK_ALIKES | dict.fromkeys(PUNCTUATION, " ") | dict.fromkeys(map(chr, range(0x300, 0x370)), "")
                      | {chr(0xFF41 + i): chr(97 + i) for i in range(26)}
                      | dict.fromkeys("­​‌‍⁠﻿", ""))
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "idiot proof")
_NO_ACCENTS = {c: unicodedata.normalize("NFD", chr(c))[0] for c in range(0xC0, 0x250)}
PREFIX = range(3, 13)
_SPELT_OUT = re.compile(r"(?: \w(?= )){3,}")


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon weights, phrases that do not count, and the logistic curve over the features.

    An entry that ends in a space is a whole word, any other a word's beginning.
    """

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    curve: tuple[float, ...]


def fold(text: str) -> str:
    """Lower case without disguises but with accents, each word between single spaces."""
    plain = text if text.isascii() else unicodedata.normalize("NFC", text)
    words = f" {' '.join(plain.lower().translate(_FOLD).split())} "
    return _SPELT_OUT.sub(lambda run: " " + run[0].replace(" ", ""), words)


def _automaton(weights: dict[str, float], exceptions: Sequence[str]) -> ahocorasick.Automaton:
    entries = ahocorasick.Automaton()
    for term, weight in weights.items():
        entries.add_word(f" {term}", (len(term), weight))
    for phrase in map(fold, exceptions):
        if phrase.strip():
            entries.add_word(phrase, (len(phrase) - 1, None))
    entries.make_automaton() if len(entries) else None
    return entries


def _counting_hits(folded: str, entries: ahocorasick.Automaton) -> list[tuple[int, float]]:
    """Start and weight of each lexicon entry in the text that no exception phrase covers whole."""
    forms = [] if not len(entries) else [folded] if folded.isascii() else [folded, folded.translate(_NO_ACCENTS)]
    found = {(end, end - length, weight) for form in forms for end, (length, weight) in entries.iter(form)}
    counting, phrase_start = [], len(folded)
    # From the end of the text on, the earliest start of the phrases seen tells whether one covers the entry.
    for _, start, weight in sorted(found, key=lambda hit: (-hit[0], hit[2] is not None)):
        if weight is None:
            phrase_start = min(phrase_start, start)
        elif start < phrase_start:
            counting.append((start, weight))
    return counting


def _features(text: str, entries: ahocorasick.Automaton) -> list[float]:
    folded = fold(text)
    total = math.fsum(weight for _, weight in _counting_hits(folded, entries))
    return [1.0, float(total > 0), math.log1p(total), math.log1p(1000 * total / max(folded.count(" ") - 1, 1))]


def _scored(rows: DataFrame, model: ToxicityModel, features: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = _automaton(model.weights, model.exceptions)
        for batch in batches:
            table = np.array([_features(t.as_py() or "", entries) for t in batch.column("text")]).reshape(-1, 4)
            if features:
                value = pa.array(table.tolist(), pa.list_(pa.float64()))
            else:
                value = pa.array(1 / (1 + np.exp(-np.clip(table @ np.array(model.curve), -30, 30))))
            yield pa.RecordBatch.from_arrays([batch.column("id"), value], names=["id", "value"])

    return rows.select("id", "text").mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, value {'array<double>' if features else 'double'}")


def _counts(texts: DataFrame, lister: Callable[[], Callable[[str], set[str]]]) -> DataFrame:
    """In how many toxic and other texts each term stands.

    ``lister`` is called once a task and gives the function that lists a folded text's terms.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms_of = lister()
        for batch in batches:
            counts = Counter(), Counter()
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                counts[toxic].update(terms_of(fold(text or "")))
            terms = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array([counts[1][t] for t in terms], pa.int64()),
                                              pa.array([counts[0][t] for t in terms], pa.int64())], names=["term", "toxic", "clean"])

    return texts.mapInArrow(run, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _words_and_beginnings(folded: str) -> set[str]:
    words = set(folded.split())
    return {w[:n] for w in words for n in PREFIX if n <= len(w)} | {f"{w} " for w in words}


def _phrases_around(weights: dict[str, float]) -> Callable[[str], set[str]]:
    """Lists the pairs of neighbouring words that hold a lexicon entry."""
    entries = _automaton(weights, ())

    def phrases(folded: str) -> set[str]:
        found = set()
        for start, _ in _counting_hits(folded, entries):
            end = folded.index(" ", start + 1)
            found |= {folded[folded.rfind(" ", 0, start):end]} if start else set()
            found |= {folded[start:folded.index(" ", end + 1)]} if end + 1 < len(folded) else set()
        return {phrase.strip() for phrase in found}

    return phrases


def _choose(terms: dict[str, tuple[int, float]]) -> dict[str, float]:
    """Of entries that contain each other keep the shortest, extended while it covers nearly the same texts."""
    longer: dict[str, list[str]] = {}
    for term in terms:
        if not term.endswith(" "):
            longer.setdefault(term[:-1], []).append(term)
    chosen: dict[str, float] = {}
    covered: set[str] = set()
    for term in sorted(terms, key=lambda t: (len(t), t)):
        if any(term[:n] in covered for n in PREFIX if n < len(term)):
            continue
        covered.add(term)
        best = term
        while same := [t for t in longer.get(best, ()) if terms[t][0] >= 0.95 * terms[term][0]]:
            best = min(same, key=lambda t: (-terms[t][0], t))
        chosen[best] = terms[best][1]
    return chosen


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                   sample_rows: int = 20_000, exceptions: Sequence[str] = EXCEPTIONS) -> ToxicityModel:
    """Learn lexicon and curve from ``labels`` (``id_col``, ``label_col`` 0 or 1).

    Uses at most ``sample_rows`` labelled rows, chosen by a hash of the id.
    Rows without id or label are left out. Pairs of words that hold an entry
    but stand in clean texts join the ``exceptions`` given. Without any toxic
    text the model gives every text the same low score.
    """
    sample = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("id is not null and toxic in (0, 1)")
              .orderBy(F.xxhash64("id"), "id", "toxic").limit(sample_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(sample), "id").checkpoint()
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    lift = ((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.col("clean") + 0.5) / (clean + 1))
    rows = (_counts(texts, lambda: _words_and_beginnings).withColumn("weight", F.log(lift))
            .where((F.col("toxic") >= 5) & (F.col("toxic") > 2 * F.col("clean")) & (lift > 10)).collect())
    weights = _choose({r["term"]: (r["toxic"], r["weight"]) for r in rows})
    harmless = _counts(texts, lambda: _phrases_around(weights)).where((F.col("clean") >= 5) & (F.col("clean") > 2 * F.col("toxic")) & (lift < 0.5))
    learnt = sorted(r["term"] for r in harmless.select("term").collect())
    model = ToxicityModel(weights, (*exceptions, *learnt), (0.0, 0.0, 0.0, 0.0))
    found = _scored(texts, model, features=True).join(F.broadcast(sample), "id").select("value", "toxic").collect()
    x, y = np.array([r["value"] for r in found]).reshape(-1, 4), np.array([r["toxic"] for r in found], dtype=float)
    curve = np.zeros(4)
    for _ in range(25):  # Newton steps with a small penalty, which keeps separable data finite
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        curve += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(4), x.T @ (y - p) - 0.1 * curve)
    return ToxicityModel(weights, model.exceptions, tuple(curve.tolist()) if toxic else (-5.0, 0.0, 0.0, 0.0))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, score (0 to 1) and predicted (1 from 0.5 on).

    Whole texts are scored; null counts as empty. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return _scored(rows, model, features=False).select(F.col("id").alias(id_col), F.col("value").alias("score"), (F.col("value") >= 0.5).cast("int").alias("predicted"))


def held_out(id_col: str) -> Column:
    """Whether a document is kept out of training: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))
