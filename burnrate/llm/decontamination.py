"""Benchmark passages in a corpus, found by latent semantic retrieval.

Documents are cut into passages, each described by the TF-IDF weights of the
benchmark's words. A randomised singular value decomposition over all
passages gives a small space in which passages and benchmark items are
compared by cosine. Its random projection adds each passage, with a random
sign, to one of a few sums; being linear, it needs no weights beforehand, so
one pass gives both the word counts and the projection. Candidates count if
most of the item's words stand there in order; looser matches must also
contain the item's answer.

A short item is lost in a long passage, so items of similar length have
passages and a space of their own. Verbatim copies do not depend on any space:
wherever an item's rarest word stands, the words around it are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnrate.llm.hashing import Words, mix, run_hashes, slices, text_bytes, words_of

MAX_ITEMS = 100_000
MAX_DIMENSIONS = 512
#: Bounds the table of words by dimensions that every task holds.
MAX_CELLS = 32 << 20
#: Passages are at least two blocks of this many words, however short the items.
MIN_STRIDE = 16
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[c for c in range(33, 127) if not chr(c).isalnum()]] = 0x20


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit for each word of ``a``."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = state = (1 << len(a)) - 1
    for word in b.tolist():
        hit = state & places.get(word, 0)
        state = (state + hit | state - hit) & full
    return len(a) - state.bit_count()


def _same_passage(item: np.ndarray, words: np.ndarray, sure: float, likely: float) -> float:
    """The share of an item's words found in order at the best place, or 0 if that is not enough."""
    width = len(item) + len(item) // 3
    inside = np.concatenate([[0], np.cumsum(np.isin(words, item))])
    begin = int(np.argmax(inside[min(width, len(words)):] - inside[:len(inside) - min(width, len(words))]))
    place = words[begin:begin + width]
    share = common_words(item, place) / len(item)
    answer = item[-max(1, len(item) // 4):]
    return share if share >= sure or share >= likely and common_words(answer, place) >= 0.8 * len(answer) else 0.0


class _Passages:
    """Benchmark terms by passage: entry i is term[i] in passage[i], ``times[i]`` times."""

    def __init__(self, words: Words, vocabulary: np.ndarray, stride: int) -> None:
        sizes = np.diff(words.first)
        blocks = np.maximum(1, -(-sizes // stride))
        self.first = np.concatenate([[0], np.cumsum(blocks)])
        self.count = int(self.first[-1])
        at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
        self.known = known = np.flatnonzero(vocabulary[at] == words.hashes)
        self.known_term = at[known]
        self.text = text = np.searchsorted(words.first, known, side="right") - 1
        block = self.first[text] + (known - words.first[text]) // stride
        before = block[block > self.first[text]] - 1  # a passage is a block and the next one
        code = np.concatenate([block * len(vocabulary) + at[known], before * len(vocabulary) + at[known][block > self.first[text]]])
        code, self.times = np.unique(code, return_counts=True)
        self.passage, self.term = code // len(vocabulary), code % len(vocabulary)

    def vectors(self, weights: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the passages with any weight, and their latent vectors."""
        value = np.sqrt(self.times) * weights[self.term]
        keep = np.flatnonzero(value)
        numbers, starts = np.unique(self.passage[keep], return_index=True)
        if not len(numbers):
            return numbers, np.zeros((0, basis.shape[1]), dtype=np.float32)
        value = value[keep]
        ends = np.append(starts[1:], len(keep))
        value = (value / np.repeat(np.sqrt(np.add.reduceat(value ** 2, starts)), ends - starts)).astype(np.float32)
        terms, out = self.term[keep], np.empty((len(numbers), basis.shape[1]), dtype=np.float32)
        for i in range(0, len(starts), 64):  # few enough for the processor's cache
            begin, end = starts[i], ends[min(i + 64, len(ends)) - 1]
            part = basis[terms[begin:end]]
            part *= value[begin:end, None]
            np.add.reduceat(part, starts[i:i + 64] - begin, out=out[i:i + 64])
        return numbers, out


class _Verbatim:
    """Finds exact copies of items by their rarest words."""

    def __init__(self, items: Words, numbers: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> None:
        begin, end = items.first[numbers], items.first[numbers + 1]
        place = np.array([np.argmin(counts[terms[a:b]]) for a, b in zip(begin, end)], dtype=np.int64)
        order = np.argsort(terms[begin + place], kind="stable")
        self.item, self.place, self.size = order, place[order], (end - begin)[order]
        self.hash = run_hashes(items.hashes, begin, end)[order]
        self.first = np.searchsorted(terms[begin + place][order], np.arange(len(counts) + 1))

    def find(self, words: Words, found: _Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Texts, items and first words of all copies."""
        fits = np.diff(self.first)[found.known_term]
        out, done = [], np.concatenate([[0], np.cumsum(fits)])
        at = 0
        while at < len(fits):  # many items may share their rarest word
            to = max(at + 1, int(np.searchsorted(done, done[at] + (1 << 20), side="right")) - 1)
            word = np.repeat(np.arange(at, to), fits[at:to])
            entry = self.first[found.known_term[word]] + np.arange(len(word)) - (done[word] - done[at])
            start, text = found.known[word] - self.place[entry], found.text[word]
            inside = np.flatnonzero((start >= words.first[text]) & (start + self.size[entry] <= words.first[text + 1]))
            entry, start, text = entry[inside], start[inside], text[inside]
            out.append(np.stack([text, self.item[entry], start, self.hash[entry].view(np.int64), start + self.size[entry]]))
            at = to
        text, item, start, wanted, end = np.concatenate([np.zeros((5, 0), np.int64), *out], axis=1)
        same = run_hashes(words.hashes, start, end) == wanted.view(np.uint64)
        return text[same], item[same], start[same]


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


class _Group:
    """Items of similar length, with passages and a latent space that suit them."""

    def __init__(self, known: Words, numbers: np.ndarray, groups: int) -> None:
        self.numbers = numbers
        self.texts = [known.hashes[known.first[i]:known.first[i + 1]] for i in numbers]
        hashes, sizes = np.concatenate(self.texts), [len(t) for t in self.texts]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        self.items = Words(known.data[:0], bounds, hashes, hashes, bounds, hashes)
        self.vocabulary, self.terms = np.unique(hashes, return_inverse=True)
        self.stride = max(MIN_STRIDE, max(sizes) + max(sizes) // 3)
        self.size = min(len(self.vocabulary), len(numbers) + 32, MAX_DIMENSIONS, max(32, MAX_CELLS // groups // len(self.vocabulary)))

    def empty_table(self) -> np.ndarray:
        """Sums of the passages' terms by term and place; place ``size`` counts passages with the term, and the last term all passages."""
        return np.zeros((len(self.vocabulary) + 1, self.size + 1))

    def add(self, table: np.ndarray, seeds: np.ndarray, found: _Passages) -> None:
        blocks = np.diff(found.first)
        draw = mix(np.repeat(seeds, blocks) + mix(np.arange(found.count) - np.repeat(found.first[:-1], blocks)))
        place, sign = (draw >> np.uint64(1)) % np.uint64(self.size), 1.0 - 2.0 * (draw & np.uint64(1))
        np.add.at(table, (found.term, place[found.passage].astype(np.int64)), np.sqrt(found.times) * sign[found.passage])
        table[:-1, self.size] += np.bincount(found.term, minlength=len(self.vocabulary))
        table[-1, self.size] += found.count

    def fit(self, table: np.ndarray) -> None:
        """Derive weights and space from the sums over all passages."""
        counts, total = table[:-1, self.size], max(table[-1, self.size], 1)
        # No weight is 0: the words of an item that many documents hold are common for that very reason.
        self.weights = np.log((total + 1) / (counts + 1)) + 1
        table = table[:-1, :self.size] * self.weights[:, None]
        # The items outweigh the corpus, so that none falls outside the space.
        n, own = len(self.numbers), _Passages(self.items, self.vocabulary, 1 << 40)
        draws = np.random.default_rng(11).standard_normal((n, self.size)) * 4 * np.linalg.norm(table) / np.sqrt(self.size * n)
        value = np.sqrt(own.times) * self.weights[own.term]
        norm = np.sqrt(np.bincount(own.passage, value ** 2, minlength=n))
        np.add.at(table, own.term, (value / np.maximum(norm[own.passage], 1e-12))[:, None] * draws[own.passage])
        self.basis = np.linalg.qr(table)[0].astype(np.float32)
        self.wanted = _unit(own.vectors(self.weights, self.basis)[1])
        self.verbatim = _Verbatim(self.items, np.arange(n), self.terms, counts)

    def search(self, words: Words, best: dict[tuple[int, int], tuple[float, float]], min_cosine: float, sure: float, likely: float) -> None:
        """Add the items found to ``best``: (overlap, cosine) by text and item."""
        found = _Passages(words, self.vocabulary, self.stride)
        places, vectors = found.vectors(self.weights, self.basis)

        def keep(text: int, item: int, share: float, cosine: float) -> None:
            key = text, int(self.numbers[item])
            best[key] = max(best.get(key, (0.0, 0.0)), (share, cosine))

        texts, copies, starts = self.verbatim.find(words, found)
        rows = np.searchsorted(places, found.first[texts] + (starts - words.first[texts]) // self.stride)
        for i in range(0, len(rows), 4096):
            cosines = np.einsum("ij,ij->i", _unit(vectors[rows[i:i + 4096]]), self.wanted[copies[i:i + 4096]])
            for text, item, cosine in zip(texts[i:i + 4096].tolist(), copies[i:i + 4096].tolist(), cosines.tolist()):
                keep(text, item, 1.0, cosine)
        for begin in range(0, len(places), 4096):
            cosines = _unit(vectors[begin:begin + 4096]) @ self.wanted.T
            for row, item in zip(*np.nonzero(cosines >= min_cosine)):
                place = places[begin + row]
                text = int(np.searchsorted(found.first, place, side="right")) - 1
                if best.get((text, int(self.numbers[item])), (0.0,))[0] == 1.0:
                    continue
                start = words.first[text] + (place - found.first[text]) * self.stride
                share = _same_passage(self.texts[item], words.hashes[start:min(start + 2 * self.stride, words.first[text + 1])], sure, likely)
                if share:
                    keep(text, item, share, float(cosines[row, item]))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", min_cosine: float = 0.5, sure: float = 0.8, likely: float = 0.6) -> DataFrame:
    """Documents that contain a benchmark item, or most of it.

    Returns ``id_col``, ``item_col``, cosine and overlap (share of the item's
    words found in order), one row for each document and item. An overlap of
    ``sure`` is enough; from ``likely`` on, the item's last quarter, which
    holds its answer, must be there too. Case and punctuation are ignored.
    Verbatim copies are all found; ``min_cosine`` only limits reworded ones.

    The benchmark must have at most ``MAX_ITEMS`` rows; it is sent to every
    task. Items without text match nothing.
    Null texts are empty. Other columns are ignored.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col("text").cast("string").alias("text")).where("text is not null").limit(MAX_ITEMS + 1).toArrow()
    if len(items) > MAX_ITEMS:
        raise ValueError(f"a benchmark has at most {MAX_ITEMS} items")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    item_type, id_type = benchmark.schema[item_col].dataType.simpleString(), docs.schema["id"].dataType.simpleString()
    result = f"id {id_type}, item {item_type}, cosine double, overlap double"
    named = lambda rows: rows.withColumnsRenamed({"id": id_col, "item": item_col})
    data, bounds = text_bytes(items.column("text").combine_chunks()) if len(items) else (np.zeros(0, np.uint8), np.zeros(1, np.int64))
    known = words_of(_PLAIN[data[:bounds[-1]]], bounds, lower=True)
    if not len(known.hashes):
        return named(docs.sparkSession.range(0).selectExpr(*[f"cast(null as {c.split()[1]}) as {c.split()[0]}" for c in result.split(", ")]))
    names, lengths = items.column("item").to_pylist(), np.diff(known.first)
    # From the longest item down, each group spans a factor of two in length.
    kinds = np.where(lengths > 0, np.log2(lengths.max() / np.maximum(lengths, 1)).astype(int), -1)
    kinds = np.minimum(kinds, max(0, int(np.log2(max(1, lengths.max() / MIN_STRIDE))) + 1))
    present = np.unique(kinds[kinds >= 0])
    groups = [_Group(known, np.flatnonzero(kinds == k), len(present)) for k in present]
    offsets = np.cumsum([0, *[len(g.vocabulary) + 1 for g in groups]])

    def texts_of(batches: Iterator[pa.RecordBatch], key: str = "id") -> Iterator[tuple[pa.Array, Words]]:
        for batch in batches:
            for at, to, body, ends in slices(batch.column("text")):
                yield batch.column(key).slice(at, to - at), words_of(_PLAIN[body], ends, lower=True)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [g.empty_table() for g in groups]
        for ids, words in texts_of(batches, "seed"):
            for group, table in zip(groups, tables):
                group.add(table, ids.to_numpy().view(np.uint64), _Passages(words, group.vocabulary, group.stride))
        for offset, table in zip(offsets, tables):
            term, place = np.nonzero(table)
            for i in range(0, len(term), 1 << 16):
                at = term[i:i + (1 << 16)], place[i:i + (1 << 16)]
                yield pa.RecordBatch.from_arrays([pa.array((at[0] + offset).astype(np.int32)), pa.array(at[1].astype(np.int32)), pa.array(table[at])],
                                                 names=["term", "place", "x"])

    # Each task sends its tables once, so the number of tasks is held to what runs at once.
    parts = docs.withColumn("seed", F.xxhash64("id")).coalesce(2 * docs.sparkSession.sparkContext.defaultParallelism)
    sums = parts.mapInArrow(project, "term int, place int, x double").groupBy("term", "place").agg(F.sum("x").alias("x")).toArrow()
    term, place, x = (sums.column(c).to_numpy() for c in ("term", "place", "x"))
    for group, offset in zip(groups, offsets):
        table, own = group.empty_table(), (term >= offset) & (term < offset + len(group.vocabulary) + 1)
        table[term[own] - offset, place[own]] = x[own]
        group.fit(table)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, words in texts_of(batches):
            best: dict[tuple[int, int], tuple[float, float]] = {}
            for group in groups:
                group.search(words, best, min_cosine, sure, likely)
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array([t for t, _ in best], pa.int64())), pa.array([names[i] for _, i in best], items.schema.field("item").type),
                pa.array([c for _, c in best.values()], pa.float64()), pa.array([s for s, _ in best.values()], pa.float64())],
                names=["id", "item", "cosine", "overlap"])

    return named(docs.mapInArrow(search, result))
