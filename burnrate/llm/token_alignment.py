"""Alignment of two tokenizers over a corpus.

Both tokenizers cut a text into tokens; where tokens of both end at the same
byte, the text falls into groups that say the same in either vocabulary.
Character offsets of the first tokenizer and byte spans of the second give
coarse cuts. Tokens that hold only a part of a character have no cut of
their own there; the bytes they decode to place them.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from burnrate.llm.hashing import slices
from burnrate.session import work_dir

#: A space between two visible characters. Neither tokenizer joins anything across it.
CUT = re.compile(r"(?<=\S) (?=\S)")
#: Characters of a long text that are worked on at once, and words that a task remembers.
SEGMENT, REMEMBERED = 1 << 20, 500_000
#: New words encoded as one text: few enough that the tokenizers' tables stay small.
TOGETHER = 400


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable ones for themselves, others from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _ends(coarse: np.ndarray, lengths: np.ndarray, partial: np.ndarray) -> np.ndarray:
    """Byte ends of tokens: ``coarse`` ones, and for ``partial`` tokens those that the bytes up to the next coarse cut leave."""
    upto = np.cumsum(lengths)
    places = np.where(partial, len(partial) - 1, np.arange(len(partial)))
    following = np.minimum.accumulate(places[::-1])[::-1]
    return coarse[following] - (upto[following] - upto)


class TokenizerPair:
    """A byte-level tokenizer (``first``) and one of pieces with byte fallback (``second``)."""

    def __init__(self, first_path: str, second_path: str):
        self.first = Tokenizer.from_file(first_path)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_file=second_path)
        letters, special = _byte_letters(), {t.content for t in self.first.get_added_tokens_decoder().values()}
        vocab = self.first.get_vocab()
        self.first_bytes = [b""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            self.first_bytes[i] = token.encode() if token in special else bytes(letters[c] for c in token)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.vocab_size())]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.first_lengths, self.second_lengths = (np.array(list(map(len, t))) for t in (self.first_bytes, self.second_bytes))
        #: Whether words may be encoded apart: no token of either vocabulary reaches across a cut.
        self.by_word = not any(CUT.search(t.decode(errors="replace")) for t in chain(self.first_bytes, self.second_bytes))
        #: The number of a link is its first token's id times ``width`` plus its second token's.
        self.width = len(pieces)
        self.link_type = np.dtype(np.uint32 if len(self.first_bytes) * self.width <= 2 ** 32 else np.uint64)
        #: Ids as text with what follows them: first a comma or bar, second a comma or semicolon.
        self.labels = [f"{i}{end}" for n, ends in ((len(self.first_bytes), ",|"), (self.width, ",;")) for end in ends for i in range(n)]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids and byte ends of both tokenizers for a space and the text; None if a tokenizer changes its bytes."""
        spaced = " " + text
        data = spaced.encode()
        found = self.first.encode(spaced, add_special_tokens=False)
        pieces = self.second.encode(text, return_type="proto").pieces
        spans = np.fromiter(chain.from_iterable(map(attrgetter("id", "begin", "end"), pieces)), np.int64, 3 * len(pieces)).reshape(-1, 3)
        if (b"".join(map(self.first_bytes.__getitem__, found.ids)) != data
                or b"".join(map(self.second_bytes.__getitem__, spans[:, 0].tolist())) != data):
            return None
        chars = np.flatnonzero((np.frombuffer(data, dtype=np.uint8) & 0xC0) != 0x80)
        ids = np.array(found.ids)
        offsets = np.fromiter(chain.from_iterable(found.offsets), np.int64, 2 * len(ids)).reshape(-1, 2)
        a_ends = _ends(np.append(chars, len(data))[offsets[:, 1]], self.first_lengths[ids], np.append(offsets[:-1, 1] > offsets[1:, 0], False))
        b_ends = _ends(spans[:, 2] + 1, self.second_lengths[spans[:, 0]], np.append(spans[:-1, 1] == spans[:-1, 2], False))
        return ids, a_ends, spans[:, 0], b_ends


class _Words(dict):
    """The words a task has met, each with its place, which leads to its groups, links and figures.

    Looking up a word that is new gives it the next place; ``learn`` then
    encodes all new ones.
    """

    def __init__(self, pair: TokenizerPair):
        super().__init__()
        self.pair = pair
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.broken: set[int] = set()
        self.groups: list[str] = []
        self.links, self.upto = array("Q"), array("q", [0, 0, 0])

    def __missing__(self, word: str) -> int:
        place = self[word] = len(self)
        self.new.append(word)
        return place

    def learn(self) -> None:
        """Encode the new words; those that begin and end with a visible character together."""
        joined: list[str] = []
        for word in self.new:
            apart = not self.pair.by_word or not word or word[0].isspace() or word[-1].isspace()
            if joined and (apart or len(joined) == TOGETHER):
                self._encode(joined)
                joined = []
            if apart:
                self._encode([word])
            else:
                joined.append(word)
        if joined:
            self._encode(joined)
        self.new = []

    def _encode(self, words: Sequence[str]) -> None:
        found = self.pair.encode(" ".join(words))
        if found is None and len(words) > 1:
            self._encode(words[:len(words) // 2])
            self._encode(words[len(words) // 2:])
            return
        if found is None:
            self.broken.add(len(self.groups))
            self.groups.append("")
            self.upto.extend(self.upto[-3:])
            return
        a, a_ends, b, b_ends = found
        common = np.zeros(a_ends[-1] + 1, dtype=np.int8)
        common[a_ends] += 1
        common[b_ends] += 1
        cuts = np.flatnonzero(common == 2)
        a_last, b_last = common[a_ends] == 2, common[b_ends] == 2
        a_upto, b_upto = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        self.links.frombytes((a[a_upto - 1].astype(np.uint64) * np.uint64(self.pair.width) + b[b_upto - 1].astype(np.uint64)).tobytes())
        # Groups in writing: each one's tokens of the first kind, then those of the second.
        written = np.empty(len(a) + len(b), dtype=np.int64)
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        written[np.arange(len(a)) + np.append(0, b_upto)[a_group]] = a + len(self.pair.first_bytes) * a_last
        written[np.arange(len(b)) + a_upto[b_group]] = b + 2 * len(self.pair.first_bytes) + self.pair.width * b_last
        labels = list(map(self.pair.labels.__getitem__, written.tolist()))
        ends = np.searchsorted(cuts, np.cumsum([len(w.encode()) + 1 for w in words]), side="right")
        upto = np.stack([a_upto[ends - 1], b_upto[ends - 1], ends], axis=1)
        start = 0
        for end in (upto[:, 0] + upto[:, 1]).tolist():
            self.groups.append("".join(labels[start:end]))
            start = end
        self.upto.frombytes((upto + np.array(self.upto[-3:])).astype(np.int64).tobytes())


def _segments(text: str, by_word: bool) -> Iterator[list[str]]:
    """The words of a text, those of about ``SEGMENT`` characters at a time."""
    at = 0
    while by_word and len(text) - at > SEGMENT and (cut := CUT.search(text, at + SEGMENT)):
        yield CUT.split(text[at:cut.start()])
        at = cut.end()
    yield CUT.split(text[at:]) if by_word else [text[at:]]


def _placed(texts: Sequence[str | None], words: _Words) -> list[np.ndarray]:
    """Each text as places of its words; empty if it has no tokens."""
    none, placed = np.zeros(0, dtype=np.int64), []
    for text in texts:
        parts = [none]
        for part in _segments(text, words.pair.by_word) if text else ():
            parts.append(np.fromiter(map(words.__getitem__, part), np.int64, len(part)))
            if len(words.new) > SEGMENT:
                words.learn()
        placed.append(np.concatenate(parts))
    words.learn()
    return [none if words.broken and not words.broken.isdisjoint(p.tolist()) else p for p in placed]


def _written(places: np.ndarray, words: _Words, step: int = 100_000) -> Iterator[str]:
    """The groups of a text in writing, in parts."""
    for at in range(0, len(places), step):
        text = "".join(map(words.groups.__getitem__, places[at:at + step].tolist()))
        yield text if at + step < len(places) else text[:-1]


def _encoded(docs: DataFrame, paths: tuple[str, str], with_groups: bool) -> DataFrame:
    """Per text all that can be said without the others, and its links."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words(TokenizerPair(*paths))
        for batch in batches:
            for at, to, _, _ in slices(batch.column("text")):
                if len(words) > REMEMBERED or not words.pair.by_word:
                    words.forget()
                texts = _placed(batch.column("text").slice(at, to - at).to_pylist(), words)
                upto = np.array(words.upto).reshape(-1, 3)
                all_links = np.array(words.links).astype(words.pair.link_type)
                figures, links, groups, digests = np.zeros((len(texts), 3), dtype=np.int64), [], [], []
                for i, places in enumerate(texts):
                    each = upto[places + 1] - upto[places]
                    figures[i] = each.sum(axis=0)
                    moved = upto[places, 2] - np.cumsum(each[:, 2]) + each[:, 2]
                    links.append(all_links[np.repeat(moved, each[:, 2]) + np.arange(figures[i, 2])].tobytes())
                    digest, kept = hashlib.sha256(), []
                    for text in _written(places, words):
                        digest.update(text.encode())
                        if with_groups:
                            kept.append(text)
                    groups.append("".join(kept) if with_groups else None)
                    digests.append(digest.hexdigest() if len(places) else "")
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(at, to - at), *map(pa.array, np.ascontiguousarray(figures.T)), pa.array(links, pa.binary()),
                    pa.array(groups, pa.string()), pa.array(digests, pa.string())],
                    names=["id", "n_a", "n_b", "n_links", "links", "groups", "groups_sha256"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, n_a long, n_b long, n_links long, links binary, groups string, groups_sha256 string")


def _unpacked(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All links of a column and the bounds of each row's."""
    column = column.cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    links = np.frombuffer(data, dtype=kind, count=(bounds[-1] - bounds[0]) // kind.itemsize, offset=bounds[0]) if data else np.zeros(0, kind)
    return links, (bounds - bounds[0]) // kind.itemsize


def _link_counts(encoded: DataFrame, kind: np.dtype) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, n = np.unique(_unpacked(batch.column("links"), kind)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(links.astype(np.int64)), pa.array(n, pa.int64())], names=["link", "n"])

    return encoded.select("links").mapInArrow(run, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def align_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None,
                 first: str = "byte_bpe_50k.json", second: str = "piece_bpe_32k.model", with_groups: bool = True) -> DataFrame:
    """Align the tokens of two tokenizers in each text.

    The files lie in ``tokenizer_dir`` (by default the folder that the
    environment variable TOKENIZER_DIR names), on every machine. Texts are
    encoded with a space before them and without special tokens; strings
    that look like these are plain text.

    Returns one row per input row: ``id_col``, n_a and n_b (tokens of each
    kind), n_groups, n_links (pairs of tokens that end together), n_best
    (links whose pair is the most frequent of all texts for its second
    token), count_sum (how often the pairs of all links are found in all
    texts), groups (ids like ``a1,a2|b1;a3|b2,b3``; null unless
    ``with_groups``) and groups_sha256. Texts that are null or empty, or
    whose bytes a tokenizer changes, have no tokens. Repeated rows count each
    time. Other columns are ignored.

    Texts are encoded once; their links are written to the shared work
    folder, counted there and read again. The counts are sent to every task.
    Of two tokens that end together one is the end of the other, so the
    number of pairs is bounded by the bytes in both vocabularies, whatever
    the size of the corpus.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, first), os.path.join(folder, second)
    pair = TokenizerPair(*paths)
    width, kind = pair.width, pair.link_type
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    path = f"{work_dir(docs.sparkSession, 'token-links')}/encoded"
    _encoded(docs, paths, with_groups).write.option("compression", "zstd").parquet(path)
    encoded = docs.sparkSession.read.parquet(path)
    found = _link_counts(encoded, kind).orderBy("link").toArrow()
    links, n = found["link"].to_numpy(), found["n"].to_numpy()
    most = np.zeros(width, dtype=np.int64)
    np.maximum.at(most, links % width, n)
    best, links = n == most[links % width], links.astype(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mine, bounds = _unpacked(batch.column("links"), kind)
            at = np.searchsorted(links, mine)
            sums = [np.append(0, np.cumsum(x[at], dtype=np.int64)) for x in (best, n)]
            yield pa.RecordBatch.from_arrays([*batch.drop_columns(["links"]).columns, *(pa.array(np.diff(x[bounds])) for x in sums)],
                                             names=[c for c in batch.schema.names if c != "links"] + ["n_best", "count_sum"])

    kind_of_id = docs.schema["id"].dataType.simpleString()
    counted = encoded.mapInArrow(run, f"id {kind_of_id}, n_a long, n_b long, n_links long, groups string, groups_sha256 string, "
                                      "n_best long, count_sum long")
    return counted.select(F.col("id").alias(id_col), "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum",
                          "groups", "groups_sha256")
