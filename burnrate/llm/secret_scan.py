"""Secrets in text, also inside nested encodings.

Each text starts a worklist. A layer is scanned, then every encoded part of
it is decoded and becomes a layer of its own, until nothing new turns up.
Positions are carried along, so a secret in the innermost layer is reported
where its encoded form stands in the original text.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed. The last group must have the length given.
KINDS = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 8),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(r"(?<![0-9a-f])([0-9a-f]{32,})"), 32),
}
_URL = re.compile(r"%([0-9A-Fa-f]{2})")
_ESCAPE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|&#([0-9]{1,6});|&#x([0-9A-Fa-f]{1,5});")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{18,}={0,2}")
_LINES = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{18,}(?:(?:\r?\n|(?:\\r)?\\n)[\x20\t]*[A-Za-z0-9+/_-]+)+")
_LINE = re.compile(r"(?:(?<=\\n)|(?<![A-Za-z0-9+/_\\-]))[A-Za-z0-9+/_-]+")
_PADDING = re.compile("={0,2}")
#: Unpacked content is scanned in pieces of about this size, so that a small text cannot fill the memory.
PIECE = 1 << 20
OVERLAP = 1 << 12
#: Where no encoded part goes on: at other characters, and at spaces within a line.
_BREAK = re.compile(r"[^\sA-Za-z0-9+/_=\\%&#;-]|(?<=\S)[\x20\t]+(?=\S)")

Span = tuple[int, str, int]
Layer = tuple[str, list[int], list[int]]


def find_secrets(text: str) -> list[Span]:
    """(start, kind, end) of the secrets that stand in the text itself."""
    found = []
    for kind, (pattern, least) in KINDS.items():
        if kind != "access" or "AKIA" in text:
            found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if len(m[1]) >= least]
    return found


def _unescape(text: str, pattern: re.Pattern[str]) -> Layer | None:
    """Replace escapes by what they stand for; bytes in a row are read as UTF-8."""
    out, starts, ends, at, run = [], [], [], 0, []

    def flush() -> None:
        if run:
            chars = bytes(b for b, _, _ in run).decode("utf-8", "replace")
            place = 0
            for c in chars:
                last = min(place + len(c.encode()), len(run)) - 1
                out.append(c)
                starts.append(run[min(place, last)][1])
                ends.append(run[last][2])
                place = last + 1
            run.clear()

    for m in pattern.finditer(text):
        if m.start() > at:
            flush()
            out.extend(text[at:m.start()])
            starts.extend(range(at, m.start()))
            ends.extend(range(at + 1, m.start() + 1))
        if pattern is _URL:
            run.append((int(m[1], 16), m.start(), m.end()))
        else:
            code = int(m[1] or m[2] or m[4], 16) if not m[3] else int(m[3])
            out.append(chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else "�")
            starts.append(m.start())
            ends.append(m.end())
        at = m.end()
    if not at:
        return None
    flush()
    out.extend(text[at:])
    starts.extend(range(at, len(text)))
    ends.extend(range(at + 1, len(text) + 1))
    return "".join(out), starts, ends


def _is_packed(data: bytes) -> bool:
    return data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 2 and int.from_bytes(data[:2]) % 31 == 0


def _unpack(parts: Iterable[bytes]) -> Iterator[bytes]:
    """The content of all gzip or zlib members in a row, in pieces; damaged data is read up to the damage."""
    member, rest = None, b""
    for part in parts:
        data, full = rest + part, False
        rest = b""
        while data or full:
            if member is None:
                data = data.lstrip(b"\0")  # padding between members
                if len(data) < 3:
                    rest = data
                    break
                if not _is_packed(data):
                    return
                member = zlib.decompressobj(47)
            try:
                out = member.decompress(data, PIECE)
            except zlib.error:
                return
            if out:
                yield out
            full = len(out) == PIECE and not member.eof
            data = member.unconsumed_tail
            if member.eof:
                data, member = member.unused_data, None


def _content(data: bytes) -> Iterator[bytes] | None:
    """What compressed data holds once nothing in it is compressed as a whole, or None if it is not compressed."""
    parts = _unpack(data[i:i + (1 << 16)] for i in range(0, len(data), 1 << 16))
    if (first := next(parts, None)) is None:
        return None
    seen = {data[:PIECE]}  # some data unpacks to itself
    while first not in seen and next(_unpack([first]), None) is not None:
        seen.add(first)
        parts = _unpack(chain([first], parts))
        first = next(parts)
    return chain([first], parts)


def _pieces(parts: Iterable[bytes]) -> Iterator[str]:
    """Cut long content into texts that overlap, and never within an encoded part."""
    decoder, text, kept = codecs.getincrementaldecoder("utf-8")("replace"), "", ""
    for part in parts:
        text += decoder.decode(part)
        if len(text) >= PIECE:
            cut = max((m.end() for m in _BREAK.finditer(text, len(text) - PIECE // 2)), default=0)
            if cut:
                yield kept + text[:cut]
                kept, text = text[max(0, cut - OVERLAP):cut], text[cut:]
    if text := text + decoder.decode(b"", True):
        yield kept + text


def _decoded(token: str) -> bytes:
    try:
        return base64.b64decode((token[:len(token) - (len(token) % 4 == 1)] + "===").translate({45: "+", 95: "/"}))
    except (binascii.Error, ValueError):
        return b""


def _base64_layers(token: str, places: Sequence[int], end: int) -> Iterator[Layer]:
    """What a base64 token holds; ``places`` are its characters' positions, and ``end`` is where its padding ends."""
    data = _decoded(token)
    if (content := _content(data)) is not None:
        for text in _pieces(content):
            yield text, [places[0]] * len(text), [end] * len(text)
        return
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return
    starts, ends, at = [], [], 0
    for c in text:
        starts.append(places[at * 4 // 3])
        at += len(c.encode())
        ends.append(places[min(len(token), -(-at * 4 // 3)) - 1] + 1)
    yield text, starts, ends


def _is_cut(line: str) -> bool:
    """Whether compressed data begins in a line and goes on after it."""
    data, member = _decoded(line), zlib.decompressobj(47)
    try:
        return _is_packed(data) and (member.decompress(data, PIECE), not member.eof)[1]
    except zlib.error:
        return False


def _wrapped(text: str) -> Iterator[list[tuple[int, str]]]:
    """Lines of equal width that may be one base64 token, each as (start, line), with a shorter last one if there is one."""
    for match in _LINES.finditer(text):
        lines = [(match.start() + m.start(), m[0]) for m in _LINE.finditer(match[0])]
        at = 0
        while at < len(lines) - 1:
            width, to = len(lines[at][1]), at + 1
            while to < len(lines) and len(lines[to][1]) == width:
                to += 1
            shorter = to < len(lines) and len(lines[to][1]) < width
            if to + shorter - at > 1:
                yield lines[at:to + shorter]
            at = to


def _layers(text: str) -> Iterator[Layer]:
    if "%" in text and (layer := _unescape(text, _URL)):
        yield layer
    if ("\\" in text or "&#" in text) and (layer := _unescape(text, _ESCAPE)):
        yield layer
    begun = set()
    for lines in _wrapped(text):
        if _is_cut(lines[0][1]):
            begun.add(lines[0][0])
        for part in (lines, lines[:-1]):  # the last line may also be a word that follows
            places = [start + i for start, line in part for i in range(len(line))]
            end = places[-1] + 1
            layers = _base64_layers("".join(line for _, line in part), places, end + len(_PADDING.match(text, end)[0]))
            if len(part) > 1 and (layer := next(layers, None)):
                yield layer
                yield from layers
                break
    for match in _BASE64.finditer(text):
        if match.start() not in begun:
            token = match[0].rstrip("=")
            yield from _base64_layers(token, range(match.start(), match.start() + len(token)), match.end())


def scan(text: str) -> tuple[list[Span], list[Span]]:
    """Spans of the secrets in the text itself, and of all including those in decoded layers."""
    base = find_secrets(text)
    every, seen = set(base), {(hashlib.sha256(text.encode()).digest(), 0, len(text))}
    work: list[tuple[Iterator[Layer], list[int] | None, list[int] | None]] = [(_layers(text), None, None)]
    while work:  # layers are taken one at a time, as all pieces of a large one might not fit in memory
        layers, begins, stops = work[-1]
        if (layer := next(layers, None)) is None:
            work.pop()
            continue
        inner, starts, ends = layer
        if not inner:
            continue
        if begins is not None:
            starts, ends = [begins[s] for s in starts], [stops[e - 1] for e in ends]
        # The same text may be encoded at several places; only one place twice would be a cycle.
        key = hashlib.sha256(inner.encode()).digest(), starts[0], ends[-1]
        if key in seen:
            continue
        seen.add(key)
        every.update((min(starts[a:b]), kind, max(ends[a:b])) for a, kind, b in find_secrets(inner))
        work.append((_layers(inner), starts, ends))
    order = {kind: i for i, kind in enumerate(KINDS)}
    by_place = lambda s: (s[0], order[s[1]], s[2])
    return sorted(base, key=by_place), sorted(every, key=by_place)


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scan whole texts for secrets; one row per input row.

    Returns ``id_col``, n_assign, n_access and n_hex (secrets in the text
    itself), base_sha256 (digest of their list) and spans: a list of
    kind:start:end, in code points of the text, that also has those found in
    decoded layers. Null counts as empty. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scan(t.as_py() or "") for t in batch.column("text")]
            count = lambda kind: pa.array([sum(s[1] == kind for s in base) for base, _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *map(count, KINDS),
                 pa.array([hashlib.sha256(_listed(base).encode()).hexdigest() for base, _ in found], pa.string()),
                 pa.array([_listed(every) for _, every in found], pa.string())],
                names=["id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_assign long, n_access long, n_hex long, "
                                "base_sha256 string, spans string").withColumnRenamed("id", id_col)
