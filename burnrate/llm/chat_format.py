"""Chat transcripts as training sequences that share their common beginnings.

Conversations that start with the same turns form a prefix tree. Its turns
are written once each, depth first, into one packed text. Each turn carries
the position it has in its own conversation and the intervals of the packed
text that it may attend to, which are its ancestors, so every conversation
is trained on as if it stood alone.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

START, END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + r"\n", re.S)
_INTERVALS = "array<struct<start:int,end:int>>"
PACKED_SCHEMA = (f"text string, turns array<struct<start:int,end:int,position:int,attends:{_INTERVALS}>>, loss {_INTERVALS}, "
                 "conversations array<struct<id:{},turn:int>>")


def escape(text: str) -> str:
    """Put one more backslash into each ``<|``, so that a text never holds a control string."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class _Pack:
    """A packed text that conversations are added to in the order of their turns."""

    def __init__(self) -> None:
        self.parts, self.length, self.turns, self.loss, self.members = [], 0, [], [], []
        self.path: list[tuple[tuple[str, str], int]] = []

    def add(self, conversation: object, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and turns[shared] == self.path[shared][0]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            head, body = f"{START}{_escape_role(role)}\n", escape(text)
            attends, position = [], 0
            if self.path:
                parent = self.turns[self.path[-1][1]]
                attends, position = [dict(x) for x in parent["attends"]], parent["position"] + parent["end"] - parent["start"]
                if attends and attends[-1]["end"] == parent["start"]:
                    attends[-1]["end"] = parent["end"]
                else:
                    attends.append({"start": parent["start"], "end": parent["end"]})
            start = self.length
            self.parts.append(head + body + END + "\n")
            self.length += len(self.parts[-1])
            if role == "assistant":
                self.loss.append({"start": start + len(head), "end": start + len(head) + len(body)})
            self.path.append(((role, text), len(self.turns)))
            self.turns.append({"start": start, "end": self.length, "position": position, "attends": attends})
        self.members.append({"id": conversation, "turn": self.path[-1][1]})

    def row(self) -> dict[str, object]:
        return {"text": "".join(self.parts), "turns": self.turns, "loss": self.loss, "conversations": self.members}


def pack_conversations(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                       text_col: str = "text", pack_chars: int = 1 << 16, pack_members: int = 4096) -> DataFrame:
    """Format conversations, given as a row per turn, into packed texts.

    Each returned row has the packed text; its turns, with start and end in
    it, position (of the first character in the conversation) and attends;
    loss, the intervals of assistant texts that count for training; and the
    conversations, each with its last turn's index. A pack is closed once it
    has ``pack_chars`` characters or ``pack_members`` conversations. So any
    number of conversations may begin alike: their first turns are written
    once a pack.

    Turns are ordered by ``turn_col``, then role and text; repeated turns stay.
    Null roles and texts count as empty, and rows without an id form one
    conversation. A conversation must fit in memory. Other columns are ignored.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    whole = rows.groupBy(F.col(id_col).alias("id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])).alias("path")
    whole = whole.select("id", "turns", path).repartitionByRange("path", "id").sortWithinPartitions("path", "id")
    schema = PACKED_SCHEMA.format(whole.schema["id"].dataType.simpleString())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        pack = _Pack()
        kind = None

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([pack.row()], schema=pa.schema({
                "text": pa.string(), "turns": pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("position", pa.int32()), ("attends", spans)])),
                "loss": spans, "conversations": pa.list_(pa.struct([("id", kind), ("turn", pa.int32())]))}))

        for batch in batches:
            kind = batch.schema.field("id").type
            for conversation, turns in zip(batch.column("id"), batch.column("turns")):
                pack.add(conversation.as_py(), [(t["role"], t["text"]) for t in turns.as_py()])
                if pack.length >= pack_chars or len(pack.members) >= pack_members:
                    yield flush()
                    pack = _Pack()
        if pack.members:
            yield flush()

    return whole.select("id", "turns").mapInArrow(run, schema)


def unpack_digests(packs: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Read conversations back from packed texts.

    Returns per conversation: ``id_col``, n_turns, turns_sha256 (of role,
    newline, text, newline for each turn), loss_chars and loss_sha256 (of
    the texts that count for training) and formatted_chars.
    """

    id_type = packs.schema["conversations"].dataType.elementType["id"].dataType
    kind = to_arrow_type(id_type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
        for pack in (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
            text, loss, out = pack["text"], pack["loss"], []
            starts = [x["start"] for x in loss]
            for member in pack["conversations"]:
                last = pack["turns"][member["turn"]]
                spans = [(x["start"], x["end"]) for x in [*last["attends"], last]]
                full = "".join(text[a:b] for a, b in spans)
                turns = [(_unescape_role(role), unescape(said)) for role, said in _TURN.findall(full)]
                learnt = "".join(unescape(text[x["start"]:x["end"]]) for a, b in spans for x in loss[bisect_left(starts, a):bisect_left(starts, b)])
                out.append((member["id"], len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learnt), digest(learnt), len(full)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()])],
                                             names=["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return packs.mapInArrow(run, f"id {id_type.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, "
                                 "loss_sha256 string, formatted_chars long").withColumnRenamed("id", id_col)
