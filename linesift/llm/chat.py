r"""Chat records of many layouts, brought into one form and formatted for training.

Chat data comes as message lists, instruction rows or prompt and answer pairs,
under many field names. A declarative mapping for each layout turns its records
into canonical turns of ``role`` and ``text``. Which one applies is told by
fingerprints, hashes of nested field paths (``messages``, ``messages[].role``
...): a record has a mapping's fingerprint when its paths among that mapping's
own fields hash to it. Whatever else a record holds leaves that as it is.

A formatted conversation marks each turn:

    <turn user>
    text
    </turn>

A text may itself hold such marks. Every mark inside a text, with the
backslashes before it, is escaped by backslashes; real marks start a line and
have none. So a formatted conversation reads back exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations
from typing import Any, NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Layout(NamedTuple):
    """How one record layout maps to turns.

    ``items`` names a list of messages with their ``role`` and ``text``
    fields; a ``system`` text beside it comes first. Without ``items``, ``fields`` lists (role, field) pairs in turn order.
    ``optional`` fields may be missing; an optional ``input`` belongs to the
    turn before it if both have the same role.
    """

    items: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()
    optional: tuple[str, ...] = ()

    def own_paths(self) -> set[str]:
        if self.items:
            return {self.items, f"{self.items}[].{self.role}", f"{self.items}[].{self.text}"}
        return {f for _, f in self.fields}

    def fingerprints(self) -> set[str]:
        own = self.own_paths()
        some = [set(x) for n in range(len(self.optional) + 1) for x in combinations(self.optional, n)]
        return {path_hash(own - missing) for missing in some}

    def empty_fingerprints(self) -> set[str]:
        """Those of lists that hold no message, no role or no text at all."""
        role, text = f"{self.items}[].{self.role}", f"{self.items}[].{self.text}"
        return {path_hash(self.own_paths() - x) for x in ({role}, {text}, {role, text})} if self.items else set()


LAYOUTS = (
    Layout(items="messages", role="role", text="text"),
    Layout(items="messages", role="role", text="content"),
    Layout(items="conversation", role="role", text="content"),
    Layout(items="conversations", role="from", text="value"),
    Layout(items="dialog", role="speaker", text="text"),
    Layout(
        fields=(("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")),
        optional=("system", "input"),
    ),
    Layout(fields=(("system", "system"), ("user", "prompt"), ("assistant", "completion")), optional=("system",)),
    Layout(fields=(("system", "system"), ("user", "prompt"), ("assistant", "response")), optional=("system",)),
    Layout(fields=(("user", "question"), ("assistant", "answer"))),
)
#: Other names of the canonical roles.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

_MARK = re.compile(r"(\\*)(</?turn)")
_ESCAPED = re.compile(r"(\\+)(</?turn)")
_TURN = re.compile(r"<turn ([^\n]*)>\n(.*?)\n</turn>\n", re.DOTALL)


def path_hash(paths: Iterable[str]) -> str:
    return hashlib.blake2b("\n".join(sorted(set(paths))).encode(), digest_size=8).hexdigest()


def field_paths(value: Any, at: str = "") -> set[str]:
    """Paths of all fields of a nested record; the elements of a list share theirs."""
    if isinstance(value, Mapping):
        inner = {f"{at}.{k}" if at else str(k): v for k, v in value.items() if v is not None}
        return set(inner).union(*(field_paths(v, k) for k, v in inner.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{at}[]") for v in value))
    return set()


def _as_text(value: Any) -> str:
    """A text, or the texts of a list of parts; null is empty."""
    if isinstance(value, list):
        return "".join(_as_text(part.get("text") if isinstance(part, Mapping) else part) for part in value)
    return "" if value is None else str(value)


class LayoutTable:
    """Field paths to mapping."""

    def __init__(self, layouts: Sequence[Layout] = LAYOUTS):
        self.known = set().union(*(x.own_paths() for x in layouts))
        self.complete = [(x, x.own_paths(), x.fingerprints()) for x in layouts]
        self.empty = [(x, x.own_paths(), x.empty_fingerprints()) for x in layouts if x.items]
        self.chosen: dict[frozenset[str], Layout | None] = {}

    def choose(self, paths: set[str]) -> Layout | None:
        """The first layout that ``paths`` hold whole, else one whose list of messages lacks texts or roles."""
        # Fields of messages that no layout knows also tell an unknown list from an empty one.
        lists = tuple(f"{x.items}[]." for x, _, _ in self.empty)
        key = frozenset(p for p in paths if p in self.known or p.startswith(lists))
        if key not in self.chosen:
            whole = (x for x, own, marks in self.complete if path_hash(key & own) in marks)
            bare = (
                x
                for x, own, marks in self.empty
                if path_hash(key & own) in marks and not any(p.startswith(f"{x.items}[].") for p in key - own)
            )
            self.chosen[key] = next(whole, None) or next(bare, None)
        return self.chosen[key]

    def turns(self, record: str | None) -> list[tuple[str, str]] | None:
        """Canonical turns of a JSON record; None if it is not an object of a known layout."""
        try:
            value = json.loads(record or "")
        except ValueError:
            return None
        layout = self.choose(field_paths(value))
        if layout is None:
            return None
        if layout.items:
            if not isinstance(value[layout.items], list):
                return None
            rows = [(str(m.get(layout.role) or ""), _as_text(m.get(layout.text))) for m in value[layout.items] if isinstance(m, dict)]
            system = value.get("system")
            first = [("system", system)] if system and isinstance(system, str) else []
            return first + [(ROLES.get(role, role), text) for role, text in rows]
        turns: list[tuple[str, str]] = []
        for role, field in layout.fields:
            text = value.get(field)
            if text and turns and turns[-1][0] == role:
                turns[-1] = (role, f"{turns[-1][1]}\n\n{text}")
            elif text is not None and not (field in layout.optional and text == ""):
                turns.append((role, str(text)))
        return turns


def escape(text: str) -> str:
    """Double the backslashes before each mark and add one."""
    return _MARK.sub(r"\1\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[1][: len(m[1]) // 2] + m[2], text)


def _role_mark(role: str) -> str:
    return json.dumps(role, ensure_ascii=False)[1:-1]


def format_turns(turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans (code points) of its assistant texts, which carry the loss."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body, tail = f"<turn {_role_mark(role)}>\n", escape(text), "\n</turn>\n"
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, tail]
        at += len(head) + len(body) + len(tail)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation, texts unescaped."""
    return [(json.loads(f'"{role}"'), unescape(text)) for role, text in _TURN.findall(formatted)]


_TURNS = "array<struct<role:string,text:string>>"


def canonical_turns(record: Column, layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """Turns of JSON records; null for records of no known layout."""

    @F.pandas_udf(_TURNS)
    def convert(records: pd.Series) -> pd.Series:
        table = LayoutTable(layouts)
        found = [table.turns(r) for r in records]
        return pd.Series([None if x is None else [{"role": r, "text": t} for r, t in x] for x in found], dtype=object)

    return convert(record)


def formatted_chat(turns: Column) -> Column:
    """Struct ``text, loss`` of turns: the formatted conversation and the spans that carry the loss."""

    @F.pandas_udf("text string, loss array<struct<start:int,end:int>>")
    def render(rows: pd.Series) -> pd.DataFrame:
        done = [format_turns((t["role"], t["text"]) for t in row) for row in rows]
        spans = [[{"start": s, "end": e} for s, e in x] for _, x in done]
        return pd.DataFrame({"text": [text for text, _ in done], "loss": spans})

    return render(F.coalesce(turns, F.array().cast(_TURNS)))


def read_back(chat: Column) -> Column:
    """Struct ``turns, loss_text`` read from formatted conversations and their loss spans alone."""

    @F.pandas_udf(f"turns {_TURNS}, loss_text string")
    def read(rows: pd.DataFrame) -> pd.DataFrame:
        turns = [[{"role": r, "text": t} for r, t in read_turns(text)] for text in rows["text"]]
        masked = [
            "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
            for text, spans in zip(rows["text"], rows["loss"], strict=True)
        ]
        return pd.DataFrame({"turns": turns, "loss_text": masked})

    return read(chat)


def conversation_records(rows: DataFrame) -> DataFrame:
    """``conv_id, record``: the rows of each conversation as one JSON record with its messages in turn order.

    Null texts and roles are empty. Rows that share a turn are ordered by role
    and text, and repeated rows stay. A conversation is the unit of training
    text, so its rows belong together.
    """
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("messages"))
    return gathered.select("conv_id", F.to_json(F.struct("messages")).alias("record"))


def chat_summary(rows: DataFrame) -> DataFrame:
    """Format conversations given row by row, and describe what reads back from the formatted text.

    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars,
    formatted``. The first hash covers role, line break, text and line break of
    each turn, the second all text that carries the loss.
    """
    turns = canonical_turns(F.col("record"))
    chats = conversation_records(rows).select("conv_id", formatted_chat(turns).alias("chat"))
    back = chats.withColumn("back", read_back(F.col("chat")))
    whole = F.array_join(F.transform("back.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("back.turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length("back.loss_text").cast("long").alias("loss_chars"),
        F.sha2("back.loss_text", 256).alias("loss_sha256"),
        F.length("chat.text").cast("long").alias("formatted_chars"),
        F.col("chat.text").alias("formatted"),
    )
