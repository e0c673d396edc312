"""Chat records of different layouts as training text with a loss mask."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role:string,text:string>>"


def _turn(role: Column, *texts: Column) -> Column:
    """One turn; a null role or text is empty, and several texts stand below each other."""
    text = texts[0] if len(texts) == 1 else F.concat_ws("\n", *[F.when(t != "", t) for t in texts])
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


@dataclass(frozen=True)
class MessageList:
    """A record holds its turns as a list of structs."""

    field: str
    role: str
    text: str
    roles: tuple[tuple[str, str], ...] = ()

    @property
    def paths(self) -> set[str]:
        return {f"{self.field}[].{self.role}", f"{self.field}[].{self.text}"}

    def turns(self, table: DataFrame, id_col: str) -> DataFrame:
        def turn(m: Column) -> Column:
            role = m[self.role]
            for name, canonical in self.roles:
                role = F.when(m[self.role] == name, F.lit(canonical)).otherwise(role)
            return _turn(role, m[self.text])
        return table.select(id_col, F.coalesce(F.transform(self.field, turn), F.array().cast(TURNS)).alias("turns"))


@dataclass(frozen=True)
class TextFields:
    """A record holds each turn in fields of its own: (role, field, ...) for every turn.

    A system turn without text is left out.
    """

    parts: tuple[tuple[str, ...], ...]

    @property
    def paths(self) -> set[str]:
        return {field for _, *fields in self.parts for field in fields}

    def turns(self, table: DataFrame, id_col: str) -> DataFrame:
        turns = F.array(*[_turn(F.lit(role), *map(F.col, fields)) for role, *fields in self.parts])
        return table.select(id_col, F.filter(turns, lambda t: (t["role"] != "system") | (t["text"] != "")).alias("turns"))


@dataclass(frozen=True)
class TurnRows:
    """Every row is one turn.  A conversation's rows are sorted by turn number, null first, then by role and text."""

    order: str
    role: str
    text: str

    @property
    def paths(self) -> set[str]:
        return {self.order, self.role, self.text}

    def turns(self, table: DataFrame, id_col: str) -> DataFrame:
        row = F.struct(F.col(self.order).alias("at"), F.coalesce(self.role, F.lit("")).alias("role"), F.coalesce(self.text, F.lit("")).alias("text"))
        return (table.groupBy(id_col).agg(F.sort_array(F.collect_list(row)).alias("rows"))
                .select(id_col, F.transform("rows", lambda r: F.struct(r["role"], r["text"])).alias("turns")))


# A table that has the fields of several layouts takes the first of them.
LAYOUTS = (
    MessageList("messages", "role", "content"),
    MessageList("conversations", "from", "value", (("human", "user"), ("gpt", "assistant"))),
    TurnRows("turn", "role", "text"),
    TextFields((("system", "system"), ("user", "instruction", "input"), ("assistant", "output"))),
    TextFields((("user", "instruction", "input"), ("assistant", "output"))),
    TextFields((("user", "instruction"), ("assistant", "output"))),
    TextFields((("system", "system_prompt"), ("user", "question"), ("assistant", "response"))),
    TextFields((("user", "prompt"), ("assistant", "completion"))),
    TextFields((("user", "prompt"), ("assistant", "response"))),
)


def field_paths(kind: T.DataType, above: str = "") -> set[str]:
    """The paths of all fields that hold no further fields, like ``messages[].role``."""
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{above}[]")
    if isinstance(kind, T.StructType):
        return {p for f in kind.fields for p in field_paths(f.dataType, f"{above}.{f.name}" if above else f.name)}
    return {above}


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def layout_of(schema: T.StructType, layouts=LAYOUTS):
    """The layout whose fingerprint the schema has, fields that no layout names left aside; ValueError if there is none."""
    by_print = {fingerprint(layout.paths): layout for layout in reversed(layouts)}
    paths = field_paths(schema)
    found = by_print.get(fingerprint(paths & set().union(*(layout.paths for layout in layouts))))
    # Fields of a second layout, or of a part of one, hide the fingerprint of the whole table.
    found = found or next((layout for layout in layouts if fingerprint(paths & layout.paths) in by_print and layout.paths <= paths), None)
    if found is None:
        raise ValueError(f"no chat layout has the fields {sorted(paths)}")
    return found


def canonical_turns(table: DataFrame, id_col: str = "conv_id", layouts=LAYOUTS) -> DataFrame:
    """One row per conversation: its id and ``turns``, an array of (role, text).

    The layout follows from the table's schema alone, so tables of many
    sources can be converted one by one and then united.  Null roles and
    texts are empty, repeated rows stay, other columns are ignored.
    """
    return layout_of(table.schema, layouts).turns(table, id_col)


@dataclass(frozen=True)
class Template:
    """Marks around each turn: ``start`` role ``middle`` text ``end``.

    ``reserved`` lists further strings that must not appear in a text as
    they are, since a tokenizer would read them as control tokens.
    """

    start: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        # Controls that never overlap can be escaped one by one.
        if any(len(c) < 2 or c[0] not in "<[" or re.search(r"[<\[\\]", c[1:]) for c in self.controls):
            raise ValueError("a control string starts with < or [ and holds neither of them, nor a backslash, after that")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.start, self.middle, self.end, *self.reserved)

    @property
    def _ahead(self) -> str:
        return r"(?=\\*(?:" + "|".join(re.escape(c[1:]) for c in self.controls) + "))"

    def escaped(self, text: Column) -> Column:
        """``text`` with one more backslash after the first character of each control string."""
        return F.regexp_replace(text, r"([<\[])" + self._ahead, r"$1\\")

    def unescaped(self, text: Column) -> Column:
        return F.regexp_replace(text, r"([<\[])\\" + self._ahead, "$1")


def format_chats(turns: DataFrame, template: Template = Template(), learn: Callable[[Column], Column] = lambda role: role == "assistant") -> DataFrame:
    """``turns`` as training text: all other columns, ``formatted`` and ``loss_mask``.

    The mask has an entry for every turn: the characters (code points) of
    its part of the text, and of these the range ``first`` to ``last``
    (exclusive) that the loss covers.  It is the text of an assistant turn,
    without any mark, and empty for the others.  A conversation without
    turns gives an empty text and mask.
    """
    def part(t: Column) -> Column:
        head = F.concat(F.lit(template.start), template.escaped(t["role"]), F.lit(template.middle))
        return F.struct(head.alias("head"), template.escaped(t["text"]).alias("text"), learn(t["role"]).alias("learn"))

    def mask(p: Column) -> Column:
        first, chars = F.length(p["head"]), F.length(p["text"])
        return F.struct((first + chars + len(template.end)).alias("chars"), first.alias("first"), (first + F.when(p["learn"], chars).otherwise(0)).alias("last"))

    parts = turns.withColumn("parts", F.transform("turns", part))
    text = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["text"], F.lit(template.end))), "")
    return parts.select(*[c for c in turns.columns if c != "turns"], text.alias("formatted"), F.transform("parts", mask).alias("loss_mask"))


def read_chats(chats: DataFrame, template: Template = Template()) -> DataFrame:
    """The turns that a formatted text holds, as (role, text, learned): ``learned`` is what the loss covers, unescaped."""
    ends = F.split("formatted", re.escape(template.end), -1)
    parts = F.arrays_zip(F.slice(ends, 1, F.size(ends) - 1).alias("part"), F.col("loss_mask").alias("mask"))

    def turn(p: Column) -> Column:
        at = F.instr(p["part"], template.middle)
        role = F.substring(p["part"], F.lit(len(template.start) + 1), at - len(template.start) - 1)
        text = F.substring(p["part"], at + len(template.middle), F.length(p["part"]))
        learned = F.substring(p["part"], p["mask"]["first"] + 1, p["mask"]["last"] - p["mask"]["first"])
        return F.struct(template.unescaped(role).alias("role"), template.unescaped(text).alias("text"), template.unescaped(learned).alias("learned"))

    return chats.select("*", F.transform(parts, turn).alias("turns"))
