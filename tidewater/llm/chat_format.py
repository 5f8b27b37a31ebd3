"""Format conversations for training, from a declarative template.

A template says which marks stand around the text of each role, whether the model learns
that text, and which role may follow which. The last part is a finite-state machine that
runs over the roles of each conversation: it tells whether the turns are in a valid order.
The output is a list of segments, each with a flag that says whether its loss counts.

A text may contain the very strings that mark turns. Such a string gets a backslash behind
its first character, which reading takes out again, so every text comes back as it was.

Everything is a column expression that runs inside Spark's JVM.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Marks:
    before: str
    after: str
    learned: bool = False


@dataclass(frozen=True)
class Template:
    """``follows`` maps a state, which is the last role or ``start``, to the roles that may come next.

    A role without marks of its own is written out between those of ``other``: its name,
    ``name_end``, and its text. No mark may be part of another one.
    """

    roles: Mapping[str, Marks]
    follows: Mapping[str, tuple[str, ...]]
    ends: tuple[str, ...] = ("assistant",)
    other: Marks = field(default=Marks("<<ROLE>>", "<</ROLE>>"))
    name_end: str = "<<TEXT>>"

    def marks(self) -> list[str]:
        every = [*self.roles.values(), self.other]
        return sorted({m.before for m in every} | {m.after for m in every} | {self.name_end})


INSTRUCTIONS = Template(
    roles={
        "system": Marks("<<SYS>>", "<</SYS>>"),
        "user": Marks("[INST]", "[/INST]"),
        "assistant": Marks("<s>", "</s>", learned=True),
    },
    follows={"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
)


def _any_of(strings: list[str]) -> str:
    return "|".join(map(re.escape, strings))


def _marked(template: Template, slashes: str) -> str:
    """First character of a mark, ``slashes``, then any more of them and the mark's rest."""
    firsts = sorted({m[0] for m in template.marks()})
    return "|".join(rf"(?<={re.escape(c)}){slashes}(?=\\*(?:{_any_of([m[1:] for m in template.marks() if m[0] == c])}))" for c in firsts)


def escaped(text: Column, template: Template) -> Column:
    return F.regexp_replace(text, _marked(template, ""), r"\\")


def unescaped(text: Column, template: Template) -> Column:
    return F.regexp_replace(text, _marked(template, r"\\"), "")


def _valid_order(roles: Column, template: Template) -> Column:
    """Whether the state machine gets through all roles and stops where it may."""
    moves = [F.lit(x) for state, roles_ in template.follows.items() for role in roles_ for x in (f"{state}>{role}", role)]
    step = F.create_map(*moves)
    last = F.aggregate(roles, F.lit("start"), lambda state, role: F.coalesce(F.try_element_at(step, F.concat(state, F.lit(">"), role)), F.lit("stuck")))
    return last.isin(*template.ends)


def _segments(turn: Column, template: Template) -> Column:
    def segment(text: Column, learned: bool) -> Column:
        return F.struct(text.alias("text"), F.lit(learned).alias("loss"))

    text = escaped(turn["text"], template)
    name = F.concat(F.lit(template.other.before), escaped(turn["role"], template), F.lit(template.name_end))
    found = F.array(segment(name, False), segment(text, template.other.learned), segment(F.lit(template.other.after), False))
    for role, marks in template.roles.items():
        own = F.array(segment(F.lit(marks.before), False), segment(text, marks.learned), segment(F.lit(marks.after), False))
        found = F.when(turn["role"] == role, own).otherwise(found)
    return found


def format_conversations(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """``conv_id, segments, formatted, valid``: one training text for each conversation.

    ``turns`` has ``conv_id, turn, role, text``; other columns are not read. Turns stand in
    the order of ``turn``, then role and text, and repeated rows are turns of their own.
    Null roles and texts are empty. Conversations in an invalid order are formatted too,
    with ``valid`` false. A conversation becomes one row, as one text is what it is.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    listed = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return listed.select(
        "conv_id",
        F.flatten(F.transform("turns", lambda t: _segments(t, template))).alias("segments"),
        _valid_order(F.col("turns.role"), template).alias("valid"),
    ).withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column, template: Template = INSTRUCTIONS) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``."""
    every = [*template.roles.values(), template.other]
    turn = rf"(?s)(?:{_any_of([m.before for m in every])}).*?(?:{_any_of([m.after for m in every])})"

    def inner(whole: Column, before: Column | str, after: str) -> Column:
        start = F.length(F.lit(before)) if isinstance(before, str) else before
        return F.substring(whole, start + 1, F.length(whole) - start - len(after))

    def read(whole: Column) -> Column:
        named = F.instr(whole, template.name_end)
        role = F.substring(whole, F.lit(len(template.other.before) + 1), named - 1 - len(template.other.before))
        text = inner(whole, named - 1 + len(template.name_end), template.other.after)
        found = F.struct(unescaped(role, template).alias("role"), text.alias("text"))
        for name, marks in template.roles.items():
            own = F.struct(F.lit(name).alias("role"), inner(whole, marks.before, marks.after).alias("text"))
            found = F.when(whole.startswith(marks.before), own).otherwise(found)
        return F.struct(found["role"].alias("role"), unescaped(found["text"], template).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(turn), F.lit(0)), read)


def conversation_digests(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """What the formatted conversations say when they are read back: turns, and learned text."""
    formatted = format_conversations(turns, template)
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"], template))
    read = formatted.select("conv_id", "valid", "formatted", read_turns(F.col("formatted"), template).alias("read"), F.array_join(learned, "").alias("learned"))
    lines = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
