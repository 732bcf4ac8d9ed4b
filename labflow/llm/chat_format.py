"""Conversations as training text, with marks for the parts that a model learns from.

A template states the control strings around the texts of each role, which roles may follow
which, and whose texts are learned. A finite-state machine over the roles checks the order of
turns. Every conversation becomes a list of text segments, each with a loss flag, and can be
read back from them, since control strings inside texts are escaped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEGMENTS = "array<struct<text:string,loss:boolean>>"
START = "start"


@dataclass(frozen=True)
class Turn:
    """What stands before and after the texts of a role, and whether they are learned."""

    before: str
    after: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """Marks of each role, and the roles that may follow each role (``start``: at the beginning).

    Roles without marks of their own, a null role among them, are written as ``other`` with the
    role's name between ``name_marks``. A mark is one control string with space around it.
    Control strings start with a character that they hold nowhere else, so that none can arise
    where a text meets a mark.
    """

    turns: dict[str, Turn] = field(default_factory=lambda: {
        "system": Turn("[SYS] ", " [/SYS]"), "user": Turn("[INST] ", " [/INST]"), "assistant": Turn("<s> ", "</s>", loss=True)})
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    ends: tuple[str, ...] = ("assistant",)
    other: Turn = Turn("", "[/TURN]")
    name_marks: tuple[str, str] = ("[ROLE] ", " [/ROLE]")

    def __post_init__(self) -> None:
        controls = self.controls()
        openings = {c[0] for c in controls}
        if len(set(controls)) < len(controls) or any(len(c) < 2 or c[1] == "\\" or openings & set(c[1:]) for c in controls):
            raise ValueError("control strings must differ, and start with a character that none of them holds elsewhere")

    def controls(self) -> list[str]:
        marks = [m for t in self.turns.values() for m in (t.before, t.after)]
        return [m.strip() for m in (*marks, self.other.after, *self.name_marks)]


def _any(texts: list[str]) -> str:
    return "(?:" + "|".join(f"\\Q{t}\\E" for t in texts) + ")"


def _lookalike(template: Template) -> tuple[str, str]:
    """Patterns for the first character of a control string, and for the rest behind any backslashes."""
    controls = template.controls()
    return f"({_any(sorted({c[0] for c in controls}))})", rf"(?=\\*+{_any(sorted({c[1:] for c in controls}))})"


def escaped(text: Column, template: Template) -> Column:
    """``text`` with one more backslash after the first character of everything that looks like a control string."""
    first, rest = _lookalike(template)
    return F.regexp_replace(text, first + rest, r"$1\\")


def unescaped(text: Column, template: Template) -> Column:
    first, rest = _lookalike(template)
    return F.regexp_replace(text, first + r"\\" + rest, "$1")


def _by_role(role: Column, template: Template, own, other: Column) -> Column:
    """``own(turn)`` for the roles of the template, else ``other``."""
    found = None
    for name, turn in template.turns.items():
        found = (F if found is None else found).when(role == name, own(turn))
    return found.otherwise(other)


def _wrong_turn(roles: Column, template: Template) -> Column:
    """Run the state machine: the place of the first turn that may not stand there, NULL if none.

    The state is the last role. A conversation that stops too early is wrong behind its last turn.
    """
    moves = [F.lit(f"{a}\n{b}") for a, after in template.follows.items() for b in after]
    begin = F.struct(F.lit(START).alias("state"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("wrong"))

    def step(now: Column, role: Column) -> Column:
        allowed = F.array_contains(F.array(*moves), F.concat(now["state"], F.lit("\n"), role))
        return F.struct(role.alias("state"), (now["at"] + 1).alias("at"),
                        F.coalesce(now["wrong"], F.when(~allowed, now["at"])).alias("wrong"))

    return F.aggregate(roles, begin, step, lambda last: F.coalesce(
        last["wrong"], F.when(~last["state"].isin(*template.ends), last["at"])))


def format_chats(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation with its ``segments`` of text and their loss flags.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Rows are ordered by
    turn, null first, and then by role and text; repeated rows are turns of their own. Null texts
    and roles are empty ones, and rows without a ``conv_id`` form one conversation. A conversation in a wrong order is formatted like all
    others: ``wrong_turn`` is the place (from 0) of its first turn that the template doesn't allow,
    or NULL. Returns ``conv_id``, ``n_turns``, ``wrong_turn`` and ``segments``.
    """
    role, text = F.coalesce("role", F.lit("")), escaped(F.coalesce("text", F.lit("")), template)
    named = F.concat(F.lit(template.name_marks[0]), escaped(role, template), F.lit(template.name_marks[1]))

    def segment(text: Column, loss: Column | bool) -> Column:
        return F.struct(text.alias("text"), (loss if isinstance(loss, Column) else F.lit(loss)).alias("loss"))

    row = turns.select("conv_id", "turn", role.alias("role"), F.array(
        segment(_by_role(role, template, lambda t: F.lit(t.before), named), False),
        segment(text, _by_role(role, template, lambda t: F.lit(t.loss), F.lit(template.other.loss))),
        segment(_by_role(role, template, lambda t: F.lit(t.after), F.lit(template.other.after)), False)).alias("segments"))
    chats = row.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "segments"))).alias("turns"))
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), _wrong_turn(F.col("turns.role"), template).alias("wrong_turn"),
        F.flatten("turns.segments").cast(SEGMENTS).alias("segments"))


def formatted_text(segments: Column | str) -> Column:
    """The whole training text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text`` as they were before."""
    afters = [*(t.after for t in template.turns.values()), template.other.after]
    pieces = F.split(formatted, _any(afters), -1)

    def read(piece: Column) -> Column:
        role = text = None
        for name, turn in template.turns.items():
            starts = F.startswith(piece, F.lit(turn.before))
            role = (F if role is None else role).when(starts, F.lit(name))
            text = (F if text is None else text).when(starts, F.substring(piece, len(turn.before) + 1, 2**31 - 1))
        begin, end = template.name_marks
        named = F.substring(piece, len(begin) + 1, 2**31 - 1)
        cut = F.instr(named, end)
        return F.struct(
            unescaped(role.otherwise(F.substring(named, F.lit(1), cut - 1)), template).alias("role"),
            unescaped(text.otherwise(F.substring(named, cut + len(end), F.lit(2**31 - 1))), template).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), read)


def learned_text(segments: Column | str, template: Template = Template()) -> Column:
    """All texts under the loss mask, joined, as they were before."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"], template)), "")
