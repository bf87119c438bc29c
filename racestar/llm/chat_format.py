"""Chat formatting: a template turns conversations into marked-up text with a loss flag per segment.

A template names its markers, the order in which roles may speak, and the roles that a model learns
to write. Control strings inside a text are escaped, so no message can forge a turn, and
:func:`read_turns` gets every role and text back from the formatted segments.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written and which orders are valid.

    ``then`` maps a role to those that may follow it, with ``start`` before the first turn; a
    conversation may end after a role in ``ends``. ``escape`` is a character that no
    control string holds."""

    open_turn: str = "<|im_start|>"
    open_text: str = "\n"
    close_turn: str = "<|im_end|>\n"
    control: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    escape: str = "␛"
    learned: tuple[str, ...] = ("assistant",)
    then: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    ends: tuple[str, ...] = ("assistant",)

    def codes(self, heading: bool = False) -> list[tuple[str, str]]:
        """What stands for the escape character, for each control string and, in headings, for the
        string that ends them: the escape character and one more character."""
        plain = (self.escape, *self.control, *([self.open_text] if heading else []))
        return [(text, self.escape + chr(ord("a") + at)) for at, text in enumerate(plain)]


CHATML = ChatTemplate()


def escaped(text: Column, template: ChatTemplate = CHATML, heading: bool = False) -> Column:
    """``text`` without any control string; :func:`unescaped` gives it back."""
    return reduce(lambda out, code: F.replace(out, F.lit(code[0]), F.lit(code[1])), template.codes(heading), text)


def unescaped(text: Column, template: ChatTemplate = CHATML) -> Column:
    """The text that :func:`escaped` was given."""
    # The escape character itself comes back last, or it could form a code with what follows it.
    return reduce(lambda out, code: F.replace(out, F.lit(code[1]), F.lit(code[0])),
                  reversed(template.codes(heading=True)), text)


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text",
                         template: ChatTemplate = CHATML) -> DataFrame:
    """One row per conversation: ``valid``, whether the order of roles is allowed, and ``segments``,
    pieces of the formatted text in order, each with ``loss`` true where a model is to learn it.

    Turns go by number; equal numbers by role, then text, and repeated rows are all kept. Null roles
    and texts count as empty. Conversations in an invalid order are formatted too, for the caller
    to drop or mend."""
    def text_or_empty(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit(""))

    rows = turns.select(F.col(conv_col).alias("conv_id"),
                        F.struct(F.col(turn_col).alias("turn"), text_or_empty(role_col).alias("role"),
                                 text_or_empty(text_col).alias("text")).alias("said"))
    said = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    steps = F.array(*[F.lit(f"{a}\n{b}") for a, follow in template.then.items() for b in follow])
    # The machine's state is the last role; after a step that isn't allowed it stays null.
    last = F.aggregate("said", F.lit("start"), lambda state, turn: F.when(
        F.array_contains(steps, F.concat(state, F.lit("\n"), turn["role"])), turn["role"]))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(template.open_turn), escaped(turn["role"], template, heading=True),
                        F.lit(template.open_text))
        return F.array(segment(head, F.lit(False)),
                       segment(escaped(turn["text"], template), turn["role"].isin(*template.learned)),
                       segment(F.lit(template.close_turn), F.lit(False)))

    return said.select("conv_id", F.coalesce(last.isin(*template.ends), F.lit(False)).alias("valid"),
                       F.flatten(F.transform("said", segments)).alias("segments"))


def formatted_text(segments: Column) -> Column:
    """The whole text of a conversation's segments."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column, template: ChatTemplate = CHATML) -> Column:
    """The (role, text) pairs that a formatted conversation holds, read from its text alone."""
    # Texts hold no control string, so the next closing marker ends the turn.
    turns = F.filter(F.split(formatted, re.escape(template.open_turn), -1), lambda part: part != "")

    def turn(part: Column) -> Column:
        cut = F.instr(part, template.open_text)
        text = F.substr(part, cut + len(template.open_text),
                        F.length(part) - cut - F.lit(len(template.open_text) + len(template.close_turn) - 1))
        return F.struct(unescaped(F.substr(part, F.lit(1), cut - 1), template).alias("role"),
                        unescaped(text, template).alias("text"))

    return F.transform(turns, turn)
