"""Compiling chat templates to closures that render conversations and mark what a model should learn to write.

The language has text, ``{{ value }}`` and the blocks ``{% for turn in turns %}``,
``{% if a == b %}`` with ``{% elif %}`` and ``{% else %}``, and ``{% generation %}``,
each closed by ``end`` and its name. A value is a quoted string, ``turn.role`` or
``turn.text``; values are joined with ``+``. Nothing else can be named or called, so a
template can't reach beyond the turns it is given.

Every value taken from a turn is escaped: a template's control strings get a
backslash after their first character, and ones that already have backslashes
there get one more. Removing one restores the text exactly.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROL = ("[INST]", "[/INST]", "</s>", "[TURN]", "[SAYS]", "[/TURN]")
TEMPLATE = (
    "{% for turn in turns %}"
    "{% if turn.role == 'user' %}{{ '[INST]' + ' ' }}{{ turn.text }}{{ ' ' + '[/INST]' }}"
    "{% elif turn.role == 'assistant' %}{% generation %}{{ turn.text }}{% endgeneration %}</s>"
    "{% else %}[TURN]{{ turn.role }}[SAYS]{{ turn.text }}[/TURN]{% endif %}"
    "{% endfor %}")

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_VALUE = re.compile(r"\s*(?:'([^']*)'|\"([^\"]*)\"|turn\.(role|text))\s*(\+|==|$)")
_ESCAPE = re.compile("|".join(rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})" for c in CONTROL))
_UNESCAPE = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROL))

#: Appends to the output for the turns given; text under the loss mask is noted by its ends.
Render = Callable[["Output", list, "dict | None"], None]


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub("", text)


@dataclass
class Node:
    """``text``: values are strings or field names in a tuple; ``if``: values are the two sides; others hold a body."""

    kind: str
    values: list = field(default_factory=list)
    body: list[Node] = field(default_factory=list)
    orelse: list[Node] = field(default_factory=list)


class Output:
    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.learned: list[tuple[int, int]] = []

    def add(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def _values(source: str) -> list[list]:
    """The sides of a comparison, or one side; each a list of strings and (field,) tuples."""
    sides, at = [[]], 0
    while True:
        match = _VALUE.match(source, at)
        if not match:
            raise ValueError(f"not a value: {source[at:]!r}")
        plain = match[1] if match[1] is not None else match[2]
        sides[-1].append(plain if plain is not None else (match[3],))
        at = match.end()
        if match[4] == "==":
            sides.append([])
        elif not match[4]:
            return sides


def _tags(template: str) -> Iterator[tuple[str, str, str]]:
    """(kind, first word, rest) of every tag and of the text between."""
    at = 0
    for tag in _TAG.finditer(template):
        yield "text", template[at:tag.start()], ""
        at = tag.end()
        if tag[1] is not None:
            yield "value", tag[1], ""
        else:
            word, _, rest = tag[2].strip().partition(" ")
            yield "block", word, rest.strip()
    yield "text", template[at:], ""


def _read(tags: Iterator[tuple[str, str, str]], ends: tuple[str, ...] = ()) -> tuple[list[Node], str, str]:
    """Nodes up to a block named in ``ends``, and that block."""
    nodes = []
    for kind, word, rest in tags:
        if kind == "text":
            nodes.append(Node("text", [word]))
        elif kind == "value":
            sides = _values(word)
            if len(sides) > 1:
                raise ValueError(f"a comparison can't be written out: {word}")
            nodes.append(Node("text", sides[0]))
        elif word in ends:
            return nodes, word, rest
        elif word == "if":
            nodes.append(_read_if(tags, rest))
        elif (word, rest) in (("for", "turn in turns"), ("generation", "")):
            nodes.append(Node(word, [], _read(tags, (f"end{word}",))[0]))
        else:
            raise ValueError(f"misplaced or unknown block: {word} {rest}")
    if ends:
        raise ValueError(f"{ends[-1]} is missing")
    return nodes, "", ""


def _read_if(tags: Iterator[tuple[str, str, str]], condition: str) -> Node:
    sides = _values(condition)
    if len(sides) != 2:
        raise ValueError(f"a condition compares two values: {condition}")
    body, word, rest = _read(tags, ("elif", "else", "endif"))
    orelse = [_read_if(tags, rest)] if word == "elif" else _read(tags, ("endif",))[0] if word == "else" else []
    return Node("if", sides, body, orelse)


def parse(template: str) -> list[Node]:
    """The template's syntax tree."""
    return _read(_tags(template))[0]


def fold(nodes: list[Node]) -> list[Node]:
    """Decide conditions between constants and join neighbouring texts."""
    flat: list[Node] = []
    for node in nodes:
        body, orelse = fold(node.body), fold(node.orelse)
        if node.kind != "if":
            flat.append(Node(node.kind, node.values, body))
            continue
        sides = [_join(side) for side in node.values]
        if all(isinstance(v, str) for side in sides for v in side):
            flat += body if sides[0] == sides[1] else orelse
        else:
            flat.append(Node("if", sides, body, orelse))
    out: list[Node] = []
    for node in flat:
        if node.kind == "text" and out and out[-1].kind == "text":
            out[-1] = Node("text", _join(out[-1].values + node.values))
        elif node.kind != "text" or _join(node.values):
            out.append(node)
    return out


def _join(values: list) -> list:
    out: list = []
    for value in values:
        if isinstance(value, str) and out and isinstance(out[-1], str):
            out[-1] += value
        elif value != "":
            out.append(value)
    return out


def _closure(nodes: list[Node]) -> Render:
    steps = [_step(node) for node in nodes]

    def run(out: Output, turns: list, turn: dict | None) -> None:
        for step in steps:
            step(out, turns, turn)
    return run


def _step(node: Node) -> Render:
    body, orelse = (_closure(node.body), _closure(node.orelse)) if node.kind != "text" else (None, None)

    def text(out: Output, turns: list, turn: dict | None) -> None:
        for value in node.values:
            out.add(value if isinstance(value, str) else escape(turn[value[0]]))

    def branch(out: Output, turns: list, turn: dict | None) -> None:
        left, right = ("".join(v if isinstance(v, str) else turn[v[0]] for v in side) for side in node.values)
        (body if left == right else orelse)(out, turns, turn)

    def loop(out: Output, turns: list, turn: dict | None) -> None:
        for each in turns:
            body(out, turns, each)

    def generation(out: Output, turns: list, turn: dict | None) -> None:
        begin = out.length
        body(out, turns, turn)
        out.learned.append((begin, out.length))

    return {"text": text, "if": branch, "for": loop, "generation": generation}[node.kind]


def compile_template(template: str = TEMPLATE) -> Callable[[list[dict]], tuple[str, list[tuple[int, int]]]]:
    """A function from turns (``role``, ``text``) to the formatted text and the spans under the loss mask."""
    render = _closure(fold(parse(template)))

    def run(turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        render(out, turns, None)
        return "".join(out.parts), out.learned
    return run


_TURN = re.compile(r"\[INST\] (.*?) \[/INST\]|\[TURN\](.*?)\[SAYS\](.*?)\[/TURN\]|(.*?)</s>", re.S)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a text that the standard template made."""
    return [("user", unescape(m[1])) if m[1] is not None else (unescape(m[2]), unescape(m[3])) if m[2] is not None
            else ("assistant", unescape(m[4])) for m in _TURN.finditer(formatted)]


def format_conversations(conversations: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Each conversation as one text, with the spans of it that a model should learn to write.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. Turns go by ``turn``
    (null first), ties by role and text; repeated rows are turns of their own.
    A null role or text is empty, and rows without ``conv_id`` form one
    conversation. Returns ``conv_id``, ``formatted`` and ``learned``, spans
    ``[begin, end)`` in code points.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        render = compile_template(template)
        for batch in batches:
            made = [render(turns) for turns in batch["turns"]]
            yield pd.DataFrame({"conv_id": batch["conv_id"], "formatted": [text for text, _ in made],
                                "learned": [[{"begin": b, "end": e} for b, e in spans] for _, spans in made]})

    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    turns = (conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", *text).alias("t"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns")))
    return turns.mapInPandas(run, "conv_id long, formatted string, learned array<struct<begin:long,end:long>>")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and describe what can be read back from the formatted texts."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turns = [read_turns(text) for text in batch["formatted"]]
            learned = [unescape_spans(text, spans) for text, spans in zip(batch["formatted"], batch["learned"])]
            yield pd.DataFrame({
                "conv_id": batch["conv_id"], "n_turns": [len(t) for t in turns],
                "turns": ["".join(f"{role}\n{text}\n" for role, text in t) for t in turns], "learned": learned,
                "formatted_chars": [len(text) for text in batch["formatted"]]})

    read = format_conversations(conversations).mapInPandas(
        run, "conv_id long, n_turns long, turns string, learned string, formatted_chars long")
    return read.select("conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
                       F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")


def unescape_spans(text: str, spans: list[dict]) -> str:
    return "".join(unescape(text[s["begin"]:s["end"]]) for s in spans)
