"""A small template language for chat formats, compiled to Python closures.

A template is text with ``{{ expression }}`` and the tags ``{% for name in list %}``,
``{% if condition %}``, ``{% elif condition %}``, ``{% else %}`` and
``{% generation %}``, each closed by its ``end`` tag. What is written inside
``generation`` is marked for the training loss. Expressions know texts, whole
numbers, ``true`` and ``false``, names, ``a.b`` and ``a['b']``, ``+``, ``==``,
``!=``, ``and``, ``or``, ``not``, brackets, and filters as in ``name | filter``.

A template reaches nothing but the values and filters it is given: ``a.b`` looks up
a key, never an attribute, and nothing can be called. It is parsed once into a tree,
parts that depend on no value are worked out beforehand, and the rest becomes nested
functions.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

_PART = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
_TOKEN = re.compile(r"""\s*(?:(?P<text>'[^']*'|"[^"]*")|(?P<number>\d+)|(?P<name>\w+)|(?P<sign>==|!=|[-+.|()\[\]]))""")
_WORDS = {"true": True, "false": False, "none": None}

Filters = Mapping[str, Callable[[str], str]]


class TemplateError(ValueError):
    """The template does not follow the language."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Operation:
    """An operator, ``item`` or the name of a filter, with what it works on."""

    sign: str
    parts: tuple


@dataclass(frozen=True)
class Write:
    value: object


@dataclass(frozen=True)
class Choice:
    condition: object
    then: tuple
    otherwise: tuple


@dataclass(frozen=True)
class Loop:
    name: str
    items: object
    body: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


@dataclass
class Output:
    """Rendered text, and the spans of it that were written by ``generation``."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


class _Expression:
    """Reads one expression by descent, loosest operators first."""

    LEVELS = (("or",), ("and",), ("==", "!="), ("+",))

    def __init__(self, source: str, filters: Filters):
        self.tokens, self.filters, at = [], filters, 0
        while source[at:].strip():
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"can't read {source[at:].strip()!r}")
            self.tokens.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()
        self.tokens.append(("end", ""))

    def take(self, *wanted: str) -> str | None:
        kind, text = self.tokens[0]
        return self.tokens.pop(0)[1] if kind in ("sign", "name", "end") and text in wanted else None

    def need(self, wanted: str) -> None:
        if self.take(wanted) is None:
            raise TemplateError(f"expected {wanted or 'the end'!r} before {self.tokens[0][1]!r}")

    def whole(self) -> object:
        value = self.level(0)
        self.need("")
        return value

    def level(self, depth: int) -> object:
        if depth == 2 and self.take("not"):
            return Operation("not", (self.level(depth),))
        if depth == len(self.LEVELS):
            return self.filtered()
        left = self.level(depth + 1)
        while sign := self.take(*self.LEVELS[depth]):
            left = Operation(sign, (left, self.level(depth + 1)))
        return left

    def filtered(self) -> object:
        value = self.value()
        while self.take("|"):
            name = self.tokens.pop(0)[1]
            if name not in self.filters:
                raise TemplateError(f"there is no filter {name!r}")
            value = Operation("| " + name, (value,))
        return value

    def value(self) -> object:
        if self.take("("):
            value = self.level(0)
            self.need(")")
        else:
            kind, text = self.tokens.pop(0)
            if kind == "text":
                value = Constant(text[1:-1])
            elif kind == "number":
                value = Constant(int(text))
            elif kind == "name":
                value = Constant(_WORDS[text]) if text in _WORDS else Name(text)
            else:
                raise TemplateError(f"expected a value before {text!r}")
        while sign := self.take(".", "["):
            key = Constant(self.tokens.pop(0)[1]) if sign == "." else self.level(0)
            if sign == "[":
                self.need("]")
            value = Operation("item", (value, key))
        return value


def parse(template: str, filters: Filters) -> tuple:
    """The template as a tree."""
    parts = _PART.split(template)

    def block(*ends: str) -> tuple[tuple, str, str]:
        """What comes before one of the end tags, then that tag and its condition."""
        nodes = []
        while parts:
            part = parts.pop(0)
            if part.startswith("{{"):
                nodes.append(Write(_Expression(part[2:-2], filters).whole()))
            elif part.startswith("{%"):
                tag, _, rest = part[2:-2].strip().partition(" ")
                if tag in ends:
                    return tuple(nodes), tag, rest
                nodes.append(statement(tag, rest))
            elif part:
                nodes.append(Write(Constant(part)))
        if ends != ("",):
            raise TemplateError(f"{ends[-1]} is missing")
        return tuple(nodes), "", ""

    def choice(condition: str) -> Choice:
        then, tag, rest = block("elif", "else", "endif")
        otherwise = ((choice(rest),) if tag == "elif" else block("endif")[0] if tag == "else" else ())
        return Choice(_Expression(condition, filters).whole(), then, otherwise)

    def statement(tag: str, rest: str) -> object:
        if tag == "if":
            return choice(rest)
        if tag == "generation":
            return Generation(block("endgeneration")[0])
        loop = re.fullmatch(r"\s*(\w+)\s+in\s+(.+)", rest, re.S) if tag == "for" else None
        if not loop:
            raise TemplateError(f"can't read the tag {tag} {rest}")
        return Loop(loop[1], _Expression(loop[2], filters).whole(), block("endfor")[0])

    return block("")[0]


_WORK = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: a + b,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
    "not": lambda a: not a,
    "item": lambda a, key: a.get(key) if isinstance(a, Mapping) else a[key] if isinstance(key, int) else None,
}


def _text(value: object) -> str:
    return "" if value is None else str(value)


def _work(sign: str, filters: Filters) -> Callable:
    if sign in _WORK:
        return _WORK[sign]
    change = filters[sign[2:]]
    return lambda value: change(_text(value))


def fold(node: object, filters: Filters) -> object:
    """An expression with every part worked out that depends on no value."""
    if not isinstance(node, Operation):
        return node
    parts = tuple(fold(part, filters) for part in node.parts)
    if all(isinstance(part, Constant) for part in parts):
        return Constant(_work(node.sign, filters)(*(part.value for part in parts)))
    if node.sign in ("and", "or") and isinstance(parts[0], Constant):
        return parts[1] if bool(parts[0].value) == (node.sign == "and") else parts[0]
    return Operation(node.sign, parts)


def fold_all(nodes: Iterable, filters: Filters) -> tuple:
    """Statements with decided choices replaced by their outcome and neighbouring
    texts joined."""
    done: list = []
    for node in nodes:
        if isinstance(node, Choice):
            condition = fold(node.condition, filters)
            then, otherwise = fold_all(node.then, filters), fold_all(node.otherwise, filters)
            new = ((then if condition.value else otherwise) if isinstance(condition, Constant)
                   else (Choice(condition, then, otherwise),))
        elif isinstance(node, Loop):
            new = (Loop(node.name, fold(node.items, filters), fold_all(node.body, filters)),)
        elif isinstance(node, Generation):
            new = (Generation(fold_all(node.body, filters)),)
        else:
            new = (Write(fold(node.value, filters)),)
        for item in new:
            both = [w.value for w in (*done[-1:], item) if isinstance(w, Write) and isinstance(w.value, Constant)]
            if len(both) == 2:
                done[-1] = Write(Constant(_text(both[0].value) + _text(both[1].value)))
            else:
                done.append(item)
    return tuple(done)


def _value(node: object, filters: Filters) -> Callable[[Mapping], object]:
    if isinstance(node, Constant):
        return lambda scope: node.value
    if isinstance(node, Name):
        return lambda scope: scope.get(node.name)
    parts = [_value(part, filters) for part in node.parts]
    work = _work(node.sign, filters)
    if len(parts) == 1:
        only, = parts
        return lambda scope: work(only(scope))
    left, right = parts
    if node.sign == "and":
        return lambda scope: left(scope) and right(scope)
    if node.sign == "or":
        return lambda scope: left(scope) or right(scope)
    return lambda scope: work(left(scope), right(scope))


def _writer(nodes: tuple, filters: Filters) -> Callable[[Mapping, Output], None]:
    steps = [_step(node, filters) for node in nodes]

    def run(scope: Mapping, out: Output) -> None:
        for step in steps:
            step(scope, out)
    return run


def _step(node: object, filters: Filters) -> Callable[[Mapping, Output], None]:
    if isinstance(node, Write):
        if isinstance(node.value, Constant):
            text = _text(node.value.value)
            return lambda scope, out: out.write(text)
        value = _value(node.value, filters)
        return lambda scope, out: out.write(_text(value(scope)))
    if isinstance(node, Choice):
        condition = _value(node.condition, filters)
        then, otherwise = _writer(node.then, filters), _writer(node.otherwise, filters)
        return lambda scope, out: (then if condition(scope) else otherwise)(scope, out)
    body = _writer(node.body, filters)
    if isinstance(node, Loop):
        items = _value(node.items, filters)

        def loop(scope: Mapping, out: Output) -> None:
            listed = items(scope) or []
            for place, item in enumerate(listed):
                around = {"first": place == 0, "last": place == len(listed) - 1, "index": place + 1}
                body({**scope, node.name: item, "loop": around}, out)
        return loop

    def generation(scope: Mapping, out: Output) -> None:
        start = out.length
        body(scope, out)
        if out.length > start:
            out.spans.append((start, out.length))
    return generation


def compile_template(template: str, filters: Filters) -> Callable[[Mapping], tuple[str, list[tuple[int, int]]]]:
    """A function from the values to the text and its ``generation`` spans, as first
    character and the one behind the last."""
    write = _writer(fold_all(parse(template, filters), filters), filters)

    def render(values: Mapping) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        write(values, out)
        return "".join(out.pieces), out.spans
    return render
