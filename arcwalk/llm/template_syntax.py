"""Parse chat templates into an abstract syntax tree.

Text is output verbatim, ``{{ expression }}`` prints a value and ``{# ... #}`` is a comment. The supported blocks are
``{% if %}`` with ``elif`` and ``else``, ``{% for name in expression %}``, and ``{% generation %}``, which marks the
text a model is trained to generate. Each block closes with ``end`` followed by its name, as in ``endif``. A ``-``
inside a delimiter strips the adjacent whitespace.

Expressions support strings, integers, ``true``, ``false``, ``none``, lists, ``a.b``, ``a[b]``, filters ``a | f(b)``,
the operators in ``_PRECEDENCE``, ``not``, and ``a if b else c``. Templates cannot call functions or reference Python
objects.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass

_TAG = re.compile(
    r"""\{#.*?#\}|\{[{%](?:"(?:\\.|[^"\\])*+"|'(?:\\.|[^'\\])*+'|(?![%}]\})[^"'])*+[%}]\}""",
    re.DOTALL,
)
_TOKEN = re.compile(
    r""""(?:\\.|[^"\\])*"|'(?:\\.|[^'\\])*'|not\s+in\b|\w+|[=!<>]=|\S""", re.DOTALL
)
_LITERALS = {"true": True, "false": False, "none": None}
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
_COMPARISONS = ("==", "!=", "<", "<=", ">", ">=", "in", "not in")
_PRECEDENCE = {
    "if": 1,
    "or": 2,
    "and": 3,
    **dict.fromkeys(_COMPARISONS, 5),
    "~": 6,
    "+": 7,
    "-": 7,
    "%": 8,
}
_BINDING_OF_NOT, _BINDING_OF_MINUS = 4, 9


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an operation that the sandbox or the data does not allow."""


@dataclass(frozen=True)
class Constant:
    """A literal value, known at parse time."""

    value: object


@dataclass(frozen=True)
class Variable:
    """A variable reference, resolved at render time."""

    name: str


@dataclass(frozen=True)
class Apply:
    """An operator or filter applied to arguments. Filter names are prefixed with ``|``."""

    function: str
    arguments: tuple[Expression, ...]


@dataclass(frozen=True)
class Conditional:
    """A short-circuiting conditional expression. A ``None`` branch evaluates to the value of the condition."""

    condition: Expression
    then: Expression | None
    otherwise: Expression | None


@dataclass(frozen=True)
class Print:
    """A statement that outputs literal text or the value of an expression."""

    value: Expression


@dataclass(frozen=True)
class If:
    """An if/else block."""

    condition: Expression
    then: Body
    otherwise: Body


@dataclass(frozen=True)
class For:
    """A for loop. Inside the body, ``loop`` exposes the current item's position."""

    name: str
    items: Expression
    body: Body


@dataclass(frozen=True)
class Generation:
    """A block whose output is marked as model-generated."""

    body: Body


Expression = Constant | Variable | Apply | Conditional
Statement = Print | If | For | Generation
Body = tuple[Statement, ...]


def parse(source: str) -> Body:
    """Parse a template into its syntax tree."""
    return _BlockParser(source).body("")[0]


class _BlockParser:
    """Parses a template's text and tags into statements."""

    def __init__(self, source: str) -> None:
        tags = _TAG.findall(source)
        self._pieces: deque[tuple[str, str]] = deque()
        for prev_tag, text, tag in zip(["", *tags], _TAG.split(source), [*tags, ""]):
            if re.search(r"\{[{%#]", text) or tag[:2] + tag[-2:] not in (
                "",
                "{{}}",
                "{%%}",
                "{##}",
            ):
                raise TemplateError(f"a tag is not closed properly in {text + tag!r}")
            text = text.lstrip() if prev_tag[-3:-2] == "-" else text
            self._pieces.append((text.rstrip() if tag[2:3] == "-" else text, tag))

    def body(self, *end_keywords: str) -> tuple[Body, str, _ExpressionParser]:
        """Parse up to one of ``end_keywords``. Return the statements, that keyword and the parser for its tag."""
        statements: list[Statement] = []
        while True:
            text, tag = self._pieces.popleft()
            statements.append(Print(Constant(text)))
            tag_parser = _ExpressionParser(
                tag[2:-2].removeprefix("-").removesuffix("-")
            )
            if tag.startswith("{{"):
                statements.append(Print(tag_parser.last_expression()))
            elif not tag.startswith("{#"):
                keyword = tag_parser.name() if tag else ""
                if keyword in end_keywords:
                    if keyword != "elif":
                        tag_parser.expect("")
                    return tuple(statements), keyword, tag_parser
                statements.append(self._block(keyword, tag_parser))

    def _block(self, keyword: str, tag_parser: _ExpressionParser) -> Statement:
        if keyword == "if":
            condition = tag_parser.last_expression()
            then_body, end_keyword, end_tag_parser = self.body("elif", "else", "endif")
            if end_keyword == "elif":
                return If(condition, then_body, (self._block("if", end_tag_parser),))
            return If(
                condition,
                then_body,
                self.body("endif")[0] if end_keyword == "else" else (),
            )
        if keyword == "for":
            name = tag_parser.name()
            tag_parser.expect("in")
            return For(name, tag_parser.last_expression(), self.body("endfor")[0])
        if keyword == "generation":
            tag_parser.expect("")
            return Generation(self.body("endgeneration")[0])
        raise TemplateError(
            f"unexpected {keyword!r}" if keyword else "a block is not closed"
        )


class _ExpressionParser:
    """Parses the contents of one tag by precedence climbing. An empty token marks the end of input."""

    def __init__(self, source: str) -> None:
        self._tokens = deque(
            re.sub(r"^not\s+in$", "not in", token) for token in _TOKEN.findall(source)
        )

    def expect(self, token: str) -> None:
        if not self._skip(token):
            raise TemplateError(
                f"expected {token or 'the end of the tag'} at {self._peek()!r}"
            )

    def name(self) -> str:
        if not self._peek().isidentifier():
            raise TemplateError(f"expected a name or value at {self._peek()!r}")
        return self._take()

    def last_expression(self) -> Expression:
        expression = self._expression()
        self.expect("")
        return expression

    def _peek(self) -> str:
        return self._tokens[0] if self._tokens else ""

    def _take(self) -> str:
        return self._tokens.popleft() if self._tokens else ""

    def _skip(self, token: str) -> bool:
        return self._peek() == token and self._take() == token

    def _expression(self, min_precedence: int = 0) -> Expression:
        left = self._operand()
        while _PRECEDENCE.get(self._peek(), 0) > min_precedence:
            operator = self._take()
            right = self._expression(_PRECEDENCE[operator])
            if operator == "if":
                left = Conditional(
                    right,
                    left,
                    self._expression() if self._skip("else") else Constant(None),
                )
            elif operator in ("and", "or"):
                left = (
                    Conditional(left, right, None)
                    if operator == "and"
                    else Conditional(left, None, right)
                )
            else:
                left = Apply(operator, (left, right))
        return left

    def _operand(self) -> Expression:
        if self._skip("not"):
            return Apply("not", (self._expression(_BINDING_OF_NOT),))
        if self._skip("-"):
            return Apply("-", (Constant(0), self._expression(_BINDING_OF_MINUS)))
        value = self._atom()
        while True:
            if self._skip("."):
                value = Apply("item", (value, Constant(self.name())))
            elif self._skip("["):
                value = Apply("item", (value, self._expression()))
                self.expect("]")
            elif self._skip("|"):
                value = Apply(
                    "|" + self.name(),
                    (value, *(self._list(")") if self._skip("(") else ())),
                )
            else:
                return value

    def _atom(self) -> Expression:
        if self._skip("("):
            inner = self._expression()
            self.expect(")")
            return inner
        if self._skip("["):
            return Apply("list", self._list("]"))
        if self._peek().isdecimal():
            return Constant(int(self._take()))
        if self._peek().startswith(("'", '"')):
            return Constant(
                re.sub(
                    r"(?s)\\(.)",
                    lambda match: _ESCAPES.get(match[1], match[1]),
                    self._take()[1:-1],
                )
            )
        name = self.name()
        return Constant(_LITERALS[name]) if name in _LITERALS else Variable(name)

    def _list(self, end_token: str) -> tuple[Expression, ...]:
        items = []
        while not self._skip(end_token):
            if items:
                self.expect(",")
            items.append(self._expression())
        return tuple(items)
