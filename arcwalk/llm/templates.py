"""Compile chat templates by constant-folding the syntax tree and converting it to nested closures.

Templates are sandboxed: they can access only the strings, numbers, lists and dicts passed in, and can call only the
built-in functions listed here and caller-supplied filters. Template source is never evaluated as Python.
"""

from __future__ import annotations

import contextlib
import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from arcwalk.llm.template_syntax import (
    Apply,
    Body,
    Conditional,
    Constant,
    Expression,
    For,
    Generation,
    If,
    Print,
    Statement,
    TemplateError,
    Variable,
    parse,
)

Scope = Mapping[str, Any]
_OPERAND_ERRORS = (TypeError, LookupError, ArithmeticError)


class Rendered(NamedTuple):
    """Rendered text and the code point spans (end exclusive) written by ``generation`` blocks."""

    text: str
    generated: list[tuple[int, int]]


@dataclass(frozen=True)
class ListWindow:
    """A window of consecutive ``items``, starting at offset ``first``, from a list of length ``total``.

    It replaces the full list in a template that iterates over it once. Text before the loop is emitted only for the
    first window and text after it only for the last, so concatenating all window outputs gives the full output.
    """

    items: Sequence[Any]
    first: int
    total: int

    def __len__(self) -> int:
        return self.total


def _to_text(value: Any) -> str:
    if value is not None and not isinstance(value, (str, int, float)):
        raise TypeError(f"a {type(value).__name__} is not text")
    return "" if value is None else str(value)


def _get_item(container: Any, key: Any) -> Any:
    if isinstance(container, dict):
        return container.get(key)
    if not isinstance(container, (list, tuple, str)):
        raise TypeError(f"a {type(container).__name__} has no items")
    return container[key]


_FUNCTIONS: Mapping[str, Callable[..., Any]] = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % right,
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "in": lambda value, container: value in container,
    "not in": lambda value, container: value not in container,
    "not": operator.not_,
    "item": _get_item,
    "list": lambda *items: items,
    "|default": lambda value, fallback: fallback if value is None else value,
    "|length": len,
    "|lower": lambda value: _to_text(value).lower(),
    "|upper": lambda value: _to_text(value).upper(),
    "|trim": lambda value: _to_text(value).strip(),
    "|replace": lambda value, old, new: _to_text(value).replace(old, new),
}


@dataclass
class _Output:
    parts: list[str] = field(default_factory=list)
    generated: list[tuple[int, int]] = field(default_factory=list)
    length: int = 0
    stretches: int = 0
    ended: bool = False


_Evaluator = Callable[[Scope], Any]
_Writer = Callable[[Scope, _Output], None]


class Template:
    """A compiled template. ``tree`` is its syntax tree with the ``constants`` folded in; ``filters`` must be pure."""

    def __init__(
        self,
        source: str,
        constants: Scope | None = None,
        filters: Mapping[str, Callable[..., Any]] | None = None,
    ) -> None:
        self._functions = {
            **_FUNCTIONS,
            **{f"|{name}": function for name, function in (filters or {}).items()},
        }
        self.tree = self._fold_body(parse(source), constants or {})
        self._write = self._body_writer(self.tree)

    def render(self, **variables: Any) -> Rendered:
        """Render the template. None values and missing dict keys render as empty strings."""
        output = _Output()
        try:
            self._write(variables, output)
        except _OPERAND_ERRORS as error:
            raise TemplateError(
                f"the template does not fit its data: {error!r}"
            ) from error
        return Rendered("".join(output.parts), output.generated)

    def _fold_body(self, body: Body, constants: Scope) -> Body:
        folded: list[Statement] = []
        for statement in (
            part for node in body for part in self._fold_statement(node, constants)
        ):
            match folded[-1:], statement:
                case [Print(Constant(previous))], Print(Constant(value)):
                    folded[-1] = Print(Constant(_to_text(previous) + _to_text(value)))
                case _ if statement != Print(Constant("")):
                    folded.append(statement)
        return tuple(folded)

    def _fold_statement(
        self, statement: Statement, constants: Scope
    ) -> Iterator[Statement]:
        match statement:
            case Print(value):
                yield Print(self._fold(value, constants))
            case Generation(body):
                yield Generation(self._fold_body(body, constants))
            case For(name, items, body):
                unshadowed = {
                    key: value
                    for key, value in constants.items()
                    if key not in (name, "loop")
                }
                yield For(
                    name,
                    self._fold(items, constants),
                    self._fold_body(body, unshadowed),
                )
            case If(condition, then, otherwise):
                condition = self._fold(condition, constants)
                if isinstance(condition, Constant):
                    yield from self._fold_body(
                        then if condition.value else otherwise, constants
                    )
                else:
                    yield If(
                        condition,
                        self._fold_body(then, constants),
                        self._fold_body(otherwise, constants),
                    )

    def _fold(
        self, expression: Expression | None, constants: Scope
    ) -> Expression | None:
        match expression:
            case Variable(name) if name in constants:
                return Constant(constants[name])
            case Conditional(condition, then, otherwise):
                condition = self._fold(condition, constants)
                if isinstance(condition, Constant):
                    return (
                        self._fold(then if condition.value else otherwise, constants)
                        or condition
                    )
                return Conditional(
                    condition,
                    self._fold(then, constants),
                    self._fold(otherwise, constants),
                )
            case Apply(function, arguments):
                if function not in self._functions:
                    raise TemplateError(f"unknown filter {function[1:]!r}")
                arguments = tuple(
                    self._fold(argument, constants) for argument in arguments
                )
                if all(isinstance(argument, Constant) for argument in arguments):
                    # Leave a failing operation unfolded, since its branch may never be taken.
                    with contextlib.suppress(*_OPERAND_ERRORS):
                        return Constant(
                            self._functions[function](
                                *(argument.value for argument in arguments)
                            )
                        )
                return Apply(function, arguments)
        return expression

    def _value(self, expression: Expression) -> _Evaluator:
        match expression:
            case Constant(value):
                return lambda scope: value
            case Variable(name):
                return operator.itemgetter(name)
            case Apply(name, (left, Constant(right))):
                function, eval_left = self._functions[name], self._value(left)
                return lambda scope: function(eval_left(scope), right)
            case Apply(name, arguments):
                function, evaluators = self._functions[name], [
                    self._value(argument) for argument in arguments
                ]
                return lambda scope: function(
                    *[evaluate(scope) for evaluate in evaluators]
                )
            case Conditional(condition, None, otherwise):
                test, if_false = self._value(condition), self._value(otherwise)
                return lambda scope: test(scope) or if_false(scope)
            case Conditional(condition, then, None):
                test, if_true = self._value(condition), self._value(then)
                return lambda scope: test(scope) and if_true(scope)
            case Conditional(condition, then, otherwise):
                test, if_true, if_false = (
                    self._value(condition),
                    self._value(then),
                    self._value(otherwise),
                )
                return lambda scope: if_true(scope) if test(scope) else if_false(scope)

    def _body_writer(self, body: Body) -> _Writer:
        writers = [self._writer(statement) for statement in body]

        def write(scope: Scope, output: _Output) -> None:
            for writer in writers:
                writer(scope, output)

        return writers[0] if len(writers) == 1 else write

    def _writer(self, statement: Statement) -> _Writer:
        match statement:
            case Print(value):
                return _make_print_writer(self._value(value))
            case Generation(body):
                return _make_generation_writer(self._body_writer(body))
            case For(name, items, body):
                return _make_loop_writer(
                    name, self._value(items), self._body_writer(body)
                )
            case If(condition, then, otherwise):
                test = self._value(condition)
                if_true = self._body_writer(then)
                if_false = self._body_writer(otherwise)
                return lambda scope, output: (if_true if test(scope) else if_false)(
                    scope, output
                )


def _make_print_writer(evaluate: _Evaluator) -> _Writer:
    def write(scope: Scope, output: _Output) -> None:
        if not output.ended:
            output.parts.append(text := _to_text(evaluate(scope)))
            output.length += len(text)

    return write


def _make_generation_writer(write_body: _Writer) -> _Writer:
    def write(scope: Scope, output: _Output) -> None:
        start = output.length
        num_windows = output.stretches
        num_spans = len(output.generated)
        write_body(scope, output)
        if output.stretches != num_windows:
            raise TemplateError(
                "a list that comes in stretches cannot be looped over inside a generation block"
            )
        if not output.ended:
            output.generated[num_spans:] = [(start, output.length)]

    return write


def _make_loop_writer(
    name: str, eval_items: _Evaluator, write_body: _Writer
) -> _Writer:
    def write_window(window: ListWindow, scope: Scope, output: _Output) -> None:
        total = window.total
        for index, item in enumerate(window.items, window.first + 1):
            loop = {
                "index": index,
                "index0": index - 1,
                "first": index == 1,
                "last": index == total,
                "length": total,
            }
            write_body({**scope, name: item, "loop": loop}, output)

    def write(scope: Scope, output: _Output) -> None:
        sequence = eval_items(scope)
        if not isinstance(sequence, ListWindow):
            write_window(ListWindow(sequence, 0, len(sequence)), scope, output)
            return
        if output.stretches:
            raise TemplateError(
                "a list that comes in stretches can be looped over only once"
            )
        output.stretches += 1
        if sequence.first:
            output.parts, output.generated, output.length = [], [], 0
        write_window(sequence, scope, output)
        output.ended = sequence.first + len(sequence.items) < sequence.total

    return write
