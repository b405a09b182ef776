"""Compile chat templates, written in a sandboxed subset of Jinja, into Python closures.

The language supports `{{ value }}`, `{# comment #}`, `if`/`elif`/`else`, `for` with `loop`, `set`, and `generation`,
which marks the text that a model is trained on. A `-` inside a tag delimiter strips the whitespace on that side.

A template can only access the lists, dictionaries and scalars passed to it. It cannot read Python attributes, call
anything other than the filters and tests defined here, or loop indefinitely.
"""

import json
import operator
import re
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from typing import Any, NamedTuple
from urllib.parse import quote


class TemplateError(ValueError):
    """Raised when a template cannot be parsed or rendered."""


class Node(NamedTuple):
    """A syntax tree node. `value` is a constant, or the name of a variable or an operation."""

    kind: str
    value: Any = None
    children: tuple["Node", ...] = ()


class RenderResult(NamedTuple):
    """Rendered text and the [start, end) span of each `generation` block, in code points."""

    text: str
    generated: list[tuple[int, int]]


class PartialList:
    """A view of a list that is too long to render at once. `items` maps full-list positions to the loaded items.

    A loop renders only the items at the `own` positions. Output before the loop is emitted with the list's first item,
    and output after it with the last, so concatenating the output of consecutive parts exactly matches rendering the
    full list. Rendering fails if the template loops over the list twice or accesses an item that is not loaded.
    """

    def __init__(
        self,
        items: Mapping[int, Any],
        owned_range: range,
        length: int,
        slice_range: range | None = None,
    ):
        self._items = items
        self.own = owned_range
        self._length = length
        self._places = range(length) if slice_range is None else slice_range

    def __len__(self) -> int:
        return len(self._places)

    def __getitem__(self, key: int | slice) -> Any:
        pos = self._places[key]
        if isinstance(pos, range):
            return PartialList(self._items, self.own, self._length, pos)
        if pos not in self._items:
            raise TemplateError(
                f"Item {pos} is out of reach, because the list is rendered in parts."
            )
        return self._items[pos]

    def __eq__(self, other: object) -> bool:
        return (
            isinstance(other, (list, PartialList))
            and len(self) == len(other)
            and list(self) == list(other)
        )

    def __repr__(self) -> str:
        return repr(list(self))

    def visit(self, buffer: "_Page") -> Iterator[tuple[int, Any]]:
        """Yield (index, item) for each owned item, enabling writes to the buffer during iteration."""
        if buffer.has_visited:
            raise TemplateError(
                "A list that is rendered in parts can be looped over only once."
            )
        buffer.has_visited, buffer.is_open = True, True
        yield from (
            (self._places.index(pos), self._items[pos])
            for pos in self.own
            if pos in self._places
        )
        buffer.is_open = self.own.stop == self._length


def escape_control(text: str) -> str:
    """Escape `<|...|>` control tokens by adding a backslash to each `<|`, `<\\|`, `<\\\\|` and so on."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape_control(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _get_item(container: Any, key: Any) -> Any:
    with suppress(LookupError, TypeError):
        return (
            container[key]
            if isinstance(container, (dict, list, str, PartialList))
            else None
        )


def _numeric_only(operation: Callable) -> Callable:
    """Restrict an operator to integers. On strings, `*` could exhaust memory and `%` would apply formatting."""
    return lambda left, right: operation(operator.index(left), operator.index(right))


def _raise_template_error(message: str) -> None:
    raise TemplateError(message)


def _as_text(value: Any) -> str:
    return "" if value is None else str(value)


FILTERS = {
    "default": lambda value, fallback: fallback if value is None else value,
    "escape_control": escape_control,
    "fail": _raise_template_error,
    "length": len,
    "lower": str.lower,
    "title": str.title,
    "tojson": lambda value: json.dumps(value, ensure_ascii=False),
    "trim": str.strip,
    "upper": str.upper,
    "urlencode": lambda text: quote(text, safe=""),
}

# Tests allowed after `is` and `is not`. Undefined variables and fields evaluate to none, so `defined` means not none.
TESTS = {
    "defined": lambda value: value is not None,
    "mapping": lambda value: isinstance(value, dict),
    "none": lambda value: value is None,
    "string": lambda value: isinstance(value, str),
}

# Binary operators, from lowest to highest precedence.
_PRECEDENCE_LEVELS = [
    {
        "==": operator.eq,
        "!=": operator.ne,
        "<": operator.lt,
        "<=": operator.le,
        ">": operator.gt,
        ">=": operator.ge,
    }
    | {
        "in": lambda item, container: item in container,
        "not in": lambda item, container: item not in container,
    },
    {"+": operator.add, "-": operator.sub},
    {"~": lambda left, right: _as_text(left) + _as_text(right)},
    {
        "*": _numeric_only(operator.mul),
        "//": _numeric_only(operator.floordiv),
        "%": _numeric_only(operator.mod),
    },
]
_OPERATIONS = (
    {name: function for level in _PRECEDENCE_LEVELS for name, function in level.items()}
    | FILTERS
    | TESTS
)
_OPERATIONS |= {
    "not": operator.not_,
    "item": _get_item,
    "slice": slice,
    "list": lambda *items: list(items),
}
_LITERALS = {
    "true": True,
    "false": False,
    "none": None,
    "True": True,
    "False": False,
    "None": None,
}
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}

_TAG_START = re.compile(r"\{([{%#])(-?)")
_STRING = r"'(?:[^'\\]|\\.)*'" + r'|"(?:[^"\\]|\\.)*"'
_TOKEN = re.compile(
    r"\s*(-?[}%]\}|" + _STRING + r"|not in\b|\w+|[=!<>]=|//|[-+*%~<>=|.,:()\[\]])", re.S
)


def compile_template(source: str) -> Callable[[Mapping[str, Any]], RenderResult]:
    """Compile a template into a render function. Undefined variables and fields are none, which renders as empty."""
    execute = _compile_node(fold(parse(source)))

    def render(variables: Mapping[str, Any]) -> RenderResult:
        buffer = _Page(
            is_open=not any(
                isinstance(value, PartialList) and value.own.start
                for value in variables.values()
            )
        )
        try:
            execute(dict(variables), buffer)
        except (TypeError, ArithmeticError) as error:
            raise TemplateError(str(error)) from error
        return RenderResult("".join(buffer.pieces), buffer.generated)

    return render


def parse(source: str) -> Node:
    try:
        return _Parser(_tokenize(source)).block("")[0]
    except RecursionError:
        raise TemplateError("The template is nested too deeply.") from None


def fold(node: Node) -> Node:
    """Fold constant expressions, eliminate dead branches and merge adjacent text nodes."""
    kind, value, children = node.kind, node.value, tuple(map(fold, node.children))
    is_constant = [child.kind == "constant" for child in children]
    if kind == "apply" and all(is_constant):
        # Defer errors to render time, since the operation may never be evaluated.
        with suppress(TypeError, ValueError, ArithmeticError):
            return Node(
                "constant", _OPERATIONS[value](*[child.value for child in children])
            )
    if kind == "if" and is_constant[0]:
        return children[1] if children[0].value else children[2]
    if kind in ("and", "or") and is_constant[0]:
        return children[bool(children[0].value) == (kind == "and")]
    if kind == "print" and is_constant[0]:
        return Node("text", _as_text(children[0].value))
    if kind == "block":
        merged = []
        for stmt in (
            stmt
            for child in children
            for stmt in (child.children if child.kind == "block" else [child])
        ):
            follows_text = stmt.kind == "text" and merged and merged[-1].kind == "text"
            merged.append(
                Node("text", merged.pop().value + stmt.value) if follows_text else stmt
            )
        children = tuple(merged)
    return Node(kind, value, children)


def _tokenize(source: str) -> deque[Node | str]:
    """Split the source into text nodes and tag tokens. An empty token marks the end of the template."""
    tokens, pos = deque(), 0
    while tag_start := _TAG_START.search(source, pos):
        text = source[pos : tag_start.start()]
        tokens.append(Node("text", text.rstrip() if tag_start[2] else text))
        if tag_start[1] == "#":
            match = re.compile(r"(-?#\})").search(
                source, tag_start.end()
            ) or _raise_template_error("A comment is never closed.")
        else:
            tokens.append("{" + tag_start[1])
            match = tag_start
            while not match[1].endswith("}"):
                match = _TOKEN.match(source, match.end()) or _raise_template_error(
                    f"Can't read the tag at {tag_start.start()}."
                )
                tokens.append(match[1][-2:] if match[1].endswith("}") else match[1])
        pos = (
            re.compile(r"\s*").match(source, match.end()).end()
            if match[1][0] == "-"
            else match.end()
        )
    return tokens + deque([Node("text", source[pos:]), "{%", ""])


class _Parser:
    """Recursive descent parser with one method per grammar rule."""

    def __init__(self, tokens: deque[Node | str]):
        self._tokens = tokens

    def _accept(self, *choices: str) -> str | None:
        return self._tokens.popleft() if self._tokens[0] in choices else None

    def _expect(self, token: str, result: Any = None) -> Any:
        return (
            result
            if self._accept(token)
            else _raise_template_error(
                f"Expected {token!r} but found {self._tokens[0]!r}."
            )
        )

    def _name(self) -> str:
        name = self._tokens.popleft()
        return (
            name
            if name.isidentifier() and name[0] != "_"
            else _raise_template_error(f"{name!r} is not an allowed name.")
        )

    def block(self, *end_keywords: str) -> tuple[Node, str]:
        """Parse statements up to one of `end_keywords` and return the block and the keyword that ended it."""
        statements = []
        while True:
            token = self._tokens.popleft()
            if isinstance(token, Node):
                statements += [token] if token.value else []
            elif token == "{{":
                statements.append(
                    Node("print", None, (self._expect("}}", self._expression()),))
                )
            elif (keyword := self._tokens.popleft()) in end_keywords:
                return Node("block", None, tuple(statements)), keyword
            else:
                statements.append(self._expect("%}", self._statement(keyword)))

    def _body(self, *end_keywords: str) -> tuple[Node, str]:
        self._expect("%}")
        return self.block(*end_keywords)

    def _statement(self, keyword: str) -> Node:
        match keyword:
            case "if":
                test = self._expression()
                body, end_keyword = self._body("elif", "else", "endif")
                if end_keyword == "elif":
                    return Node("if", None, (test, body, self._statement("if")))
                return Node(
                    "if",
                    None,
                    (
                        test,
                        body,
                        (
                            self._body("endif")[0]
                            if end_keyword == "else"
                            else Node("block")
                        ),
                    ),
                )
            case "for":
                return Node(
                    "for",
                    self._expect("in", self._name()),
                    (self._expression(), self._body("endfor")[0]),
                )
            case "set":
                return Node(
                    "set", self._expect("=", self._name()), (self._expression(),)
                )
            case "generation":
                return Node("generation", None, (self._body("endgeneration")[0],))
        raise TemplateError(
            f"Unexpected {keyword!r}." if keyword else "A block is never closed."
        )

    def _expression(self) -> Node:
        value = self._logical("or")
        if not self._accept("if"):
            return value
        test = self._logical("or")
        return Node(
            "if",
            None,
            (
                test,
                value,
                self._expression() if self._accept("else") else Node("constant"),
            ),
        )

    def _logical(self, op: str) -> Node:
        left = self._logical("and") if op == "or" else self._negation()
        return Node(op, None, (left, self._logical(op))) if self._accept(op) else left

    def _negation(self) -> Node:
        return (
            Node("apply", "not", (self._negation(),))
            if self._accept("not")
            else self._binary(0)
        )

    def _binary(self, level: int) -> Node:
        if level == len(_PRECEDENCE_LEVELS):
            return self._postfix(self._atom())
        left = self._binary(level + 1)
        while symbol := self._accept(*_PRECEDENCE_LEVELS[level]):
            left = Node("apply", symbol, (left, self._binary(level + 1)))
        return left

    def _postfix(self, value: Node) -> Node:
        while symbol := self._accept(".", "[", "|", "is"):
            if symbol == "is":
                value = self._test(value)
            elif symbol == "|":
                name = self._accept(*FILTERS) or _raise_template_error(
                    f"There is no filter {self._tokens[0]!r}."
                )
                value = Node(
                    "apply",
                    name,
                    (value, *(self._items(")") if self._accept("(") else ())),
                )
            else:
                key = (
                    Node("constant", self._name())
                    if symbol == "."
                    else self._expect("]", self._subscript())
                )
                value = Node("apply", "item", (value, key))
        return value

    def _test(self, value: Node) -> Node:
        if self._accept("not"):
            return Node("apply", "not", (self._test(value),))
        return Node(
            "apply",
            self._accept(*TESTS)
            or _raise_template_error(f"There is no test {self._tokens[0]!r}."),
            (value,),
        )

    def _subscript(self) -> Node:
        start = Node("constant") if self._tokens[0] == ":" else self._expression()
        if not self._accept(":"):
            return start
        return Node(
            "apply",
            "slice",
            (start, Node("constant") if self._tokens[0] == "]" else self._expression()),
        )

    def _items(self, end_token: str) -> tuple[Node, ...]:
        items = [] if self._tokens[0] == end_token else [self._expression()]
        while self._accept(","):
            items.append(self._expression())
        return self._expect(end_token, tuple(items))

    def _atom(self) -> Node:
        if self._accept("("):
            return self._expect(")", self._expression())
        if self._accept("["):
            return Node("apply", "list", self._items("]"))
        if self._accept("-"):
            return Node(
                "apply", "-", (Node("constant", 0), self._postfix(self._atom()))
            )
        if literal := self._accept(*_LITERALS):
            return Node("constant", _LITERALS[literal])
        if self._tokens[0].isdecimal():
            return Node("constant", int(self._tokens.popleft()))
        if self._tokens[0][0] in "'\"":
            raw_text = self._tokens.popleft()[1:-1]
            return Node(
                "constant",
                re.sub(
                    r"\\(.)", lambda match: _ESCAPES.get(match[1], match[1]), raw_text
                ),
            )
        return Node("variable", self._name())


class _Page:
    """Output buffer. It is closed, discarding writes, while the output belongs to another `PartialList`."""

    def __init__(self, is_open: bool):
        self.pieces = []
        self.length = 0
        self.generated = []
        self.is_open, self.has_visited = is_open, False

    def write(self, text: str) -> None:
        if self.is_open:
            self.pieces.append(text)
            self.length += len(text)


_Closure = Callable[[dict, _Page], Any]


def _compile_node(node: Node) -> _Closure:
    """Compile an expression or statement into a closure, so that rendering does not traverse the tree."""
    value = node.value
    children = [_compile_node(child) for child in node.children]
    match node.kind, children:
        case "constant", _:
            return lambda scope, buffer: value
        case "variable", _:
            return lambda scope, buffer: scope.get(value)
        case "apply", _:
            operation = _OPERATIONS[value]
            return lambda scope, buffer: operation(
                *[operand(scope, buffer) for operand in children]
            )
        case "and", [left, right]:
            return lambda scope, buffer: left(scope, buffer) and right(scope, buffer)
        case "or", [left, right]:
            return lambda scope, buffer: left(scope, buffer) or right(scope, buffer)
        case "if", [test, then, otherwise]:
            return lambda scope, buffer: (
                then(scope, buffer) if test(scope, buffer) else otherwise(scope, buffer)
            )
        case "text", _:
            return lambda scope, buffer: buffer.write(value)
        case "print", [output_expr]:
            return lambda scope, buffer: buffer.write(
                _as_text(output_expr(scope, buffer))
            )
        case "set", [value_expr]:
            return lambda scope, buffer: scope.update(
                {value: value_expr(scope, buffer)}
            )
        case "for", [items, body]:
            return _compile_loop(value, items, body)
        case "generation", [body]:
            return _compile_generation_block(body)
    return lambda scope, buffer: [stmt(scope, buffer) for stmt in children]


def _compile_loop(name: str, items: _Closure, body: _Closure) -> _Closure:
    def execute(scope: dict, buffer: _Page) -> None:
        values = items(scope, buffer) or []
        for index, item in (
            values.visit(buffer)
            if isinstance(values, PartialList)
            else enumerate(values)
        ):
            loop = {
                "index": index + 1,
                "index0": index,
                "first": index == 0,
                "last": index + 1 == len(values),
            }
            body(scope | {name: item, "loop": loop}, buffer)

    return execute


def _compile_generation_block(body: _Closure) -> _Closure:
    def execute(scope: dict, buffer: _Page) -> None:
        start = buffer.length
        num_prior_spans = len(buffer.generated)
        body(scope, buffer)
        if buffer.is_open or buffer.length > start:
            buffer.generated[num_prior_spans:] = [(start, buffer.length)]

    return execute
