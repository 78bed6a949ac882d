"""Strict JSON decoder for tender records on executors. Supports any nesting depth and preserves number formatting."""

from __future__ import annotations

import json
import re
import sys

from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPACE = re.compile(r"[ \t\r\n]*")


class _Number(str):
    """A JSON number stored as its original text."""


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _next_non_whitespace(text: str, pos: int) -> tuple[str, int]:
    """Return the next non-whitespace character ('' at end of input) and its offset."""
    pos = _SPACE.match(text, pos).end()
    return text[pos : pos + 1], pos


class StrictDecoder:
    """JSON decoder that raises ``ValueError`` only for invalid JSON, never because of a parser limit."""

    def __init__(self) -> None:
        self._recursive = json.JSONDecoder(
            parse_float=_Number, parse_int=_Number, parse_constant=_reject_constant
        ).raw_decode

    def decode(self, text: str) -> object:
        """Decode exactly one JSON value, rejecting trailing content."""
        value, end = self.value_at(text, _next_non_whitespace(text, 0)[1])
        if _next_non_whitespace(text, end)[0]:
            raise ValueError("more text follows the value")
        return value

    def value_at(self, text: str, pos: int) -> tuple[object, int]:
        """Decode the value starting at ``pos`` and return it with its end offset."""
        try:
            return self._recursive(text, pos)
        except RecursionError:
            return self._without_recursion(text, pos)

    def _without_recursion(self, text: str, pos: int) -> tuple[object, int]:
        root: list = []
        stack: list[list | dict] = [root]
        while True:
            container, key = stack[-1], None
            char, pos = _next_non_whitespace(text, pos)
            if isinstance(container, dict):
                key, pos = self._recursive(text, pos) if char == '"' else (None, pos)
                colon, pos = _next_non_whitespace(text, pos)
                if key is None or colon != ":":
                    raise ValueError("a key and a colon were expected")
                char, pos = _next_non_whitespace(text, pos + 1)

            is_container = char in ("[", "{")
            value, pos = (
                ([] if char == "[" else {}, pos + 1)
                if is_container
                else self._recursive(text, pos)
            )
            if key is None:
                container.append(value)
            else:
                container[key] = value
            if is_container:
                stack.append(value)
                if _next_non_whitespace(text, pos)[0] not in ("]", "}"):
                    continue

            while len(stack) > 1:
                char, pos = _next_non_whitespace(text, pos)
                pos += 1
                if char == ",":
                    break
                if char != ("}" if isinstance(stack.pop(), dict) else "]"):
                    raise ValueError("a comma or a closing bracket was expected")
            else:
                return root[0], pos
