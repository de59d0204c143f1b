"""Setting values of a JSON text to null in place: every other character stays as it is."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from json.decoder import scanstring
from typing import Any

_DECODER = json.JSONDecoder(strict=False)
_SPACE = re.compile(r"[ \t\r\n]*")


def members(text: str, at: int = 0) -> Iterator[tuple[str, int, int, Any]]:
    """Key, start, end and value of each member of the object that starts at ``at``; raises ValueError where there is none."""
    skip = lambda i: _SPACE.match(text, i).end()
    at = skip(at)
    if text[at : at + 1] != "{":
        raise ValueError("not an object")
    at = skip(at + 1)
    while text[at : at + 1] == '"':
        key, at = scanstring(text, at + 1, False)
        at = skip(skip(at) + 1)
        value, end = _DECODER.raw_decode(text, at)
        yield key, at, end, value
        at = skip(end)
        at = skip(at + 1) if text[at : at + 1] == "," else at
    if text[at : at + 1] != "}":
        raise ValueError("an object isn't closed")


def set_null(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` with null in place of each span."""
    out, done = [], 0
    for start, end in sorted(spans):
        out += [text[done:start], "null"]
        done = end
    return "".join(out) + text[done:]
