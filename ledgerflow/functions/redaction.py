"""Blanking the values of secret keys in JSON text, leaving every other character as it is."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SECRET_KEYS = ("pin", "cvc1", "cvc2")

_SPACE = r"[ \t\n\r]*"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_BARE = r'[^ \t\n\r,:"\[\]{}]+'


def _key_pattern(names) -> str:
    """Matches any of the names as a key with its colon; each letter may be written as a \\u escape.

    Inside JSON text a quote without a backslash before it opens or closes a string, and only a key has a colon
    after its closing quote, so the pattern never matches within a text value.
    """
    def letter(c: str) -> str:
        digits = "".join(f"[{d}{d.upper()}]" if d.isalpha() else d for d in f"{ord(c):04x}")
        return rf"(?:{re.escape(c)}|\\u{digits})"
    return rf'(?<!\\)"(?:{"|".join("".join(map(letter, name)) for name in names)})"{_SPACE}:{_SPACE}'


_TOKEN = re.compile(rf"{_STRING}|[\[\]{{}}]")


def _value_end(text: str, start: int) -> int:
    """Where the list or object that starts at ``start`` ends."""
    depth = 0
    for token in _TOKEN.finditer(text, start):
        if token[0] in "[{":
            depth += 1
        elif token[0] in "]}":
            depth -= 1
            if depth == 0:
                return token.end()
    return len(text)


def blank_nested(text: str, key: re.Pattern) -> str:
    """The text with null in place of every list or object that is a secret key's value."""
    kept, done = [], 0
    for match in key.finditer(text):
        if match.start() >= done and text.startswith(("[", "{"), match.end()):
            kept += text[done:match.end()], "null"
            done = _value_end(text, match.end())
    return "".join(kept) + text[done:]


def blank_secrets(raw: Column, names=SECRET_KEYS) -> Column:
    """JSON text with null as the value of every key in ``names``, at any depth.

    The text must be valid JSON. Key names are compared after unescaping. Patterns find where a text, number
    or literal ends; where lists and objects end takes counting, so only texts with such a value reach Python.
    """
    key = _key_pattern(names)
    compiled = re.compile(key)

    @F.pandas_udf("string")
    def without_nested(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: blank_nested(text, compiled), na_action="ignore")

    nested = without_nested(F.when(raw.rlike(key + r"[\[{]"), raw))
    return F.regexp_replace(F.coalesce(nested, raw), f"({key})(?:{_STRING}|{_BARE})", "$1null")
