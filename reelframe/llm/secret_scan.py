"""Secrets in texts: fixed token formats, and literals assigned to names that call for a secret.

The second kind reads source and configuration syntax (``name = "literal"``, ``name: literal``, ``<name>literal</name>``,
``"name": "literal"``, ``export NAME=literal``, ``name: type = "literal"``, ``table["name"] = "literal"``)
as pairs of a name and a literal, also inside other values, follows constants (``a = "..."`` and then
``password = a``), and scores every literal by the most sensitive name that it reaches.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.llm.common import columns_of, packed, unpacked

#: Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "literal")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ASSIGN_CHARS = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

#: A type between a name and its literal: a word with parameters, or several such with bars between them.
TYPE = r"""&?(?:'\w+[ ])?[A-Za-z_][\w.]*+(?:\[[^\n=]{0,80}?\]|<[^\n=]{0,80}?>)*(?:[ ]?\|[ ]?[A-Za-z_][\w.]*+(?:\[[^\]\n=]{0,80}\])?)*"""
#: One assignment: a name (possibly quoted, with dots or dashes, or in a subscript), a type if there is one, then a
#: quoted literal or a word.  Only the name is consumed, so that pairs inside a value are found as well.
PAIR = re.compile(r"""(?<![\w.-])(["']?)(?P<name>[A-Za-z_][\w.-]*+)\1(?=(?:\[\w*\]|[ \t]*+\]|[?!])?+[ \t]*+"""
                  r"""(?::[ \t]*+(?P<type>""" + TYPE + r""")(?:[ \t]++=|=(?=[ \t]*+["']))(?![=>])|=>|:=|=(?![=>])|:(?![:=/]))[ \t]*+(?:\(\s*+(?=["']))?+"""
                  r"""(?:"(?P<double>[^"\n]+)"|'(?P<single>[^'\n]+)'|(?P<word>[^\s"',;(){}\[\]]+)))""", re.ASCII)
#: An element that holds nothing but a literal.
ELEMENT = re.compile(r"<(?P<name>[A-Za-z_][\w.-]*+)(?:\s[^<>]*+)?>\s*+(?P<word>[^<>\s]++)\s*+</(?P=name)>", re.ASCII)
#: A pass phrase: some words of four letters or more.  Messages have shorter words, capitals or other signs.
PHRASE = re.compile(r"[a-z]{4,}(?:[ -][a-z]{4,}){3,7}")
#: Parts of a name, and how strongly they call for a secret.
NAME_WEIGHTS = {
    "password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "secret": 3, "credential": 3, "credentials": 3,
    "apikey": 3, "token": 2, "auth": 2, "private": 1, "access": 1, "api": 1, "key": 1, "signing": 1,
    "encryption": 1,
}
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
#: A literal is a secret if the score of its name and its own look add up to this.
LEAST_SCORE = 5
#: Literals that as a whole stand for a value given elsewhere: references such as ${NAME}, $(command), {{name}},
#: <name>, %(name)s and %s, also several in a row, then $NAME or $object->name, %NAME%, and stock words.  A variable
#: in mixed case has no digits here, so that passwords which start with $ are not taken for one.
PLACEHOLDER = re.compile(r"""(?:[:/@._-]*(?:\$\{[^{}]*\}|\$\([^()]*\)|\{\{[^{}]*\}\}|<[^<>]*>|%(?:\(\w+\))?[sd]))+"""
                         r"""|\$(?:[A-Z_][A-Z0-9_]*|[A-Za-z_]+)(?:->\w+)*|%\w+%"""
                         r"""|(?i:none|null|true|false|changeme|example|x+|\*+|your.*)""", re.ASCII)


def name_score(name: str) -> int:
    """How strongly a name calls for a secret: the weights of its parts, in any case style."""
    return sum(NAME_WEIGHTS.get(part.lower(), 0) for part in set(NAME_PART.findall(name)))


def literal_score(literal: str) -> int:
    """How much a literal looks like a secret, 0 to 3: a single word of some length and variety, or a pass phrase."""
    if PHRASE.fullmatch(literal):
        return 2
    if len(literal) < 8 or PLACEHOLDER.fullmatch(literal) or re.search(r"\s", literal):
        return 0
    counts = Counter(literal)
    entropy = -sum(n / len(literal) * math.log2(n / len(literal)) for n in counts.values())
    mixed = any(c.isdigit() for c in literal) and any(c.isalpha() for c in literal)
    return (entropy >= 2.5) + (entropy >= 3.5) + mixed


def assigned_secrets(text: str) -> list[tuple[str, int, int]]:
    """Spans of the literals whose own name, or a name that takes their value, calls for a secret."""
    literals: dict[str, tuple[str, int, int]] = {}
    types: set[str] = set()
    found: dict[tuple[int, int], int] = {}

    def score(name: str, value: str, start: int, end: int) -> None:
        called, look = name_score(name), literal_score(value)
        if called and look:
            found[start, end] = max(found.get((start, end), 0), called + look)

    for m in PAIR.finditer(text):
        name, group = m["name"], m.lastgroup
        value = m[group]
        if m["type"]:
            types.update(re.findall(r"\w+", m["type"]))
        if group == "word" and value in literals:
            value, start, end = literals[value]
        else:
            start, end = m.span(group)
        # The name of a type is no constant, though it stands before a literal.
        if name not in types:
            literals[name] = value, start, end
        score(name, value, start, end)
    for m in ELEMENT.finditer(text) if "</" in text else ():
        score(m["name"], m["word"], *m.span("word"))
    return [("literal", *span) for span, most in found.items() if most >= LEAST_SCORE]


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """All spans of a whole text as (kind, start, end) in code points, by start and then kind."""
    text = text or ""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_CHARS]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    if ":" in text or "=" in text or "</" in text:
        spans += assigned_secrets(text)
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(text: Column) -> Column:
    """:func:`find_secrets` of a text column, as an array of structs."""
    @F.pandas_udf("array<struct<kind string, start int, end int>>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t)] for t in texts],
                         dtype="object")

    return of(text)


def scan_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans``, the secrets in each whole text: kind, start and end (exclusive) in code points.

    Kinds: ``assign`` (a telling word with a value of 12 or more characters), ``access`` (an access key
    id), ``hex`` (16 or more hex digits) and ``literal`` (a literal whose name calls for a secret).
    Spans may overlap.  Null and empty texts have none.
    """
    return unpacked(packed(df, spans=secret_spans(F.col(text))), spans="spans")


def redact_secrets(df: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mark``; overlapping spans by one.  Other texts stay."""
    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            parts, at = [], 0
            for _, start, end in find_secrets(t):
                if start >= at:
                    parts += [t[at:start], mark]
                at = max(at, end)
            out.append("".join([*parts, t[at:]]) if parts else t)
        return pd.Series(out, dtype="object")

    return unpacked(packed(df, clean=redacted(F.col(text))), **{text: "clean"}).select(columns_of(df))
