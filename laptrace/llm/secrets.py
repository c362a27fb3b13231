"""Secrets in source and configuration text: fixed patterns, and literals assigned to sensitive names.

The second part reads a text as a list of assignments, whatever the language: ``name = "value"``, ``name: value``,
``"name" => 'value'`` and their kin.  Names that stand for literals are remembered, so a secret is found where it is
written even if it reaches the sensitive name through other constants or is put together from parts.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from laptrace.llm.words import map_texts, release_memory

Span = tuple[str, int, int]

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
KEYWORD = re.compile("passw|secret|token|api_?key", re.I | re.A)
ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("[0-9a-f]{24,}")

TOKEN = re.compile(r"""
    (?P<text>"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+')
  | (?P<sign>=>|:=|==|!=|<=|>=|[=:])
  | (?P<name>[A-Za-z_$][A-Za-z0-9_$]*+(?:[.-][A-Za-z0-9_$]++)*+)
  | (?P<plus>\+)
  | (?P<end>[\n;,{}()\[\]])
  | (?P<bare>[^\s"'=:+;,{}()\[\]]++)
""", re.X | re.A)
NAME_PART = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

# How strongly a part of a name says that its value is secret.  "key" alone says little; with one of the others it does.
SENSITIVE_PARTS = {
    "password": 3, "passwd": 3, "passphrase": 3, "passcode": 3, "pwd": 3, "secret": 3, "credential": 3, "credentials": 3,
    "token": 3, "apikey": 3, "bearer": 2, "auth": 1, "access": 1, "private": 1, "api": 1, "signing": 1, "encryption": 1,
    "client": 0.5, "key": 2, "salt": 2, "pass": 2, "pin": 2,
}
# Parts that turn a name into one about a secret: where it lies, how long it is, what it is called.
HARMLESS_PARTS = {"name", "file", "path", "url", "uri", "length", "len", "size", "count", "type", "field", "id", "label", "ttl", "expiry"}
PLACEHOLDER = re.compile(r"[$<{%].*[>}%]|\$\w+|(.)\1+|(?:your|my|example|sample|dummy|test|change|todo|none|null|true|false|undefined).*", re.I | re.S)
LEAST_SCORE = 4.0


def pattern_spans(text: str) -> list[Span]:
    """Assignments to common secret words, access key ids and long hexadecimal runs, leftmost and without overlap by kind."""
    found = []
    if KEYWORD.search(text):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def name_score(name: str) -> float:
    parts = [p.lower() for p in NAME_PART.findall(name)]
    return 0 if not parts or parts[-1] in HARMLESS_PARTS else sum(SENSITIVE_PARTS.get(p, 0) for p in parts)


def literal_score(value: str) -> float:
    """Higher for long values of mixed characters; negative for placeholders, prose and very short values."""
    if len(value) < 6 or PLACEHOLDER.fullmatch(value) or value.count(" ") > 2:
        return -9
    kinds = sum(any(map(test, value)) for test in (str.islower, str.isupper, str.isdigit)) + (not value.isalnum())
    return min(len(set(value)), 16) / 8 + kinds / 2


def distinct_parts(value: list) -> list[tuple[int, int]]:
    """The literals that a value reaches, each once; a value lists literals and the values of other constants."""
    found, seen, waiting = {}, set(), [value]
    while waiting:
        item = waiting.pop()
        if isinstance(item, tuple):
            found[item] = None
        elif id(item) not in seen:
            seen.add(id(item))
            waiting += reversed(item)
    return list(found)


def literal_spans(text: str) -> list[Span]:
    """Literals whose own score and that of a name they reach add up to ``LEAST_SCORE``."""
    if "=" not in text and ":" not in text:
        return []
    constants: dict[str, list] = {}
    found: set[tuple[int, int]] = set()
    target, parts, last, joined = None, [], None, False
    run = (-1, -1)  # the unquoted value being read

    def settle() -> None:
        if target and parts:
            constants[target] = parts
            score = name_score(target)
            if score >= 2:
                reached = distinct_parts(parts)
                if score + literal_score("".join(text[a:b] for a, b in reached)) >= LEAST_SCORE:
                    found.update(reached)

    for m in TOKEN.finditer(text):
        kind, (start, end) = m.lastgroup, m.span()
        if kind == "sign" and m[0] in ("=", ":", ":=", "=>"):
            if last:
                settle()
                target, parts, joined, last = last, [], True, None
        elif kind == "end" or kind == "sign":
            settle()
            target, parts, last, joined = None, [], None, False
        elif kind == "plus":
            joined = True
        else:
            last = m[0].strip("\"'")
            if target and kind != "text" and start == run[1] and not m[0].startswith("->"):  # punctuation within a value
                run = (run[0], end)
                if any(map(str.isdigit, text[run[0]:end])):
                    parts = [p for p in parts if p[0] != run[0]] + [run]
                continue
            if target and parts and not joined:  # the value ended before this word
                settle()
                target, parts = None, []
            if target and joined:
                run = (start, end) if kind != "text" and last not in constants else (-1, -1)
                if kind == "text":
                    parts = parts + [(start + 1, end - 1)]
                elif kind == "name" and last in constants:
                    parts = parts + [constants[last]]
                elif kind == "bare" or not parts and any(map(str.isdigit, last)):
                    parts = parts + [(start, end)]
                joined = False
    settle()
    return [("literal", *span) for span in found]


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Pattern spans, and literal spans that reach beyond them; both in code points, in order."""
    base = sorted(pattern_spans(text), key=lambda s: (s[1], KINDS.index(s[0])))
    # Of the pattern spans that start no later than a literal, only the one that reaches furthest can hold it.
    starts, reach = [b[1] for b in base], [0, *accumulate((b[2] for b in base), max)]
    return base, [s for s in literal_spans(text) if reach[bisect_right(starts, s[1])] < s[2]]


KINDS = ("assign", "access", "hex", "literal")


def join_spans(spans: list[Span], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` of each span, by start and then kind, joined by commas."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2])))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every whole text: ``doc_id``, a count for each pattern kind and for literals, ``base`` and ``spans``.

    Spans are joined ``kind:start:end`` texts; ``base`` has the pattern spans alone.  Null and empty texts have none.
    Repeated rows stay, each with its own result; other columns are ignored.
    """

    def work(slices: Iterator) -> Iterator[dict]:
        for ids, texts in slices:
            found = [find_secrets(t) for t in texts]
            yield {"doc_id": ids, "base": [join_spans(b, KINDS) for b, _ in found],
                   "spans": [join_spans(b + m, KINDS) for b, m in found],
                   **{f"n_{k}": [sum(s[0] == k for s in b + m) for b, m in found] for k in KINDS}}

    return map_texts(docs, work, "doc_id long, n_assign long, n_access long, n_hex long, n_literal long, base string, spans string")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The same rows with every secret in ``text`` replaced by a mark of its kind; ``n_chars`` follows where it exists."""

    def redact(text: str) -> str:
        out, end = [], 0
        for kind, a, b in sorted([s for found in find_secrets(text) for s in found], key=lambda s: (s[1], -s[2])):
            if b > end:
                out += [text[end:max(a, end)], f"[{kind}]"] if a >= end else []
                end = b
        return "".join(out) + text[end:]

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        release_memory()
        return pa.array((None if t is None else redact(t) for t in (text.as_py() for text in texts)), pa.string())

    docs = docs.withColumn("text", redacted("text"))
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs
