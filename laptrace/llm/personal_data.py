"""Personal data in whole texts: fixed patterns, and a semi-Markov conditional random field for other spellings.

The field scores whole candidate spans (their shape, digits, separators and the words before them), not single tokens, and
a dynamic program over spans of bounded length picks boundaries and types together.  It finds what the patterns miss,
such as phone numbers without a country code, spelled-out mail addresses or IPv6 addresses.  Its weights are trained once
per process on practice lines made from a seeded generator, so results do not depend on the table.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame

from laptrace.llm.words import map_texts

Span = tuple[str, int, int]
KINDS = ("email", "ip", "card", "phone")

LOCAL = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A look-behind keeps long digit runs from being tried again at each digit; it never hides a match.
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")

SPAN_TOKENS = 39  # an IPv6 address: eight groups of up to four letters and digits in turn, and seven colons
TRIGGER = re.compile(r"[0-9@]|[\[(]at[\])]")
SPELLED_AT = re.compile(r"[\[(]at[\])]")
SPELLED_DOT = re.compile(r"\s*[\[(]dot[\])]\s*")
HOST_WORDS = re.compile(r"\s*\S++(?:\s+[\[(]dot[\])]\s+\S++)*")
SPACE = re.compile(r"\s")
TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|.", re.S)


def luhn(number: str) -> bool:
    total = sum(map(int, number[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in string.digits)


def pattern_spans(text: str) -> list[Span]:
    """Mail addresses, IPv4 addresses, card numbers and international phone numbers; leftmost, without overlap by kind."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:  # from each sign outwards, so that text without one costs nothing
        before, after = text[end:at], DOMAIN.match(text, at + 1)
        start = end + len(before.rstrip(LOCAL))
        end = at + 1
        if start < at and after:
            found.append(("email", start, end := after.end()))
        at = text.find("@", end)
    if DIGIT.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m.groups())]
        found += [("card", *m.span()) for m in CARD.finditer(text) if 12 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
        if "+" in text:
            found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def span_features(text: str, start: int, end: int) -> list[str]:
    """What a whole candidate span looks like, and what stands beside it."""
    span = text[start:end]
    digits = _digits(span)
    groups = re.findall("[0-9]+", span)
    shape = re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]+", lambda m: str(len(m[0])) if len(m[0]) < 6 else "6", span))
    shape = re.sub(r"a(?:[.-]a)+", "a.a", shape)
    words = re.findall(r"[^\W\d_]+", text[max(0, start - 24):start].lower())[-2:]
    found = ["all", "shape " + shape[:20], f"digits {min(len(digits), 20)}", f"groups {min(len(groups), 8)}",
             "signs " + "".join(sorted(set(c for c in span if not c.isalnum())))[:8],
             "before " + (text[start - 1:start] if not text[start - 1:start].isalnum() else "a"),
             "after " + (text[end:end + 1] if not text[end:end + 1].isalnum() else "a")]
    if len(digits) > 11:
        found.append(f"check digit {luhn(digits)}")
    if re.search(r"@|[\[(]at[\])]", span):
        found.append("at sign" + (" and domain" if re.search(r"(?:\.|[\[(]dot[\])])\s?[a-z]{2,}$", span) else ""))
    if span.count(":") > 1 and all(c in string.hexdigits + ":" for c in span):
        found.append(f"hex groups {min(span.count(':'), 8)}")
    return found + ["word " + w for w in words]


def candidates(text: str, start: int, end: int) -> tuple[list[int], list[tuple[int, int]]]:
    """Token edges of a stretch of text, and the token pairs between which a span may lie; none cuts a word or number."""
    edges = [m.start() for m in TOKEN.finditer(text, start, end)] + [end]
    inside = [0 < e < len(text) and text[e - 1].isalnum() and text[e].isalnum() for e in edges]
    opens = [n for n in range(len(edges) - 1) if not inside[n] and (text[edges[n]].isalnum() or text[edges[n]] in "+(")]
    closes = [n > 0 and not inside[n] and text[edges[n] - 1].isalnum() for n in range(len(edges))]
    signs = [bool(TRIGGER.match(text, edges[n], end)) for n in range(len(edges) - 1)]
    before = np.concatenate([[0], np.cumsum(signs)])
    return edges, [(a, b) for a in opens for b in range(a + 2, min(a + SPAN_TOKENS, len(edges) - 1) + 1)
                   if closes[b] and before[b] > before[a]]


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Words that hold a digit or an at sign, joined when they stand side by side."""
    start = end = -1
    hit = TRIGGER.search(text)
    while hit:
        left = max(text.rfind(" ", max(end, 0), hit.start()), text.rfind("\n", max(end, 0), hit.start()), end, -1) + 1
        space = SPACE.search(text, hit.end())
        right = space.start() if space else len(text)
        if end >= 0 and left > end + 1:
            yield start, end
            start = -1
        start, end = (left if start < 0 else start), right
        hit = TRIGGER.search(text, end)
    if end >= 0:
        yield start, end


def word_before(text: str, at: int) -> int:
    """Where the last word before a place starts."""
    while at and text[at - 1].isspace():
        at -= 1
    while at and not text[at - 1].isspace():
        at -= 1
    return at


def spelled_address(text: str, start: int, end: int) -> tuple[int, int]:
    """A stretch with a spelled-out at sign, with the whole words beside it that the address goes on in."""
    start = word_before(text, start)
    while SPELLED_DOT.fullmatch(text, dot := word_before(text, start), start):
        start = word_before(text, dot)
    after = HOST_WORDS.match(text, end)
    return start, after.end() if after else end


def practice_lines(count: int = 200, seed: int = 11) -> list[tuple[str, list[Span]]]:
    """Invented lines with and without personal data, and where it lies."""
    rng = random.Random(seed)

    def fill(form: str) -> str:
        """``#`` becomes a digit, ``?`` a letter, ``x`` a hexadecimal digit."""
        made = {"#": string.digits, "?": string.ascii_lowercase, "x": "0123456789abcdef"}
        return "".join(rng.choice(made[c]) if c in made else c for c in form)

    forms = {
        "phone": ["(###) ###-####", "###-###-####", "###.###.####", "+# (###) ###-####", "+## ### #######", "0## ### ####"],
        "email": ["????@????.com", "??.????@????.??.org", "???? [at] ?????.com", "????(at)????.net", "??## [at] ???? [dot] com"],
        "ip": ["###.##.#.###", "10.#.##.#", "xxxx:xxxx:xxxx:xxxx:xxxx:xxxx:xxxx:xxxx", "xxxx:xxx::xxxx:x"],
        "card": ["#### #### #### ####", "####-####-####-####", "####.####.####.####", "################"],
    }
    leads = {"phone": ["call", "phone", "tel", "mobile", ""], "email": ["mail", "write to", "contact", ""],
             "ip": ["from", "host", "address", ""], "card": ["card", "visa", "paid with", ""]}
    plain = ["version #.#", "in ####", "####-##-##", "at ##:##", "#.## USD", "order ########", "xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx",
             "page ## of ###", "##%", "? ## ? ###", "#,###,###", "####-####", "v#.#.#", "isbn ###-#-##-######-#", "item-####-###",
             "############", "### ### ###", "??? ## ???? ####"]
    lines = []
    for _ in range(count):
        text, spans = fill("???? ?? "), []
        for _ in range(rng.randint(1, 3)):
            if rng.random() < 0.5:
                text += fill(rng.choice(plain)) + rng.choice([" ", ", ", ". "])
                continue
            kind = rng.choice(KINDS)
            text += rng.choice(leads[kind]) + " "
            value = fill(rng.choice(forms[kind]))
            while kind == "card" and not luhn(_digits(value)):
                value = value[:-1] + fill("#")
            spans.append((kind, len(text), len(text) + len(value)))
            text += value + rng.choice([" ", ", ", ". ", " ???? "]).replace("?", "e")
        lines.append((text, spans))
    return lines


@lru_cache(maxsize=1)
def trained_weights(rounds: int = 50) -> dict[str, np.ndarray]:
    """Feature weights by kind: gradient ascent on the likelihood of the practice lines' segmentations."""
    found, truth, lines = [], [], []
    for text, spans in practice_lines():
        edges, pairs = candidates(text, 0, len(text))
        gold = {(a, b): KINDS.index(k) for k, a, b in spans}
        lines.append((len(found), len(edges), pairs))
        for a, b in pairs:
            found.append(span_features(text, edges[a], edges[b]))
            truth.append([gold.get((edges[a], edges[b])) == k for k in range(len(KINDS))])
    seen = Counter(f for own in found for f in own)
    names = {f: n for n, f in enumerate(f for f, times in seen.items() if times >= 5)}
    inputs, target = np.zeros((len(found), len(names)), np.float32), np.array(truth, np.float32)
    for n, own in enumerate(found):
        inputs[n, [names[f] for f in own if f in names]] = 1
    weights, past = np.zeros((len(names), len(KINDS)), np.float32), np.full((len(names), len(KINDS)), 1e-3, np.float32)
    for _ in range(rounds):
        scores = inputs @ weights
        total = np.logaddexp.reduce(scores, axis=1).tolist()
        chance = np.zeros(len(found), np.float32)
        for first, size, pairs in lines:
            # Sums over all segmentations before and after each token edge; a token outside of any span scores 0.
            ahead, behind = [0.0] + [-np.inf] * (size - 1), [-np.inf] * (size - 1) + [0.0]
            by_end: list[list[int]] = [[] for _ in range(size)]
            by_start: list[list[int]] = [[] for _ in range(size)]
            for n, (a, b) in enumerate(pairs):
                by_end[b].append(n)
                by_start[a].append(n)
            for t in range(1, size):
                ahead[t] = _log_sum([ahead[t - 1]] + [ahead[pairs[n][0]] + total[first + n] for n in by_end[t]])
            for t in range(size - 2, -1, -1):
                behind[t] = _log_sum([behind[t + 1]] + [behind[pairs[n][1]] + total[first + n] for n in by_start[t]])
            for n, (a, b) in enumerate(pairs):
                chance[first + n] = np.exp(min(0.0, ahead[a] + total[first + n] + behind[b] - ahead[-1]))
        expected = chance[:, None] * np.exp(scores - np.array(total, np.float32)[:, None])
        slope = inputs.T @ (target - expected) - 0.05 * weights
        past += slope ** 2
        weights += 0.5 * slope / np.sqrt(past)
    return {name: weights[n] for name, n in names.items()}


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + float(np.log(sum(np.exp(v - top) for v in values))) if len(values) > 1 else top


def field_spans(text: str, weights: dict[str, np.ndarray]) -> list[Span]:
    """The best segmentation of every stretch into spans of personal data and other tokens."""
    found = []
    for start, end in stretches(text):
        if SPELLED_AT.search(text, start, end):
            start, end = spelled_address(text, start, end)
        edges, pairs = candidates(text, start, end)
        best, back = [0.0] * len(edges), [None] * len(edges)
        by_end: dict[int, list[int]] = {}
        for a, b in pairs:
            by_end.setdefault(b, []).append(a)
        for t in range(1, len(edges)):
            best[t] = best[t - 1]
            for a in by_end.get(t, ()):
                score = sum(weights[f] for f in span_features(text, edges[a], edges[t]) if f in weights)
                kind = int(np.argmax(score))
                if best[a] + score[kind] > best[t]:
                    best[t], back[t] = best[a] + float(score[kind]), (a, KINDS[kind])
        t = len(edges) - 1
        while t > 0:
            if back[t]:
                found.append((back[t][1], edges[back[t][0]], edges[t]))
                t = back[t][0]
            else:
                t -= 1
    return found


def join_spans(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, by start and then kind, joined by commas."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2])))


def find_personal_data(text: str, weights: dict[str, np.ndarray]) -> tuple[list[Span], list[Span]]:
    """Pattern spans, and spans of the field that touch none of them; in code points."""
    base = sorted(pattern_spans(text), key=lambda s: s[1])
    # Of the pattern spans that start before a span's end, only the one that reaches furthest can touch it.
    starts, reach = [b[1] for b in base], [0, *accumulate((b[2] for b in base), max)]
    return base, [s for s in field_spans(text, weights) if reach[bisect_left(starts, s[2])] <= s[1]]


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every whole text: ``doc_id``, a count of pattern spans by kind, ``base`` and ``spans``.

    ``base`` joins the pattern spans, ``spans`` those and the field's.  Null and empty texts have none.  Repeated rows stay,
    each with its own result; other columns are ignored.
    """
    weights = trained_weights()

    def work(slices: Iterator) -> Iterator[dict]:
        for ids, texts in slices:
            found = [find_personal_data(t, weights) for t in texts]
            yield {"doc_id": ids, "base": [join_spans(b) for b, _ in found], "spans": [join_spans(b + m) for b, m in found],
                   **{f"n_{k}": [sum(s[0] == k for s in b) for b, _ in found] for k in KINDS}}

    return map_texts(docs, work, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base string, spans string")
