"""Byte-pair encoding of whole texts with a word-level vocabulary file, equal to the ``tokenizers`` library.

A text is split at white space, which no token crosses, so each distinct word is encoded once per task:

* **Frequent words** come from a lexicon: a minimal acyclic automaton with shared prefixes and suffixes, whose arcs carry
  counts that add up to the word's number and so to its ids.  It is compiled once from word counts over all documents,
  shipped to the executors as a file and memory-mapped there, so the Python workers of a machine share its pages.
* **All other words** are merged exactly, many at a time: every round applies each word's best-ranked pair.

Results do not depend on which words the lexicon holds.
"""

from __future__ import annotations

import atexit
import json
import os
import re
import shutil
import tempfile
import unicodedata
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, functions as F

from laptrace.llm.tables import largest, written
from laptrace.llm.words import TASK_WORDS, WordNumbers, map_texts, offsets, ragged

LEXICON_WORDS = 65_536
NONE = np.iinfo(np.int64).max
# Separators that Python treats as white space and the vocabulary's pattern does not.
CONTROL_SPACES = ("\x1c", "\x1d", "\x1e", "\x1f")
PIECES = regex.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    other = [b for b in range(256) if b not in plain]
    letters = {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(other)}
    return [letters[b] for b in range(256)]


def split_words(text: str) -> list[str]:
    """White-space-separated words, by the vocabulary's notion of white space."""
    if any(c in text for c in CONTROL_SPACES):
        return regex.split(r"[ \t\n\r]+", text.strip(" \t\n\r")) if text.strip(" \t\n\r") else []
    return text.split()


class WordTokenizer:
    """Exact ids of words under a BPE vocabulary with a word-end mark."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        ids = vocab | self.special
        self.tokens = np.full(max(ids.values()) + 1, "", object)
        for token, number in ids.items():
            self.tokens[number] = token
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.final = np.array([vocab[c + end] for c in letters], np.int64)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.rank_of = np.argsort(keys)
        self.keys = keys[self.rank_of]

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and the number of ids of each word."""
        if any("<|" in w and self.at_special.search(w) for w in words):
            return self._encode_with_special(words)
        # Line feeds keep the words apart; they neither compose nor change case.
        text = unicodedata.normalize("NFC", "\n".join(words)).replace("Σ", "σ").lower()
        pieces = PIECES.findall(text)
        ends = np.fromiter(map("\n".__eq__, pieces), bool, len(pieces))
        word = np.cumsum(ends)[~ends]
        if not len(word):
            return np.zeros(0, np.int64), np.zeros(len(words), np.int64)
        data = np.frombuffer("\n".join([p for p in pieces if p != "\n"]).encode("utf-8", "surrogatepass"), np.uint8)
        gaps = data == 10
        last = np.append(gaps[1:], True)
        owner = np.cumsum(gaps)[~gaps]
        symbols = np.where(last, self.final[data], self.inner[data])[~gaps]
        symbols, owner = self._merge(symbols, owner)
        return symbols, np.bincount(word[owner], minlength=len(words))

    def _encode_with_special(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Marks such as an end-of-text token are ids of their own wherever they stand in a word."""
        parts = [[p for p in self.at_special.split(w) if p] for w in words]
        plain = list(dict.fromkeys(p for own in parts for p in own if p not in self.special))
        ids, sizes = self.encode(plain)
        starts = offsets(sizes)
        known = {p: ids[starts[n]:starts[n + 1]] for n, p in enumerate(plain)}
        known |= {p: np.array([number], np.int64) for p, number in self.special.items()}
        found = [known[p] for own in parts for p in own]
        return (np.concatenate(found) if found else np.zeros(0, np.int64),
                np.array([sum(len(known[p]) for p in own) for own in parts], np.int64))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank_of[at], NONE)

    def _merge(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges in rank order within each piece (``owner``), all pieces side by side."""
        rank = np.full(len(symbols), NONE)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inside] = self._ranks(symbols[inside], symbols[inside + 1])
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(owner))))
            over = best == NONE
            if over.any():
                done.append((symbols[over], owner[over]))
                symbols, owner, rank, best = (x[~over] for x in (symbols, owner, rank, best))
                if not len(symbols):
                    break
            hit = rank == best
            if (hit[1:] & hit[:-1]).any():  # a run of one symbol: pairs are taken from its left end
                at = np.arange(len(hit))
                first = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), at, 0))
                hit &= (at - first) % 2 == 0
            at = np.flatnonzero(hit)
            symbols[at] = self.merged[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            at = np.concatenate([at, at[at > 0] - 1])
            rank[at] = NONE
            at = at[at < len(symbols) - 1]
            at = at[owner[at] == owner[at + 1]]
            rank[at] = self._ranks(symbols[at], symbols[at + 1])
        symbols, owner = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        return symbols[order], owner[order]


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


class Lexicon:
    """A minimal acyclic automaton from words to their ids, as flat arrays in one memory-mapped file.

    ``arcs`` holds the sorted keys ``state << 8 | byte``; ``targets`` the state reached; ``skips`` how many words sort
    before those that take the arc.  The skips on a word's path add up to its number, which selects its ids.
    """

    FIELDS = ("arcs", "targets", "skips", "final", "starts", "ids")

    def __init__(self, path: str) -> None:
        data = np.memmap(path, np.int64, "r")
        ends = np.cumsum(data[:len(self.FIELDS)]) + len(self.FIELDS)
        for name, end, size in zip(self.FIELDS, ends, data[:len(self.FIELDS)]):
            setattr(self, name, data[end - size:end])

    @staticmethod
    def write(path: str, words: list[str], tokenizer: WordTokenizer) -> None:
        """Compile the words; states with equal continuations are shared as soon as no later word can reach them."""
        words = sorted(set(words), key=lambda w: w.encode())
        ids, sizes = tokenizer.encode(words)
        known: dict[tuple, int] = {}
        states: list[tuple] = []  # (is final, ((byte, target), ...)), children before parents

        def share(node: list) -> int:
            key = (node[0], tuple(node[1]))
            if key not in known:
                known[key] = len(states)
                states.append(key)
            return known[key]

        path_nodes, last = [[False, []]], b""
        for word in (w.encode() for w in words):
            common = len(os.path.commonprefix([word, last]))
            while len(path_nodes) > common + 1:
                node = path_nodes.pop()
                path_nodes[-1][1].append((last[len(path_nodes) - 1], share(node)))
            path_nodes += [[False, []] for _ in word[common:]]
            path_nodes[-1][0], last = True, word
        while len(path_nodes) > 1:
            node = path_nodes.pop()
            path_nodes[-1][1].append((last[len(path_nodes) - 1], share(node)))
        share(path_nodes[0])  # the root is the last state
        below, rows = [], []
        for number, (final, arcs) in enumerate(states):
            passed = int(final)
            for byte, target in arcs:
                rows.append((number << 8 | byte, target, passed))
                passed += below[target]
            below.append(passed)
        table = np.array(sorted(rows), np.int64).reshape(-1, 3)
        fields = (*table.T, [final for final, _ in states], offsets(sizes), ids)
        with open(path, "wb") as file:
            np.array([len(x) for x in fields], np.int64).tofile(file)
            for values in fields:
                np.ascontiguousarray(values, np.int64).tofile(file)

    def find(self, words: list[str]) -> np.ndarray:
        """Each word's number, or -1: all words walk the automaton side by side, one byte a step."""
        coded = [w.encode("utf-8", "surrogatepass") for w in words]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        data, starts = np.frombuffer(b"".join(coded), np.uint8).astype(np.int64), offsets(sizes)[:-1]
        number = np.full(len(words), -1)
        if not len(self.arcs):
            return number
        state, passed = np.full(len(words), len(self.final) - 1), np.zeros(len(words), np.int64)
        alive, step = np.flatnonzero(sizes > 0), 0
        while len(alive):
            key = state[alive] << 8 | data[starts[alive] + step]
            at = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
            there = self.arcs[at] == key
            alive, at, step = alive[there], at[there], step + 1
            state[alive] = self.targets[at]
            passed[alive] += self.skips[at]
            ended = sizes[alive] == step
            whole = alive[ended]
            whole = whole[self.final[state[whole]] == 1]
            number[whole] = passed[whole]
            alive = alive[~ended]
        return number


class TextEncoder:
    """Ids of whole texts; remembers the words of the task, up to a bound."""

    def __init__(self, tokenizer: WordTokenizer, lexicon: Lexicon | None = None) -> None:
        self.tokenizer, self.lexicon = tokenizer, lexicon
        self._forget()

    def _forget(self) -> None:
        self.numbers = WordNumbers()
        self.starts, self.sizes, self.ids = (np.zeros(0, np.int64) for _ in range(3))

    def _learn(self, words: list[str]) -> None:
        number = self.lexicon.find(words) if self.lexicon else np.full(len(words), -1)
        ids, sizes = self.tokenizer.encode([w for w, n in zip(words, number) if n < 0])
        all_sizes, starts = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        all_sizes[number < 0], starts[number < 0] = sizes, offsets(sizes)[:-1]
        if self.lexicon:
            known = number[number >= 0]
            own = self.lexicon.starts[known + 1] - self.lexicon.starts[known]
            all_sizes[number >= 0], starts[number >= 0] = own, len(ids) + offsets(own)[:-1]
            ids = np.concatenate([ids, self.lexicon.ids[ragged(self.lexicon.starts[known], own)]])
        self.starts = np.concatenate([self.starts, starts + len(self.ids)])
        self.sizes = np.concatenate([self.sizes, all_sizes])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """All ids end to end, the number of ids of each text, and the word numbers of each text."""
        if len(self.numbers) > TASK_WORDS:
            self._forget()
        words = [split_words(t) for t in texts]
        counts = offsets(np.array([len(w) for w in words], np.int64))
        at = self.numbers.of([w for own in words for w in own])
        if self.numbers.fresh:
            self._learn(self.numbers.fresh)
            self.numbers.fresh = []
        sizes = self.sizes[at]
        total = offsets(sizes)[counts]
        return (self.ids[ragged(self.starts[at], sizes)].astype("<u4"), np.diff(total),
                [at[a:b] for a, b in zip(counts[:-1], counts[1:])])

    def decoded(self) -> np.ndarray:
        """The decoded form of each known word: its tokens with spaces between."""
        tokens, ends = self.tokenizer.tokens[self.ids].tolist(), self.starts + self.sizes
        return np.array([" ".join(tokens[a:b]) for a, b in zip(self.starts.tolist(), ends.tolist())] + [""], object)[:-1]


def count_words(docs: DataFrame) -> DataFrame:
    """How often each white-space-separated word occurs in all texts: ``word``, ``n``.  Counted per task before the shuffle."""

    def count(slices: Iterator) -> Iterator[dict]:
        counts: Counter = Counter()
        for _, texts in slices:
            for text in texts:
                counts.update(split_words(text))
            if len(counts) > TASK_WORDS:
                yield {"word": list(counts), "n": list(counts.values())}
                counts = Counter()
        yield {"word": list(counts), "n": list(counts.values())}

    return map_texts(docs, count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_lexicon(spark: SparkSession, docs: DataFrame, tokenizer_file: str, words: int = LEXICON_WORDS) -> str:
    """Compile the most frequent words of all documents and ship the file; returns its name on the executors."""
    counts = written(spark, count_words(docs), "word-counts")
    rows = largest(counts, F.col("n"), words).collect()  # at most ``words`` rows
    folder = tempfile.mkdtemp(prefix="lexicon-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)  # executors fetch it as long as the session runs
    path = os.path.join(os.path.realpath(folder), f"lexicon-{uuid.uuid4().hex}.bin")
    Lexicon.write(path, [r["word"] for r in rows], load_tokenizer(tokenizer_file))
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_texts(docs: DataFrame, tokenizer_file: str, lexicon: str | None = None) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id``, ``n_tokens``, ``ids`` (binary, each id
    as four little-endian bytes) and ``decoded``.  Null and empty texts have no ids and decode to an empty text; repeated
    rows stay, each with its own result; an empty table gives an empty result.
    """

    def work(slices: Iterator) -> Iterator[dict]:
        encoder = TextEncoder(load_tokenizer(tokenizer_file), Lexicon(SparkFiles.get(lexicon)) if lexicon else None)
        forms = np.zeros(0, object)
        for docs, texts in slices:
            ids, sizes, words = encoder.encode(texts)
            if len(forms) != len(encoder.sizes):
                forms = encoder.decoded()
            data, ends = ids.tobytes(), 4 * offsets(sizes)
            blank = bool((encoder.sizes == 0).any())
            yield {
                "doc_id": docs, "n_tokens": sizes, "ids": [data[a:b] for a, b in zip(ends[:-1], ends[1:])],
                "decoded": [" ".join(forms[w[encoder.sizes[w] > 0] if blank else w]) for w in words],
            }

    return map_texts(docs, work, "doc_id long, n_tokens long, ids binary, decoded string")
