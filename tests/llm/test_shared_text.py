"""Repeated lines, diverging sources and shared beginnings of conversations against plain versions of the same rules."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from laptrace.llm.conversation_trie import conversation_trie, ordered_turns
from laptrace.llm.repeated_lines import drop_repeated_lines
from laptrace.llm.source_divergence import source_divergence
from laptrace.llm.tables import only_listed, without_listed

LINES = ["All rights reserved.", "  ALL rights reserved.\t", "all rights reservéd.", "ALL RIGHTS RESERVÉD.", "short", "", "\r", "exactly 10", "exactly 9",
         "İstanbul is a city", "ten spaces          ", "x" * 30_000]


def plain_lines(rows, documents, shortest):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    holders = defaultdict(set)
    split = [(doc, [(line, line.strip(" \t\n\v\f\r").translate(lower)) for line in (text or "").split("\n")]) for doc, text, _ in rows]
    for doc, lines in split:
        for _, key in lines:
            if len(key) >= shortest and doc is not None:
                holders[key].add(doc)
    found = []
    for doc, lines in split:
        kept = [line for line, key in lines if doc is None or len(holders[key]) < documents or doc == min(holders[key])]
        found.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return found


@pytest.mark.parametrize("documents", [2, 4])
def test_repeated_lines(spark, documents):
    rng = random.Random(3)
    rows = [(n, "\n".join(rng.choice(LINES) if rng.random() < 0.5 else f"line {rng.random()}" for _ in range(rng.randrange(12))), "k") for n in range(60)]
    rows += [(60, None, "k"), (61, "", None), (7, rows[7][1], "k"), (8, "All rights reserved.\nmore", "k"), (None, "All rights reserved.", "k"),
             (62, "\n".join(f"row {n}, all rights reserved." for n in range(20_000)), "k"), (63, "row 5, all rights reserved.\n", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(5)
    found = [tuple(row) for row in drop_repeated_lines(spark, docs, documents).select("doc_id", "text", "n_lines", "n_dropped").collect()]
    assert sorted(found, key=repr) == sorted(plain_lines(rows, documents, 10), key=repr)
    assert drop_repeated_lines(spark, docs.limit(0)).count() == 0


def plain_divergence(rows, documents, top):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    holders, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        terms = [t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        holders[lang].update(set(terms))
        counts[lang, source].update(terms)
        counts[lang,].update(terms)
    found = []
    for lang, sources in groups.items():
        kept = [t for t, n in holders[lang].items() if n >= documents]

        def shares(group):
            total = sum(counts[group][t] for t in kept)
            return {t: 1 + 1_000_000_000 * (counts[group][t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = shares((lang,))
        own = {source: shares((lang, source)) for source in sources}
        for source in sources:
            pairs = [(sum(abs(own[source][t] - own[other][t]) for t in kept), other) for other in sources if other != source]
            terms = [(own[source][t] - whole[t], t) for t in kept if counts[lang, source][t] and own[source][t] > whole[t]]
            for part, values, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                values.sort(key=lambda v: (-v[0], v[1].encode()))
                found += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(values[:most], 1)]
    return found


def test_source_divergence(spark, monkeypatch):
    monkeypatch.setattr("laptrace.llm.source_divergence.BLOCK_CELLS", 40)
    rng = random.Random(4)
    words = ["the", "The", "élan", "ÉLAN", "don't", "a1b", "x_y", "ström", "日本", "of", "and", "end.", "[tag]", "u v"] + [f"w{chr(97 + n)}" for n in range(26)]
    rows = [(" ".join(rng.choices(words, range(1, len(words) + 1), k=rng.randrange(40))), rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "c", None, "é"]))
            for _ in range(300)]
    rows += [(None, "en", "empty"), ("", "xx", "only"), ("12 34", "yy", "one"), ("rare", "yy", "two"), ("the " * 50_000, "en", "a"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*row, "k") for row in rows], "text string, lang string, source string, term string").repartition(4)
    found = [tuple(row) for row in source_divergence(spark, docs, documents=6, top=9).collect()]
    assert sorted(found) == sorted(plain_divergence(rows, 6, 9))
    assert source_divergence(spark, docs.limit(0)).count() == 0


def plain_trie(conversations):
    """Every beginning with its figures, from the whole turns of each conversation."""
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
    return [(own[0], len(node), members[node[:-1]][0] if node else None, len(own), children[node], leaves[node], saved[node],
             hashlib.sha256(",".join(str(c) for c in own if len(conversations[c]) == len(node)).encode()).hexdigest()) for node, own in members.items()]


def made_up_chats(seed):
    """Made-up turns: conversations that copy others, part from them at any turn, stop early or say nothing."""
    rng = random.Random(seed)
    chats = {}
    for conv in rng.sample(range(20_000), 150):
        turns = list(rng.choice(list(chats.values()))) if chats and rng.random() < 0.8 else []
        turns = turns[:rng.randrange(len(turns) + 1)] if rng.random() < 0.6 else turns
        chats[conv] = turns + [(rng.choice(["user", "", "bot"]), rng.choice(["", "hi there", " a\x1fb c  d\n", "ok"])) for _ in range(rng.choice([0, 0, 1, 2, 9]))]
    return chats


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_conversation_trie(spark, seed):
    chats = made_up_chats(seed)
    rows = [(conv, turn or None, role or None, text or None, "k") for conv, turns in chats.items() for turn, (role, text) in enumerate(turns)]
    turns = ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string").repartition(3))
    silent = spark.createDataFrame([(conv, []) for conv, turns in chats.items() if not turns], turns.schema)
    found = [tuple(row) for row in conversation_trie(spark, turns.union(silent)).collect()]
    assert sorted(found, key=repr) == sorted(plain_trie(chats), key=repr)


def test_small_conversation_tables(spark):
    turns = ordered_turns(spark.createDataFrame([(5, 1, "user", "one"), (None, 1, "user", "two")], "conv_id long, turn long, role string, text string"))
    assert sorted(row[:7] for row in conversation_trie(spark, turns).collect()) == [(5, 0, None, 1, 1, 1, 0), (5, 1, 5, 1, 0, 1, 0)]
    assert conversation_trie(spark, turns.limit(0)).count() == 0


def test_lists_split_a_table(spark):
    docs = spark.range(-50, 5000).selectExpr("nullif(id, 7) as doc_id", "'t' as _bits").repartition(4)
    ids = spark.createDataFrame([(-3,), (0,), (4999,), (10**12,), (64,), (64,)], "doc_id long")
    assert sorted(r[0] for r in only_listed(docs, ids).collect()) == [-3, 0, 64, 4999]
    rest = [r[0] for r in without_listed(docs, ids).collect()]
    assert len(rest) == 5046 and not {-3, 0, 64, 4999} & set(rest) and None in rest
    assert only_listed(docs, ids.limit(0)).count() == 0 and without_listed(docs, ids.limit(0)).count() == 5050
