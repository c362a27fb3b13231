"""Word shingles of whole texts as sets of 64-bit values."""

from __future__ import annotations

import numpy as np
import xxhash

from laptrace.llm.words import WordTable, offsets

SHINGLE_WORDS = 5
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def word_hashes() -> WordTable:
    """64-bit hashes of lower-cased words, each distinct word hashed once per task."""
    return WordTable(lambda words: np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))


def shingle_sets(table: WordTable, texts: list[str], width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's distinct shingles, sorted; a text with fewer words has its whole sequence as one, an empty text none."""
    words, counts = table.of(texts)
    starts, sets = offsets(counts), []
    rolled = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for n in range(width):
        rolled = rolled * STEP + words[n:n + len(rolled)]
    rolled = mix(rolled)
    for start, count in zip(starts[:-1], counts):
        if count >= width:
            own = np.sort(rolled[start:start + count - width + 1])
            sets.append(own[np.append(True, own[1:] != own[:-1])])
        else:
            whole = np.uint64(count)
            for word in words[start:start + count]:
                whole = np.uint64((int(whole) * int(STEP) + int(word)) & 0xFFFFFFFFFFFFFFFF)
            sets.append(mix(np.array([whole] if count else [], np.uint64)))
    return sets
