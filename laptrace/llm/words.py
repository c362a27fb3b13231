"""Words of whole texts, with each distinct word of a task worked out only once.

Texts repeat their words.  The helpers here number the distinct words that a task meets, so that costly work (hashing,
encoding, scoring) is done per distinct word and then gathered for all words with NumPy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_CHARS = 1 << 21  # texts are worked on in slices of about this size, which bounds a task's memory
ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(),
               "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
TASK_WORDS = 400_000  # distinct words that a task remembers before it starts afresh


class WordNumbers(dict):
    """Numbers words in the order of their first use; ``fresh`` lists those not worked out yet."""

    def __init__(self) -> None:
        super().__init__()
        self.fresh: list = []

    def __missing__(self, word) -> int:
        number = self[word] = len(self)
        self.fresh.append(word)
        return number

    def of(self, words: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def plain_words(text: str | None) -> list[bytes]:
    """Runs of characters other than space and \\t\\n\\v\\f\\r, with A-Z in lower case; null text has none."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[int], list[str]]]:
    """Ids and texts of the batches, in pieces of about ``SLICE_CHARS`` characters; null texts become empty."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size > SLICE_CHARS:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts


def release_memory() -> None:
    """Give what Arrow has freed back to the machine; Python workers live on after a task and would keep it."""
    pa.default_memory_pool().release_unused()


def map_texts(docs: DataFrame, work: Callable[[Iterator], Iterator[dict]], schema: str) -> DataFrame:
    """Run ``work`` on the slices of each partition's ``doc_id`` and ``text``; it yields columns by name, as in ``schema``."""
    fields = [field.split(" ") for field in schema.split(", ")]
    arrow = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(text_slices(batches)):
            yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in arrow], schema=arrow)
        release_memory()

    return docs.select("doc_id", "text").mapInArrow(run, schema)


class WordTable:
    """Values of distinct words, computed in bulk by ``work(words) -> array`` and gathered for all words of texts."""

    def __init__(self, work: Callable[[list], np.ndarray], split: Callable[[str], list] = plain_words) -> None:
        self.work, self.split = work, split
        self.numbers, self.values = WordNumbers(), None

    def of(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The values of all words of the texts, end to end, and how many words each text has."""
        if len(self.numbers) > TASK_WORDS:
            self.numbers, self.values = WordNumbers(), None
        words, counts = [], []
        for text in texts:
            own = self.split(text)
            words += own
            counts.append(len(own))
        at = self.numbers.of(words)
        if self.numbers.fresh or self.values is None:
            found = self.work(self.numbers.fresh)
            self.values = found if self.values is None else np.concatenate([self.values, found])
            self.numbers.fresh = []
        return self.values[at], np.array(counts, np.int64)


def offsets(counts: np.ndarray) -> np.ndarray:
    """Start of each group, and the total at the end."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every group, end to end."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
