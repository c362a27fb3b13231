"""Language identification with error-correcting output codes over character n-grams.

Every language has a codeword.  One logistic classifier per bit predicts it from hashed letter trigrams; a text gets the
language whose codeword loses least, with each bit weighted by how reliably it was learned.  A wrong bit or two therefore
does not change the answer, and near ties are flagged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, functions as F

from laptrace.llm.words import map_texts

SAMPLE_ROWS = 4000  # labelled rows that the classifiers are fitted on, shared evenly among the languages
FEATURES = 2048
STEPS = 80
AMBIGUOUS_MARGIN = 0.2  # least lead in probability of the best language over the second
UNKNOWN = "und"
# Every ASCII character that is no letter separates words.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def trigram_features(text: str) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams of the lower-cased letters."""
    data = np.frombuffer(b" ".join([b"", *text.lower().encode("utf-8", "surrogatepass").translate(LETTERS).split(), b""]), np.uint8)
    data = data.astype(np.uint32)
    code = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(21)
    counts = np.bincount(code, minlength=FEATURES).astype(np.float32)
    return np.sqrt(counts / max(1, len(code)))


def codewords(languages: int) -> np.ndarray:
    """Rows of +1 and -1: all different splits for up to five languages, else the best-separated of several random codes."""
    if languages <= 5:
        splits = [[1 if n == 0 or bits >> (n - 1) & 1 else -1 for n in range(languages)] for bits in range(2 ** (languages - 1) - 1)]
        return np.array(splits, float).reshape(-1, languages).T
    rng, width = np.random.default_rng(5), 10 * int(np.ceil(np.log2(languages)))
    codes = [rng.choice([-1.0, 1.0], (languages, width)) for _ in range(50)]
    return max(codes, key=lambda code: -np.max(code @ code.T - width * np.eye(languages)))


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray  # features x bits, with a last row for the bias
    reliability: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, its probability, and whether a second language is close."""
        known = np.array([any(map(str.isalpha, t)) for t in texts], bool) & bool(self.languages)
        names, score, ambiguous = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        at = np.flatnonzero(known)
        for start in range(0, len(at), 256):
            own = at[start:start + 256]
            margins = np.stack([trigram_features(texts[n]) for n in own]) @ self.weights[:-1] + self.weights[-1]
            loss = np.log1p(np.exp(-margins[:, None, :] * self.codes)) @ self.reliability
            chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
            chance /= chance.sum(axis=1, keepdims=True)
            best = chance.argmax(axis=1)
            score[own] = chance.max(axis=1)
            second = np.sort(chance, axis=1)[:, -2] if len(self.languages) > 1 else 0
            ambiguous[own] = score[own] - second < AMBIGUOUS_MARGIN
            for n, b in zip(own, best):
                names[n] = self.languages[b]
        return names, score, ambiguous


def fit_language_model(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on at most about ``sample_rows`` rows of ``doc_id``, ``text`` and ``lang``, chosen by a hash of the id.

    Rows without text or language are not learned from.  Without any labelled row the model answers ``und``.
    """
    labelled = docs.where("text is not null and lang is not null and doc_id is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # a row for each language
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((FEATURES + 1, 0)), np.zeros(0))
    each = max(1, sample_rows // len(languages))
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, each / counts[name]))])
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def work(slices: Iterator) -> Iterator[dict]:
        for ids, texts in slices:
            yield {"doc_id": ids, "features": [trigram_features(t).astype(np.float16).tobytes() for t in texts]}

    # The language travels in front of the text through the common text reader.
    number = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) - 1
    rows = map_texts(chosen.select(number.alias("doc_id"), "text"), work, "doc_id long, features binary").collect()
    codes = codewords(len(languages))
    if not codes.shape[1] or not rows:
        return LanguageModel(languages[:1], np.ones((1, 1)), np.zeros((FEATURES + 1, 1), np.float32), np.ones(1))
    inputs = np.stack([np.frombuffer(r["features"], np.float16) for r in rows]).astype(np.float32)
    inputs = np.hstack([inputs, np.ones((len(rows), 1), np.float32)])
    label = np.array([r["doc_id"] for r in rows])
    target = codes[label].astype(np.float32)
    importance = (1 / np.bincount(label, minlength=len(languages)).clip(1))[label][:, None].astype(np.float32)
    importance /= importance.sum()
    weights = ahead = np.zeros((FEATURES + 1, codes.shape[1]), np.float32)
    for step in range(STEPS):  # accelerated gradient steps on the logistic loss with a small penalty
        slope = inputs.T @ (-target * importance / (1 + np.exp(target * (inputs @ ahead)))) + 1e-5 * ahead
        moved = ahead - 4 * slope
        ahead, weights = moved + step / (step + 3) * (moved - weights), moved
    right = ((inputs @ weights * target > 0) * importance).sum(axis=0)
    return LanguageModel(languages, codes, weights, np.log((right + 0.01) / (1.01 - right)).clip(0.1))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for every row, from the whole text alone.

    Null texts and texts without a letter are ``und`` with score 0.  Repeated rows stay; other columns are ignored.
    """

    def work(slices: Iterator) -> Iterator[dict]:
        for ids, texts in slices:
            yield dict(zip(("doc_id", "lang_pred", "score", "ambiguous"), (ids, *model.predict(texts))))

    return map_texts(docs, work, "doc_id long, lang_pred string, score double, ambiguous boolean")
