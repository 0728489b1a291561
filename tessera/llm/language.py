"""Language identification with Bloom filters that hold one bit per language.

For every language the most frequent n-grams of a bounded sample go into a
filter. All filters share their hash positions, and position i of the table
holds a mask with bit l set if the filter of language l has bit i set. So one
lookup, the AND of a few masks, returns all languages that contain an n-gram.
Counting the bits per language over a text, and taking out the hits that the
fill of each filter explains, gives each language's share of known n-grams.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.buffers import map_texts, text_bytes

WIDTH = 5
SLOT_BITS = 18
WORDLIKE = re.compile(r"[^\W\d_]")  # letters, and signs such as fractions
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
#: Bytes that keep their value; all others read as a space.
KEPT = np.array([b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint64)


def ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every run of five bytes of the lower-cased texts as a number, and the text each run begins in."""
    data, offsets = text_bytes(pc.utf8_lower(column.cast(pa.large_string())))
    if len(data) < WIDTH:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    kept = KEPT[data]
    n = len(kept) - WIDTH + 1
    grams = np.zeros(n, np.uint64)
    for i in range(WIDTH):
        grams = (grams << np.uint64(8)) | kept[i:i + n]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = text[:n] == text[WIDTH - 1:]
    return grams[inside], text[:n][inside]


def positions(grams: np.ndarray) -> list[np.ndarray]:
    return [(grams * np.uint64(m)) >> np.uint64(64 - SLOT_BITS) for m in MULTIPLIERS]


@dataclass(frozen=True)
class LanguageModel:
    """``masks[w]`` has the bits of languages 64 w to 64 w + 63 at every filter position."""

    languages: list[str]
    masks: np.ndarray
    false_rate: np.ndarray

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of every text and the margin by which it leads, 0 to 1."""
        grams, text = ngrams(column)
        n = len(column)
        slots = positions(grams)
        total = np.maximum(np.bincount(text, minlength=n), 1)
        shares = np.zeros((n, len(self.languages)))
        for word, table in enumerate(self.masks):
            held = table[slots[0]] & table[slots[1]] & table[slots[2]]
            for bit in range(min(64, len(self.languages) - 64 * word)):
                hits = np.bincount(text, weights=(held >> np.uint64(bit)) & np.uint64(1), minlength=n)
                shares[:, 64 * word + bit] = hits / total
        shares = np.clip((shares - self.false_rate) / (1 - self.false_rate), 0, 1)
        best = shares.argmax(axis=1) if self.languages else np.zeros(n, int)
        names, score = [], np.zeros(n)
        for i, value in enumerate(column.to_pylist()):
            if not self.languages or not any(m[0].isalpha() for m in WORDLIKE.finditer(value or "")):
                names.append("und")
                continue
            names.append(self.languages[best[i]])
            score[i] = shares[i, best[i]] / max(shares[i].sum(), 1e-9)
        return names, score


def fit_filters(texts: list[str], langs: list[str], most: int = 8000) -> LanguageModel:
    """Filters of the ``most`` frequent n-grams of each language."""
    languages = sorted(set(langs))
    masks = np.zeros((-(-len(languages) // 64), 1 << SLOT_BITS), np.uint64)
    rate = np.zeros(len(languages))
    for i, language in enumerate(languages):
        grams, _ = ngrams(pa.array([t for t, other in zip(texts, langs, strict=True) if other == language]))
        found, count = np.unique(grams, return_counts=True)
        common = found[np.argsort(-count, kind="stable")[:most]]
        used = np.zeros(1 << SLOT_BITS, bool)
        for slot in positions(common):
            used[slot] = True
        masks[i // 64][used] |= np.uint64(1 << (i % 64))
        rate[i] = used.mean() ** len(MULTIPLIERS)
    return LanguageModel(languages, masks, rate)


def learn_languages(labelled: DataFrame, per_language: int = 1000) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of labelled rows: the ``per_language`` distinct texts with the smallest hashes of each.

    So a language may have any number of copies of few texts. Rows without a text or a language are left out.
    """
    rows = labelled.select("text", "lang", F.xxhash64("text", F.lit(11)).alias("hash")).filter("text is not null and lang is not null")
    first = Window.partitionBy("lang").orderBy("hash")
    hashes = rows.select("lang", "hash").distinct().withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= per_language)
    picked = rows.join(F.broadcast(hashes), ["lang", "hash"]).groupBy("lang", "hash").agg(F.min("text").alias("text")).orderBy("lang", "hash").toPandas()
    return fit_filters(picked["text"].tolist(), picked["lang"].tolist())


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of every document.

    A null text or one without letters is ``und`` with score 0. The score is
    the language's part of all known n-gram shares; ties go to the first name.
    """
    def scan(part: pa.RecordBatch) -> dict[str, object]:
        names, score = model.predict(part.column("text"))
        return {"doc_id": part.column("doc_id"), "lang_pred": names, "score": score}

    return map_texts(docs.select("doc_id", "text"), scan, "doc_id long, lang_pred string, score double")
