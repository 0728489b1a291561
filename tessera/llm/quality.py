"""Quality classifier trained without labels.

A few rough rules vote junk, clean or nothing on each document. Expectation
maximisation over the counts of vote patterns estimates how often each rule is
right, and so how likely each pattern is to be junk. Those posteriors, on a
bounded sample, train a linear scorer on hashed byte trigrams, which then
judges every document, also where no rule has an opinion.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.buffers import map_texts, text_bytes
from tessera.session import ensure_checkpoint_dir

SLOTS = 4096
UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
SIGNS = b"!#$%&*<=>@^_`{|}~\\"
RULES = ("shouting", "signs", "fragments", "repetition", "unpunctuated", "prose")


def repeats(words: list[str]) -> float:
    """Share of words that equal the word before."""
    return sum(map(eq, words, words[1:])) / max(len(words), 1)


def votes(text: str) -> str:
    """One character per rule: 1 junk, 0 clean, - no opinion. The first five only ever find junk, the last only prose."""
    words = text.split()
    if len(words) < 5:
        return "-" * len(RULES)
    raw = text.encode()
    upper, lower = (len(raw) - len(raw.translate(None, c)) for c in (UPPER, LOWER))
    shouting = upper / max(upper + lower, 1)
    signs = (len(raw) - len(raw.translate(None, SIGNS))) / len(raw)
    bars = text.count("|") / len(words)
    stops = (text.count(".") + text.count("!") + text.count("?")) / len(words)

    junk = (shouting > 0.4, signs > 0.08, bars > 0.25, repeats(words) > 0.3, len(words) >= 40 and stops < 0.004)
    prose = shouting < 0.15 and signs < 0.01 and bars < 0.02 and repeats(words) < 0.1 and 0.02 < stops < 0.5
    return "".join("1" if vote else "-" for vote in junk) + ("0" if prose else "-")


def estimate_posteriors(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """Probability that a document with each vote pattern is junk, by expectation maximisation.

    The unknowns are the rules' accuracies, which start at 0.9. Both classes
    are equally likely beforehand, so a rule that nobody contradicts is believed.
    """
    names = sorted(patterns)
    weight = np.array([patterns[p] for p in names], float)[:, None]
    side = np.array([[{"1": 1, "0": -1, "-": 0}[c] for c in p] for p in names], float)
    accuracy = np.full(len(RULES), 0.9)
    for _ in range(rounds):
        post = 1 / (1 + np.exp(-(side @ np.log(accuracy / (1 - accuracy)))))[:, None]
        right = weight * np.where(side > 0, post, np.where(side < 0, 1 - post, 0))
        accuracy = np.clip((right.sum(axis=0) + 9) / ((weight * abs(side)).sum(axis=0) + 10), 0.5, 0.999)
    return dict(zip(names, post[:, 0].tolist(), strict=True))


def features(column: pa.Array) -> np.ndarray:
    """Root frequencies of hashed byte trigrams per text; the last slot has that of words repeated at once."""
    data, offsets = text_bytes(column)
    n = len(offsets) - 1
    out = np.zeros((n, SLOTS + 1), np.float32)
    if len(data) < 3:
        return out
    wide = data.astype(np.uint32)
    slot = (((wide[:-2] * 0x9E3779B1) ^ (wide[1:-1] * 0x85EBCA77) ^ (wide[2:] * 0xC2B2AE3D)) * np.uint32(0x27D4EB2F)) >> 20
    for i in range(n):
        grams = slot[offsets[i]:max(offsets[i + 1] - 2, offsets[i])]
        if len(grams):
            share = np.bincount(grams, minlength=SLOTS) / len(grams)
            out[i, :SLOTS] = np.sqrt(share)
            out[i, SLOTS] = np.sqrt(repeats(data[offsets[i]:offsets[i + 1]].tobytes().split()))
    return out


@dataclass(frozen=True)
class QualityModel:
    """Linear scorer; ``score`` is the probability of a good text."""

    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(features(column) @ self.weights + self.bias, -50, 50)))


def fit_scorer(x: np.ndarray, junk: np.ndarray, rounds: int = 300, decay: float = 1e-5) -> QualityModel:
    """Logistic regression on soft labels by accelerated gradient descent, both classes weighing the same."""
    share = np.clip(junk.mean(), 1e-3, 1 - 1e-3)
    weight = (junk / share + (1 - junk) / (1 - share)) / (2 * len(junk))
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    w = np.zeros(x.shape[1], np.float32)
    ahead, step = w, 4.0
    for t in range(rounds):
        error = weight * (1 / (1 + np.exp(-np.clip(x @ ahead, -50, 50))) - junk)
        new = ahead - step * (x.T @ error.astype(np.float32) + decay * ahead)
        ahead, w = new + t / (t + 3) * (new - w), new
    return QualityModel(w[:-1], float(w[-1]))


def train_quality(docs: DataFrame, sample: int = 3000) -> QualityModel | None:
    """Learn from the corpus itself: rules vote on all texts, and the ``sample`` with the smallest hashes train the scorer.

    However many copies it has, a text counts once. None where there is no document with five words.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    hashed = docs.select("text", F.xxhash64("text", F.lit(3)).alias("hash"))
    voted = map_texts(hashed, lambda part: {"hash": part.column("hash"), "pattern": [votes(t or "") for t in part.column("text").to_pylist()]},
                      "hash long, pattern string").filter(F.col("pattern") != "-" * len(RULES)).distinct().checkpoint()
    patterns = {r["pattern"]: r["n"] for r in voted.groupBy("pattern").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not patterns:
        return None
    posterior = estimate_posteriors(patterns)
    picked = hashed.join(F.broadcast(voted.orderBy("hash").limit(sample)), "hash").groupBy("hash", "pattern").agg(F.min("text").alias("text"))
    rows = map_texts(picked, lambda part: {"hash": part.column("hash"), "pattern": part.column("pattern"),
                                           "x": [row.tobytes() for row in features(part.column("text"))]}, "hash long, pattern string, x binary")
    train = sorted(rows.collect())
    x = np.frombuffer(b"".join(bytes(r["x"]) for r in train), np.float32).reshape(len(train), -1)
    return fit_scorer(x, np.array([posterior[r["pattern"]] for r in train], np.float32))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """doc_id and quality (0 to 1) of every document. Without a model, longer texts score 1."""
    def scan(part: pa.RecordBatch) -> dict[str, object]:
        return {"doc_id": part.column("doc_id"), "quality": quality(part.column("text"), model)}

    return map_texts(docs.select("doc_id", "text"), scan, "doc_id long, quality double")


def quality(column: pa.Array, model: QualityModel | None) -> np.ndarray:
    """0 for empty texts, 0.5 for those of under five words, which say too little, else the model's score."""
    words = np.array([len((t or "").split(None, 5)) for t in column.to_pylist()])
    return np.where(words >= 5, model.score(column) if model else 1.0, np.where(words > 0, 0.5, 0.0))


def keep_quality(docs: DataFrame, model: QualityModel | None, least: float = 0.5) -> DataFrame:
    """The documents, with all their columns, that score at least ``least``."""
    def scan(part: pa.RecordBatch) -> dict[str, object]:
        good = part.filter(pa.array(quality(part.column("text"), model) >= least))
        return {name: good.column(name) for name in part.schema.names}

    return map_texts(docs, scan, docs.schema)
