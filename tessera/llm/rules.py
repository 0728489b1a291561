"""Quality rules as a short-circuit cascade.

A document goes as soon as one rule rejects it, so the order decides the cost.
``order_rules`` times every rule on a sample and puts the one that rejects most
per second first, then the best of the rest on what that one leaves. The order
never changes a verdict, only the work.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.buffers import map_texts, slices

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
SMALL = bytes(range(97, 123))
NO_LETTERS = bytes(range(65)) + bytes(range(91, 97)) + bytes(range(123, 128))
CONTINUED = bytes(range(0x80, 0xC0))  # bytes of a UTF-8 character after its first


class Measures:
    """What rules read of one text, each figure worked out when first asked for. Words lie between ASCII white space."""

    def __init__(self, text: bytes):
        self.text = text

    def count(self, characters: bytes) -> int:
        return len(self.text) - len(self.text.translate(None, characters))

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.text.translate(None, SPACES + CONTINUED))

    @cached_property
    def n_symbols(self) -> int:
        return self.count(SYMBOLS)

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that have a word."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines that equal an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def dup_line_bytes(self) -> int:
        """Bytes in lines that equal an earlier one."""
        return sum(map(len, self.lines)) - sum(map(len, set(self.lines)))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside windows of three words that the text has more than once."""
        numbers: dict[bytes, int] = {}
        ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in self.words), np.int64, self.n_words)
        if len(ids) < 4:
            return 0
        pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
        _, which, times = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
        again = times[which] > 1
        inside = np.zeros(len(ids), bool)
        for shift in range(3):
            inside[shift:len(ids) - 2 + shift] |= again
        return int(inside.sum())

    @cached_property
    def n_wordlike(self) -> int:
        """Words with a letter; every character beyond ASCII counts as one."""
        return sum(1 for word in self.words if word.translate(None, NO_LETTERS))


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Measures], bool]


TOO_SHORT = Rule("too_short", lambda m: m.n_words < 50)
REPEATED = Rule("repeated", lambda m: 100 * m.n_repeat_words > 50 * m.n_words)
RULES = (
    TOO_SHORT,
    REPEATED,
    Rule("word_length", lambda m: not 2 * m.n_words <= m.word_chars <= 15 * m.n_words),
    Rule("symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("duplicate_lines", lambda m: 5 * m.dup_line_bytes > len(m.text)),
    Rule("few_letters", lambda m: 10 * m.n_wordlike < 8 * m.n_words),
    Rule("shouting", lambda m: 10 * m.count(CAPITALS) > 4 * (m.count(CAPITALS) + m.count(SMALL))),
)


def raw_texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    """UTF-8 of every text; null is empty."""
    return (text.as_py() or b"" for text in batch.column("text").cast(pa.large_binary()))


def passes(measures: Measures, rules: tuple[Rule, ...]) -> bool:
    return not any(rule.rejects(measures) for rule in rules)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample: int = 2000) -> tuple[Rule, ...]:
    """The rules in the order that rejects most per second, judged on about ``sample`` rows.

    Each next rule is the one with most rejections per second among the sample
    rows that the rules before it leave. Rules that reject nothing there come
    last, cheapest first.
    """
    def trial(part: pa.RecordBatch) -> dict[str, object]:
        rejected, seconds = [], []
        for text in raw_texts(part):
            row = []
            for rule in rules:
                start = time.perf_counter()
                row.append((rule.rejects(Measures(text)), time.perf_counter() - start))
            rejected.append([bool(r) for r, _ in row])
            seconds.append([s for _, s in row])
        return {"rejected": rejected, "seconds": seconds}

    share = min(1.0, sample / max(docs.count(), 1))
    seen = map_texts(docs.select("text").sample(share, seed=1), trial, "rejected array<boolean>, seconds array<double>").collect()
    if not seen:
        return tuple(rules)
    rejected, seconds = np.array([r["rejected"] for r in seen]), np.array([r["seconds"] for r in seen])
    order, left = [], list(range(len(rules)))
    while left:
        cost = seconds.sum(axis=0) + 1e-9
        best = max(left, key=lambda i: (rejected[:, i].sum() / cost[i], -cost[i]))
        order.append(rules[best])
        left.remove(best)
        if not rejected[:, best].all():
            rejected, seconds = rejected[~rejected[:, best]], seconds[~rejected[:, best]]
    return tuple(order)


def judge_texts(docs: DataFrame, rules: tuple[Rule, ...], report: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, the measures named in ``report``, and ``kept``: whether the text passes all rules.

    One row per row of ``docs``, repeated ones too; no other column of it is
    read. A null text is empty. Reported measures are worked out for every
    text, all others only as far as the cascade gets.
    """
    def scan(part: pa.RecordBatch) -> dict[str, object]:
        rows = []
        for text in raw_texts(part):
            measures = Measures(text)
            rows.append([*(getattr(measures, name) for name in report), passes(measures, rules)])
        return {"doc_id": part.column("doc_id")} | dict(zip((*report, "kept"), map(list, zip(*rows, strict=True)), strict=True))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), scan, ", ".join([f"doc_id {kind}", *(f"{name} long" for name in report), "kept boolean"]))


def keep_passing(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """The rows of ``docs`` whose text passes all rules, with all their columns. A null text is empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield part.filter(pa.array([passes(Measures(text), rules) for text in raw_texts(part)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def base_failed() -> F.Column:
    """Whether the first two rules reject a text, from the measures that ``judge_texts`` reports."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
