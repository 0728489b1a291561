"""Find credentials: known patterns, plus strings whose format was learned from the credentials those patterns find.

The known patterns label credentials in the corpus. A bounded sample of their
values becomes a prefix tree, whose states are merged while their next-character
and ending frequencies agree (Hoeffding's bound), which leaves a small
probabilistic automaton of the formats in use. Every other long string with a
digit is then scored by its mean log likelihood per character, and those as
likely as nearly all labelled credentials are reported too. The string is tried
without the punctuation around it, and in the parts that equals signs join.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.buffers import map_texts

KEYWORDS = ("password", "passwd", "secret", "token", "api")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
SHORTEST = 12
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{%d,}" % SHORTEST)
DIGIT = re.compile("[0-9]")
JOINED = re.compile(r"[^=]+=*")
KINDS = ("assign", "access", "hex", "learned")
UNSEEN = math.log(1e-4)

Span = tuple[str, int, int]


def known_spans(text: str) -> list[tuple[Span, str]]:
    """Spans of the known patterns with the credential in each."""
    found = []
    folded = text.lower()
    if any(word in folded for word in KEYWORDS):
        found += [(("assign", m.start(), m.end()), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= SHORTEST]
    if "AKIA" in text:
        found += [(("access", m.start(), m.end()), m[0]) for m in ACCESS.finditer(text)]
    found += [(("hex", m.start(), m.end()), m[0]) for m in HEX.finditer(text)]
    return found


class FormatModel:
    """Probabilistic automaton: state -> (log probability of ending, {character: (log probability, next state)})."""

    def __init__(self, states: list[tuple[float, dict[str, tuple[float, int]]]], least: float):
        self.states, self.least = states, least

    def likelihood(self, value: str) -> float:
        """Mean log likelihood per character, the end counted as one. Unseen characters leave the state unchanged."""
        state, total = 0, 0.0
        for c in value:
            step, state = self.states[state][1].get(c, (UNSEEN, state))
            total += step
        return (total + self.states[state][0]) / (len(value) + 1)

    def accepts(self, value: str) -> bool:
        return self.likelihood(value) >= self.least


def _differ(a: int, n: int, b: int, m: int, bound: float) -> bool:
    return abs(a / n - b / m) > bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))


def infer_formats(values: Iterable[str], alpha: float = 0.05) -> FormatModel | None:
    """Merge compatible prefix-tree states of two thirds of the values; the rest set the least likelihood (1st percentile)."""
    values = sorted(set(values))
    train = [v for i, v in enumerate(values) if i % 3] or values
    if not train:
        return None
    count, ends, sent, nexts = [0], [0], [{}], [{}]
    for value in train:
        state = 0
        for c in value:
            count[state] += 1
            sent[state][c] = sent[state].get(c, 0) + 1
            if c not in nexts[state]:
                nexts[state][c] = len(count)
                count.append(0)
                ends.append(0)
                sent.append({})
                nexts.append({})
            state = nexts[state][c]
        count[state] += 1
        ends[state] += 1
    bound = math.sqrt(0.5 * math.log(2 / alpha))

    def compatible(a: int, b: int) -> bool:
        pairs, seen = [(a, b)], set()
        while pairs:
            a, b = pair = pairs.pop()
            if a == b or pair in seen:
                continue
            seen.add(pair)
            if _differ(ends[a], count[a], ends[b], count[b], bound):
                return False
            for c in sent[a].keys() | sent[b].keys():
                if _differ(sent[a].get(c, 0), count[a], sent[b].get(c, 0), count[b], bound):
                    return False
                if c in nexts[a] and c in nexts[b]:
                    pairs.append((nexts[a][c], nexts[b][c]))
        return True

    def fold(a: int, b: int) -> None:
        """Add the tree below b to the automaton at a."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            count[a] += count[b]
            ends[a] += ends[b]
            for c, n in sent[b].items():
                sent[a][c] = sent[a].get(c, 0) + n
                if c in nexts[a]:
                    pairs.append((nexts[a][c], nexts[b][c]))
                else:
                    nexts[a][c] = nexts[b][c]

    kept = [0]
    while open_ := [(sent[x][c], -x, c) for x in kept for c, y in nexts[x].items() if y not in kept]:
        _, x, c = max(open_)  # the most used transition to a state still to be judged
        y = nexts[-x][c]
        same = next((old for old in kept if compatible(old, y)), None)
        if same is None:
            kept.append(y)
        else:
            nexts[-x][c] = same
            fold(same, y)
    number = {x: i for i, x in enumerate(kept)}
    model = FormatModel([(math.log(max(ends[x], 0.01) / count[x]),
                          {c: (math.log(n / count[x]), number[nexts[x][c]]) for c, n in sent[x].items()}) for x in kept], 0.0)
    held = sorted(model.likelihood(v) for i, v in enumerate(values) if not i % 3)
    model.least = held[len(held) // 100]
    return model


def learn_formats(docs: DataFrame, sample: int = 2000, longest: int = 200) -> FormatModel | None:
    """Automaton of the corpus's own credentials, or None where the known patterns find none.

    All documents are searched; at most ``sample`` distinct values of up to
    ``longest`` characters, picked by hash, reach the driver.
    """
    labelled = map_texts(docs.select("text"), lambda part: {"value": [
        v for t in part.column("text").to_pylist() if t for _, v in known_spans(t) if len(v) <= longest]}, "value string")
    picked = labelled.distinct().orderBy(F.xxhash64("value"), "value").limit(sample)
    return infer_formats(r["value"] for r in picked.collect())


def _trimmed(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Ranges to try for one credential: without closing full stops, without any punctuation around it, as it stands."""
    part = text[start:end]
    left = end - len(part.lstrip("+/_.=-"))
    ranges = [(start, start + len(part.rstrip("."))), (left, start + len(part.rstrip("+/_.=-"))), (start, end)]
    return [(s, e) for s, e in dict.fromkeys(ranges) if e - s >= SHORTEST]


def find_spans(text: str, model: FormatModel | None) -> list[Span]:
    """All spans (kind, start, end exclusive; code points) by start, then kind. Known spans always stay."""
    found = [span for span, _ in known_spans(text)]
    known = sorted((start, end) for _, start, end in found)
    starts, reach = [start for start, _ in known], list(accumulate((end for _, end in known), max))

    def free(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return not before or reach[before - 1] <= start

    def learned(start: int, end: int) -> bool:
        if not DIGIT.search(text, start, end):
            return False
        for s, e in _trimmed(text, start, end):
            if free(s, e) and model.accepts(text[s:e]):
                found.append(("learned", s, e))
                return True
        return False

    for m in CANDIDATE.finditer(text) if model else ():
        if not learned(m.start(), m.end()) and "=" in m[0]:
            for part in JOINED.finditer(text, m.start(), m.end()):
                learned(part.start(), part.end())
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def find_credentials(docs: DataFrame, model: FormatModel | None) -> DataFrame:
    """doc_id and spans of every document, in the order of ``find_spans``. Null and empty texts have none."""
    def scan(part: pa.RecordBatch) -> dict[str, object]:
        return {"doc_id": part.column("doc_id"), "spans": [
            [{"kind": k, "start": s, "end": e} for k, s, e in find_spans(text or "", model)]
            for text in part.column("text").to_pylist()]}

    return map_texts(docs.select("doc_id", "text"), scan, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def redact(text: str | None, model: FormatModel | None, mark: str = "<credential>") -> str | None:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    if not text:
        return text
    out, done = [], 0
    for _, start, end in find_spans(text, model):
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join(out) + text[done:]


def redact_credentials(docs: DataFrame, model: FormatModel | None) -> DataFrame:
    """The same rows and columns with credentials taken out of ``text``; ``n_chars``, where present, is counted again."""
    clean = map_texts(docs, lambda part: {
        name: [redact(t, model) for t in part.column(name).to_pylist()] if name == "text" else part.column(name)
        for name in part.schema.names}, docs.schema)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean
