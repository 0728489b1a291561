"""Pack tokenized documents into fixed-length training sequences.

Documents are dealt at random into groups of bounded size, and each group is
packed on its own. Inside a group, documents longer than a sequence fill whole
sequences first; what is left of them, and all shorter documents, go in by
first-fit decreasing. A tournament tree over the free room of all open
sequences finds the first one that fits in logarithmic time. Last, the emptiest
sequences are taken apart to fill the gaps of the others.
"""

from __future__ import annotations

import base64
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The usual split of byte-level BPE vocabularies, written with possessive quantifiers.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
END_OF_TEXT = "<|endoftext|>"
#: A run of white space that is encoded apart, for the split would go back through it step by step.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{1000,}")
STEP = 0x9E3779B97F4A7C15  # spreads consecutive numbers over all 64-bit integers
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Encoding:
    """Byte-level BPE encoding from a file of base64 tokens and ranks; the next free id marks the end of a text."""

    def __init__(self, ranks_file: str):
        import tiktoken

        lines = (line.split() for line in Path(ranks_file).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        parts = {"mergeable_ranks": ranks, "special_tokens": {END_OF_TEXT: len(ranks)}}
        self.split = tiktoken.Encoding("split", pat_str=SPLIT, **parts)
        self.whole = tiktoken.Encoding("whole", pat_str=r"(?s:.)++", **parts)

    def encode(self, text: str, special: bool = False) -> np.ndarray:
        """Token ids of a text. With ``special``, the mark of its end counts as one token where it is written out."""
        allowed = {"allowed_special": "all"} if special else {"disallowed_special": ()}
        found, at = [], 0
        for run in LONG_SPACE.finditer(text):
            last = run.end() == len(text) or special and text.startswith(END_OF_TEXT, run.end())
            end = run.end() if last else run.end() - 1  # the last space belongs to the word behind it
            found += [self.split.encode_to_numpy(text[at:run.start()], **allowed), self.whole.encode_to_numpy(text[run.start():end])]
            at = end
        return np.concatenate([*found, self.split.encode_to_numpy(text[at:], **allowed)])


@lru_cache(maxsize=2)
def load_encoding(ranks_file: str) -> Encoding:
    return Encoding(ranks_file)


def token_ids(docs: DataFrame, ranks_file: str, end_id: int = 0) -> DataFrame:
    """doc_id and ids (little-endian unsigned 32-bit) of every whole text, closed by ``end_id``; null text is empty.

    ``deal`` is a hash of the row. Repeats of a row are numbered within their partition, so that each has its own.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(ranks_file)
        repeats: Counter[int] = Counter()

        def numbered(deal: int) -> int:
            repeats[deal] += 1
            return (deal + (repeats[deal] - 1) * STEP + (1 << 63)) % (1 << 64) - (1 << 63)

        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64"), "deal": [numbered(d) for d in part["deal"].tolist()], "ids": [
                    np.append(encoding.encode(text, special=True), end_id).astype("<u4").tobytes()
                    for text in part["text"]]})

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id", "text").alias("deal"))
    return rows.mapInPandas(encode, "doc_id long, deal long, ids binary")


def first_fit_decreasing(lengths: np.ndarray, room: int) -> np.ndarray:
    """Bin of each item: longest items first, each in the first bin that has room for it."""
    n = len(lengths)
    leaves = 1 << max(n - 1, 0).bit_length()
    most = [room] * (2 * leaves)  # most[k]: largest free room below node k
    out = np.empty(n, np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        need, k = int(lengths[item]), 1
        while k < leaves:
            k *= 2
            if most[k] < need:
                k += 1
        out[item] = k - leaves
        most[k] -= need
        while k > 1:
            k //= 2
            most[k] = max(most[2 * k], most[2 * k + 1])
    return out


def pack_lengths(lengths: np.ndarray, size: int, least_cut: int = 32) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold every token of every document once.

    Gaps shorter than ``least_cut`` stay padding, so filling gaps makes no tiny fragments.
    """
    pieces, sequence = [], 0
    for doc, n in enumerate(lengths.tolist()):
        for start in range(0, n - size + 1, size):
            pieces.append((doc, start, size, sequence, 0))
            sequence += 1
    rest = lengths % size
    items = np.flatnonzero(rest)
    if not len(items):
        return pieces
    where = first_fit_decreasing(rest[items], size)
    used = np.bincount(where, weights=rest[items]).astype(np.int64)
    gaps = np.where(size - used >= least_cut, size - used, 0)
    order = np.argsort(used, kind="stable")
    # The k emptiest sequences can go if all they hold fits into the gaps of the others.
    gone = int(np.sum(np.cumsum(used[order]) <= gaps.sum() - np.cumsum(gaps[order])))
    number = np.full(len(used), -1, np.int64)
    number[np.sort(order[gone:])] = sequence + np.arange(len(used) - gone)
    fill = np.zeros(len(used), np.int64)
    loose = []
    for item, b in zip(items.tolist(), where.tolist(), strict=True):
        start, n = int(lengths[item] - rest[item]), int(rest[item])
        if number[b] < 0:
            loose.append((item, start, n))
        else:
            pieces.append((item, start, n, int(number[b]), int(fill[b])))
            fill[b] += n
    targets = iter([int(b) for b in order[:gone - 1 if gone else None:-1] if gaps[b]])
    b, free = -1, 0
    for item, start, n in loose:
        while n:
            if not free:
                b = next(targets)
                free = int(gaps[b])
            take = min(n, free)
            pieces.append((item, start, take, int(number[b]), int(fill[b])))
            fill[b] += take
            start, n, free = start + take, n - take, free - take
    return pieces


def pack_documents(docs: DataFrame, ranks_file: str, size: int = 1024, group_docs: int = 2000) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id and offset in the sequence.

    ``ranks_file`` is read on the executors. Groups hold about ``group_docs``
    documents at any corpus size. Null and empty texts are one closing token;
    repeated rows are packed once each; other columns are ignored.
    """
    groups = max(1, -(-docs.count() // group_docs))

    def pack(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["deal", "doc_id"], kind="stable", ignore_index=True)
        texts = rows["ids"].tolist()
        lengths = np.array([len(ids) // 4 for ids in texts], np.int64)
        found = pd.DataFrame(pack_lengths(lengths, size), columns=["doc", "start", "length", "sequence_id", "offset"])
        found["ids"] = [texts[d][4 * s:4 * (s + n)] for d, s, n in zip(found["doc"], found["start"], found["length"], strict=True)]
        found["doc_id"] = rows["doc_id"].astype("Int64").to_numpy()[found["doc"]]
        found["doc_tokens"] = lengths[found["doc"]]
        found["sequence_id"] += int(group[0]) << 32
        return found[["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]]

    tokens = token_ids(docs, ranks_file).withColumn("group", F.pmod("deal", F.lit(groups)))
    return tokens.groupBy("group").applyInPandas(pack, PIECES)
