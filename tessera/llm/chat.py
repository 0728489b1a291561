r"""Format conversations as training windows of bounded length.

A window holds whole turns up to a token budget. Each later window of a
conversation repeats its system turn and as much recent history as a second
budget allows, then goes on with new turns. Only new assistant turns count for
the loss, so every assistant text is a target exactly once.

A turn reads ``<role>text</turn>`` and a line break. Inside roles and texts the
characters ``\``, ``<`` and ``>`` are preceded by ``\``, so no text can look like a mark.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.packing import load_encoding

END = "</turn>\n"
WINDOWS = ("conv_id long, window long, text string, loss array<struct<start:long,end:long>>, repeated long, tokens long")
TURN = re.compile(r"<((?:[^\\<>]|\\.)*)>((?:[^\\<>]|\\.)*)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"([\\<>])", r"\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def windows(turns: Iterable[tuple[str, str, int]], budget: int, history: int) -> Iterator[dict[str, object]]:
    """Windows of one conversation from its turns (role, escaped text, tokens), in order.

    Memory holds one window. A turn over the budget gets a window with nothing
    but the system turn in front.
    """
    system: tuple[str, str, int] | None = None
    shown: deque[tuple[str, str, int]] = deque()  # repeated history, then new turns
    old = number = 0  # turns of ``shown`` that earlier windows had

    def emit() -> dict[str, object]:
        text, loss = "", []
        first = [system] if system and number else []
        for i, (role, body, _) in enumerate([*first, *shown]):
            text += f"<{escape(role)}>"
            if role == "assistant" and i >= len(first) + old:
                loss.append({"start": len(text), "end": len(text) + len(body)})
            text += body + END
        return {"window": number, "text": text, "loss": loss, "repeated": len(first) + old,
                "tokens": sum(n for _, _, n in [*first, *shown])}

    for i, turn in enumerate(turns):
        if i == 0 and turn[0] == "system":
            system = turn
        room = budget - (system[2] if system and number else 0)
        if len(shown) > old and sum(n for _, _, n in shown) + turn[2] > room:
            yield emit()
            number += 1
            room = budget - (system[2] if system else 0)
            if system and shown[0] is system:
                shown.popleft()
            kept = 0
            while shown and kept < len(shown) and sum(n for _, _, n in list(shown)[len(shown) - kept - 1:]) <= min(history, room - turn[2]):
                kept += 1
            while len(shown) > kept:
                shown.popleft()
            old = len(shown)
        shown.append(turn)
    if len(shown) > old:
        yield emit()


def format_conversations(turns: DataFrame, ranks_file: str, budget: int = 1024, history: int = 256) -> DataFrame:
    """Windows of every conversation: conv_id, window, text, loss spans (code points), repeated turns and tokens.

    Turns go by ``turn``, then role and text where it repeats. Null roles and
    texts are empty, and rows without conv_id form one conversation. A task
    reads its conversations as a sorted stream, so their length is not bounded by memory.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(ranks_file)
        rows = ((None if pd.isna(c) else int(c), role, escape(text)) for batch in batches
                for c, role, text in zip(batch["conv_id"], batch["role"], batch["text"], strict=True))
        counted = ((c, role, text, len(encoding.encode(f"<{role}>{text}{END}"))) for c, role, text in rows)
        out = []
        for conv, group in groupby(counted, key=itemgetter(0)):
            for window in windows((row[1:] for row in group), budget, history):
                out.append({"conv_id": conv, **window})
                if len(out) == 500:
                    yield _frame(out)
                    out = []
        if out:
            yield _frame(out)

    clean = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    ordered = clean.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInPandas(run, WINDOWS)


def _frame(rows: list[dict[str, object]]) -> pd.DataFrame:
    return pd.DataFrame(rows).astype({"conv_id": "Int64"})


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of the conversations as their windows hold them, to compare with the source.

    turns_sha256 covers role, line break, text, line break of every turn;
    loss_sha256 covers all text under the loss mask with nothing between.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((None if pd.isna(r.conv_id) else int(r.conv_id), r) for batch in batches for r in batch.itertuples())
        out = []
        for conv, group in groupby(rows, key=itemgetter(0)):
            turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, row in group:
                chars += len(row.text)
                for role, text in TURN.findall(row.text)[row.repeated:]:
                    turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                    n_turns += 1
                for span in row.loss:
                    target = unescape(row.text[span["start"]:span["end"]])
                    loss.update(target.encode())
                    loss_chars += len(target)
            out.append((conv, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        yield pd.DataFrame(out, columns=names).astype({"conv_id": "Int64"})

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.mapInPandas(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                    "loss_sha256 string, formatted_chars long")
