"""Count unigram tokens without building them.

An Aho-Corasick automaton finds all vocabulary pieces in a word in one pass,
and dynamic programming over their ends carries only the best score and its
number of pieces. Words are split off as the tokenizer does, so counts of
repeated words are looked up. Ties, unknown characters and their merging follow
the tokenizer: of equally good segmentations the one whose last piece begins
first wins, and an unknown character costs 10 more than the rarest piece. It is
written as its UTF-8 bytes, one token each, if the vocabulary has pieces for
bytes; otherwise neighbouring unknown characters are one token.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.buffers import map_texts

SPACE = "▁"
UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """Counts tokens for a vocabulary of (piece, log probability). A later piece replaces an equal earlier one.

    With ``byte_pieces``, the vocabulary also has a piece for every byte, for unknown characters only.
    """

    def __init__(self, pieces: list[tuple[str, float]], byte_pieces: bool = False):
        import ahocorasick

        self.byte_pieces = byte_pieces
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY
        self.characters = {piece for piece, _ in pieces if len(piece) == 1}
        self.word = lru_cache(maxsize=400_000)(self.count_word)

    def count_word(self, word: str) -> int:
        """Tokens of the best segmentation. Matches come by end and, for each end, longest first."""
        n = len(word)
        score, tokens = [0.0] + [-math.inf] * n, [0] * (n + 1)
        strange = [i for i, c in enumerate(word) if c not in self.characters]
        if strange:
            return self._with_unknown(word, score, tokens, set(strange))
        for end, (length, value) in self.automaton.iter(word):
            start = end + 1 - length
            total = score[start] + value
            if total > score[end + 1]:
                score[end + 1] = total
                tokens[end + 1] = tokens[start] + 1
        return tokens[n]

    def _with_unknown(self, word: str, score: list[float], tokens: list[int], strange: set[int]) -> int:
        unknown = [False] * len(score)  # whether the best segmentation up to here ends in an unknown character
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self.automaton.iter(word) if len(self.automaton) else ():
            ends[end].append(piece)
        for end, pieces in enumerate(ends, 1):
            for length, value in pieces:
                start = end - length
                if score[start] + value > score[end]:
                    score[end], tokens[end] = score[start] + value, tokens[start] + 1
            if end - 1 in strange and score[end - 1] + self.unknown > score[end]:
                score[end], unknown[end] = score[end - 1] + self.unknown, True
                tokens[end] = tokens[end - 1] + (len(word[end - 1].encode()) if self.byte_pieces else not unknown[end - 1])
        return tokens[-1]

    def count(self, text: str | None) -> int:
        """Tokens of a text whose spaces begin words, with one put in front if there is none."""
        if not text:
            return 0
        words = text.replace(" ", " " + SPACE).split(" ")
        if not words[0]:
            del words[0]
        elif not words[0].startswith(SPACE):
            words[0] = SPACE + words[0]
        return sum(self.word(w) * k for w, k in Counter(words).items())


@lru_cache(maxsize=2)
def load_counter(model_file: str) -> UnigramCounter:
    """Counter for the pieces of a sentencepiece file, which lists them from frequent to rare.

    A file without probabilities gives ranks only; the piece of rank r then gets
    probability 1 / (r + 1), up to a constant, as words in running text have.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    return UnigramCounter([(model.id_to_piece(i), -math.log(1 - min(model.get_score(i), 0.0)))
                           for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))],
                          any(model.is_byte(i) for i in ids))


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id and n_tokens of every whole text; null and empty texts have none. The file is read on the executors."""
    def scan(part: pa.RecordBatch) -> dict[str, object]:
        counter = load_counter(model_file)
        return {"doc_id": part.column("doc_id"), "n_tokens": [counter.count(t) for t in part.column("text").to_pylist()]}

    return map_texts(docs.select("doc_id", "text"), scan, "doc_id long, n_tokens long")
