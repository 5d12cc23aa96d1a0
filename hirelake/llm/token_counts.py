"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each character.  A
Viterbi pass carries only the best score so far and its number of pieces.  Where two ways
score the same, the longer last piece wins, as in the tokenizers library.  Words are cut
before every space, as a Metaspace pre-tokenizer that splits does, so each distinct short word is
worked out once.  Only what the longest piece can reach back to is held, so a long text without any
space needs no more memory than its characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: A word, which may be empty, with the start of the text or the space before it.
WORD = re.compile(f"(?:^|{SPACE})([^{SPACE}]*)")
#: How far below the lowest piece an unknown character scores.
UNKNOWN_PENALTY = 10.0


def load_vocabulary(path: str) -> dict[str, float]:
    """Pieces and scores of a SentencePiece file, without control and byte pieces."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}


class PieceCounter:
    """Counts pieces of whole texts; keeps the counts of up to ``remember`` words of at most ``short`` characters."""

    def __init__(self, vocabulary: dict[str, float], remember: int = 1_000_000, short: int = 40):
        import ahocorasick
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece in vocabulary if len(piece) == 1}
        self.unknown = min(vocabulary.values()) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}
        self.remember, self.short = remember, short
        # Ends as far apart as the longest piece share a place in the window.
        self.window = max(map(len, vocabulary)) + 1

    def word(self, word: str) -> int:
        """Pieces of one word; an unknown character counts as its UTF-8 bytes."""
        window, single, unknown = self.window, self.single, self.unknown
        best, count = [0.0] * window, [0] * window
        matches = self.automaton.iter(word)
        last, match = next(matches, (-1, None))
        for at, character in enumerate(word):
            top, pieces = None, 0
            # Matches come longest first, so only a better score replaces one.
            while last == at:
                length, score = match
                start = (at + 1 - length) % window
                value = best[start] + score
                if top is None or value > top:
                    top, pieces = value, count[start] + 1
                last, match = next(matches, (-1, None))
            if character not in single:
                value = best[at % window] + unknown
                if top is None or value > top:
                    top, pieces = value, count[at % window] + len(character.encode("utf-8", "surrogatepass"))
            best[(at + 1) % window], count[(at + 1) % window] = top, pieces
        return count[len(word) % window]

    def text(self, text: str) -> int:
        if not text:
            return 0
        known, total = self.known, 0
        for found in WORD.finditer(text.replace(" ", SPACE).removeprefix(SPACE)):
            word = found[1]
            count = known.get(word)
            if count is None:
                count = self.word(SPACE + word)
                if len(word) <= self.short:
                    if len(known) >= self.remember:
                        known.clear()
                    known[word] = count
            total += count
        return total


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id and n_tokens of every document.  Null and empty texts have none; repeated
    rows are counted one by one.  ``vocabulary`` is the path of a SentencePiece file."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = PieceCounter(load_vocabulary(vocabulary))
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"),
                                "n_tokens": [counter.text(t or "") for t in batch["text"]]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(count, "doc_id long, n_tokens long")
