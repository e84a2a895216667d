"""Count the tokens of texts under a byte-level byte-pair vocabulary."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters with the Unicode property White_Space.
BLANKS = "\t-\r \x85\xa0  -     　"
#: Merges never cross these pieces: contractions, words, numbers and symbols with one leading blank, runs of blanks.
PIECES = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{BLANKS}\p{{L}}\p{{N}}]+|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]+"
#: Counts of so many different words are kept between texts, in each Python process.
KEPT_WORDS = 1 << 19


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves, all other bytes for
    characters from 256 on, in order.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [byte for byte in range(256) if byte not in plain]
    return {byte: chr(byte) for byte in plain} | {byte: chr(256 + i) for i, byte in enumerate(others)}


class TokenCounter(dict):
    """Number of tokens of a blank followed by the word, for each word asked for."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in content["model"]["merges"])
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.letters = byte_letters()
        special = [regex.escape(token["content"]) for token in content["added_tokens"]]
        self.special = regex.compile("|".join(sorted(special, key=len, reverse=True)) or r"(?!)")
        self.pieces = regex.compile(PIECES)
        self.cut_blanks = regex.compile(rf"[{BLANKS}] (?![^{BLANKS}])")

    def __missing__(self, word: str) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = count = self.of_pieces(" " + word)
        return count

    def of_pieces(self, text: str) -> int:
        """Tokens of a text without special tokens."""
        return sum(self.of_piece(piece) for piece in self.pieces.findall(text))

    def of_piece(self, piece: str) -> int:
        """Bytes of the piece less the merges: the lowest-ranked adjacent pair is merged until none has a rank."""
        symbols = [self.letters[byte] for byte in piece.encode()]
        end, count = len(symbols), len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        rank = self.ranks.get
        heap = [(r, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (r := rank(pair)) is not None]
        heapify(heap)
        while heap:
            _, left, pair = heappop(heap)
            right = after[left]
            if right >= end or (symbols[left], symbols[right]) != pair:
                continue  # a neighbour was merged meanwhile
            symbols[left], symbols[right] = pair[0] + pair[1], ""
            count -= 1
            after[left] = follower = after[right]
            if follower < end:
                before[follower] = left
            for i, j in ((before[left], left), (left, follower)):
                if i >= 0 and j < end and (r := rank((symbols[i], symbols[j]))) is not None:
                    heappush(heap, (r, i, (symbols[i], symbols[j])))
        return count

    def of_text(self, text: str) -> int:
        """Tokens of a whole text, where the vocabulary's special tokens count as one each."""
        count = 0
        for i, part in enumerate(self.special.split(text)):
            count += i > 0
            if self.cut_blanks.search(part):
                count += self.of_pieces(part)
            elif part:
                first, *words = part.split(" ")
                count += self.of_pieces(first) + sum(map(self.__getitem__, words))
        return count


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_count(text: Column, vocabulary: str) -> Column:
    """Number of tokens of each text, without begin or end tokens; a null text has none.

    ``vocabulary`` is the path of a byte-level vocabulary file (JSON) that
    every executor can read. A text is split where merges cannot cross; a
    word's count is kept for the next texts, since words recur.
    """

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(vocabulary)
        for batch in texts:
            yield pd.Series([counter.of_text(text) if text else 0 for text in batch], dtype="int64")

    return count(text)
