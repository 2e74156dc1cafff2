"""SentencePiece BPE encoding and decoding by a search that shares prefixes.

A text is a row of marked words: each space starts a new word and is its first
character. Every distinct word of a batch is encoded once. Sorted, the words
form a trie that is walked depth first: the last piece of each prefix is kept
while words that start with it follow, so each prefix is searched once.

The pieces are those that merging leaves, best score first. Such a row of pieces
is the only one in which merging would leave every two neighbours apart. So the
last piece of a prefix is the one that can follow the last piece of what is
before it. A character without a piece of its own falls back to its UTF-8
bytes, so decoding returns the exact text, spaces and control characters
included.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK = "▁"
# Stands for a mark that the text itself holds: a lone surrogate, which no text can hold.
_OWN_MARK = "\udc00"
# Words remembered by a task between batches.
REMEMBERED = 500_000
# Pairs of neighbours remembered by a task.
PAIRS = 2_000_000
_WORD = re.compile(" +[^ ]*")


class Pieces:
    """The pieces of a BPE model in the order they merge, and the search for the pieces of a word."""

    def __init__(self, model: bytes) -> None:
        self.library = own = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(own.get_piece_size())
        self.bytes_of = [b""] * len(ids)
        self.byte_ids = [0] * 256
        self.texts = [""] * len(ids)
        scores: dict[str, float] = {}
        for i in ids:
            piece = own.id_to_piece(i)
            if own.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes_of[i] = bytes([int(piece[3:5], 16)])
            elif not (own.is_control(i) or own.is_unknown(i) or own.is_unused(i)):
                self.texts[i], scores[piece] = piece, own.get_score(i)
                self.bytes_of[i] = piece.replace(MARK, " ").encode()
        # Marks merge with each other last, so a run of spaces is split apart from the word after it.
        merged = [p for p in scores if len(p) > 1 and p.strip(MARK)]
        spaces = [s for p, s in scores.items() if len(p) > 1 and not p.strip(MARK)]
        if any(MARK in p[1:] for p in merged) or max(spaces, default=-np.inf) >= min((scores[p] for p in merged), default=np.inf):
            raise ValueError("the model has pieces that join words")
        # When each piece is merged; single characters are there from the start.
        self.ranks = {p: i for i, p in enumerate(sorted(merged, key=lambda p: -scores[p]))} | {p: -1 for p in scores if len(p) == 1}
        # Every ending of a piece is listed too, so that a search backwards can stop where no piece goes on.
        self.endings = {p[i:]: -1 for p in self.ranks for i in range(len(p))} | {p: i for i, p in enumerate(self.texts) if p in self.ranks}
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}

    def apart(self, left: str, right: str, before: float = np.inf) -> bool:
        """Whether merging leaves two neighbours apart, up to the merge number ``before``. Undoes their merges, last first."""
        ranks = self.ranks
        while ranks.get(left + right, before) >= before:
            if ranks[left] > ranks[right]:
                before = ranks[left]
                left = self.split(left)[1]
            elif ranks[right] < 0:
                return True
            else:
                before = ranks[right] + 1  # of two equal merges the left one is first
                right = self.split(right)[0]
        return False

    def split(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merge makes this one; none if others always merge before."""
        if piece not in self.halves:
            rank, found = self.ranks[piece], None
            for i in range(1, len(piece)):
                left, right = piece[:i], piece[i:]
                if max(self.ranks.get(left, rank), self.ranks.get(right, rank)) < rank and self.made(left) and self.made(right) and self.apart(left, right, rank):
                    found = left, right
                    break
            self.halves[piece] = found
        return self.halves[piece]

    def made(self, piece: str) -> bool:
        return len(piece) == 1 or self.split(piece) is not None

    def follows(self, left: int, right: int) -> bool:
        """Whether piece ``right`` can come after ``left``, or after no piece (-1)."""
        a, b = self.texts[left], self.texts[right]
        found = self.pairs[left, right] = self.made(b) and (left < 0 or self.apart(a, b))
        return found

    def learn(self, words: Iterable[str]) -> None:
        """Encode distinct words (each after one space) in order, each from where it parts from the one before."""
        endings, pairs = self.endings, self.pairs
        back = [(0, -1)]  # per prefix length: start and id of the last piece
        before = ""
        for spaced in sorted(words):
            word = MARK + spaced[1:]
            shared = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                shared += 1
            del back[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                start, link = end - 1, (end - 1, -1)
                while start >= 0 and (piece := endings.get(word[start:end])) is not None:
                    if piece >= 0:
                        left = back[start][1]
                        fits = pairs.get((left, piece))
                        if fits or fits is None and self.follows(left, piece):
                            link = start, piece
                            break
                    start -= 1
                back.append(link)
            before, ids, end = word, array("i"), len(word)
            while end:
                start, piece = back[end]
                if piece >= 0:
                    ids.append(piece)
                else:
                    own = word[start:end].replace(MARK, " ").replace(_OWN_MARK, MARK).encode()
                    ids.extend([self.byte_ids[b] for b in reversed(own)])
                end = start
            ids.reverse()
            self.known[spaced] = ids.tobytes()

    def learn_spaced(self, words: Iterable[str]) -> None:
        """Encode words after several spaces, when the same words after one space are known."""
        mark = array("i", [self.endings.get(MARK, -1)]).tobytes()
        for spaced in words:
            plain = spaced.lstrip(" ")
            ids, spaces = self.known[" " + plain], len(spaced) - len(plain) - 1
            if ids.startswith(mark):  # the word left its own mark alone
                ids, spaces = ids[len(mark) :], spaces + 1
            # The library puts a mark before a text.
            run = array("i", self.library.encode(" " * (spaces - 1))).tobytes() if spaces > 1 else self.known[" "]
            self.known[spaced] = run + ids

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        split = [_WORD.findall(" " + t.replace(MARK, _OWN_MARK)) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if len(self.pairs) > PAIRS:
            self.pairs.clear()
        new = set(chain.from_iterable(split)) - self.known.keys()
        spaced = {w for w in new if w.startswith("  ")}
        self.learn(({" " + w.lstrip(" ") for w in spaced} | {" "} | new - spaced) - self.known.keys())
        self.learn_spaced(spaced)
        return [np.frombuffer(b"".join([self.known[w] for w in words]), dtype=np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join([self.bytes_of[i] for i in ids.tolist()]).decode()[1:]


def encode_documents(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Add ``ids``, the piece numbers of ``text`` under the model file ``model``.

    A null or empty text has no pieces. All rows and other columns stay; a column
    named ``ids`` is replaced.
    """
    return docs.withColumn("ids", _with_pieces(docs, model, lambda own, t: pa.array(own.encode(t.to_pylist()), pa.list_(pa.int32())), "array<int>")(text))


def decode_documents(docs: DataFrame, model: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that ``ids`` stand for; no pieces or null are an empty text."""

    def run(own: Pieces, column: pa.Array) -> pa.Array:
        return pa.array([own.decode(x.values.to_numpy()) if x.is_valid and len(x) else "" for x in column], pa.string())

    return docs.withColumn("decoded", _with_pieces(docs, model, run, "string")(ids))


def _with_pieces(docs: DataFrame, model: str, function: Callable[[Pieces, pa.Array], pa.Array], kind: str) -> Callable[[str], Column]:
    """An Arrow function that gets the pieces of the model, read once per task."""
    with open(model, "rb") as file:
        held = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Pieces(held.value)
        for column in columns:
            parts = [function(own, column.slice(at, 1000)) for at in range(0, len(column), 1000)]
            yield pa.concat_arrays(parts) if parts else function(own, column)

    run.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, kind)
