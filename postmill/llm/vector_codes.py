"""Compress vectors to one byte per part: the number of the nearest codebook entry.

A vector's components become whole numbers, and the vector is cut into equal
parts, each with a codebook of its own. Entries are searched through a geometric
tree: a node's split points each own the entries nearest to them and know how
near and how far these lie from every split point of the node. By the triangle
inequality the distances from a query to the split points then rule out whole
subtrees. Only what is certainly farther than the best entry so far is ruled
out, with room for rounding; distances themselves are compared as whole numbers,
so that ties go to the lower entry exactly.

Codebooks are small and of fixed size. Spark adds up the parts of all vectors
per entry; the driver only sees these sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Whole components beyond this are held at it, so that squared distances fit 64 bits.
LARGEST = 1 << 27
FANOUT = 8
SLACK = 1e-9


class EntryTree:
    """Exact nearest entries by eliminating subtrees; see the module's description."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None) -> None:
        numbers = np.arange(len(entries)) if numbers is None else numbers
        chosen = self._spread(entries) if len(entries) > FANOUT else np.arange(len(entries))
        self.points, self.numbers = entries[chosen], numbers[chosen]
        self.children: list[EntryTree | None] = []
        rest = np.setdiff1d(np.arange(len(entries)), chosen)
        if not len(rest):
            return
        between = np.sqrt(_squares(self.points, entries))  # split point by entry
        owner = between[:, rest].argmin(axis=0)
        self.low, self.high = np.full((2, len(chosen), len(chosen)), np.inf)
        for j in range(len(chosen)):
            own = rest[owner == j]
            self.children.append(EntryTree(entries[own], numbers[own]) if len(own) else None)
            if len(own):
                self.low[:, j], self.high[:, j] = between[:, own].min(axis=1), between[:, own].max(axis=1)

    @staticmethod
    def _spread(entries: np.ndarray) -> np.ndarray:
        """Split points far from each other, in ascending order."""
        chosen = [0]
        away = _squares(entries[:1], entries)[0]
        for _ in range(FANOUT - 1):
            chosen.append(int(np.where(np.isin(np.arange(len(entries)), chosen), -1, away).argmax()))
            away = np.minimum(away, _squares(entries[chosen[-1:]], entries)[0])
        return np.sort(np.array(chosen))

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each query's nearest entry, the lower one of a tie, and the squared distance."""
        best = np.full(len(queries), np.iinfo(np.int64).max)
        number = np.zeros(len(queries), dtype=np.int64)
        self._visit(queries, np.arange(len(queries)), best, number)
        return number, best

    def _visit(self, queries: np.ndarray, rows: np.ndarray, best: np.ndarray, number: np.ndarray) -> None:
        squares = _squares(queries[rows], self.points)
        first = squares.argmin(axis=1)  # the lowest number among equals: points are in order
        found, name = squares[np.arange(len(rows)), first], self.numbers[first]
        better = (found < best[rows]) | ((found == best[rows]) & (name < number[rows]))
        best[rows[better]], number[rows[better]] = found[better], name[better]
        if not self.children:
            return
        away = np.sqrt(squares)
        # The subtree of the nearest split point first: it lowers the bar for all others.
        for nearest in (True, False):
            for j, child in enumerate(self.children):
                if child is None:
                    continue
                reach = np.sqrt(best[rows])[:, None]
                room = SLACK * (away + reach + 1)
                near = ((away - reach <= self.high[:, j] + room) & (away + reach >= self.low[:, j] - room)).all(axis=1)
                near &= (first == j) == nearest
                if near.any():
                    child._visit(queries, rows[near], best, number)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of whole-number points, every one of ``a`` to every one of ``b``."""
    out = np.zeros((len(a), len(b)), dtype=np.int64)
    for i in range(a.shape[1]):
        out += (a[:, i, None] - b[None, :, i]) ** 2
    return out


@dataclass
class Codebooks:
    """Entries of every part: an array (part, entry, component) of whole numbers."""

    entries: np.ndarray
    trees: list[EntryTree] = field(init=False)

    def __post_init__(self) -> None:
        self.trees = [EntryTree(own) for own in self.entries]

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry number and squared distance, both (vector, part), of whole-number vectors."""
        count = len(self.entries)
        found = [tree.nearest(part) for tree, part in zip(self.trees, np.split(vectors, count, axis=1))]
        return np.stack([n for n, _ in found], axis=1), np.stack([d for _, d in found], axis=1)

    def digest(self) -> str:
        """SHA-256 of all components as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def usable(vector: str | Column, length: int | None = None) -> Column:
    """Vectors without null or non-finite components, of ``length`` if given."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
    return F.coalesce(whole if length is None else whole & (F.size(vector) == length), F.lit(False))


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """``floor(256 * x)`` of every component of usable vectors of equal length."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * SCALE).clip(-LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), -1)


def _sums(vectors: DataFrame, codebooks: Codebooks) -> np.ndarray:
    """Per part, entry and component the sum over the parts assigned there; last, their count."""
    parts, entries, width = codebooks.entries.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, width + 1), dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                rows = whole_numbers(batch.column(0).slice(at, 4096))
                cells = codebooks.assign(rows)[0] + np.arange(parts) * entries
                own = np.concatenate([rows.reshape(len(rows), parts, width), np.ones((len(rows), parts, 1), np.int64)], axis=2)
                np.add.at(total, cells.ravel(), own.reshape(-1, width + 1))
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total.ravel()[cell])], ["cell", "total"])

    found = vectors.mapInArrow(run, "cell long, total long").groupBy("cell").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total"))
    out = np.zeros(parts * entries * (width + 1), dtype=object)
    for cell, total in found.collect():  # one row per component of the codebooks at most
        out[cell] = int(total)
    return out.reshape(parts, entries, width + 1)


def train_codebooks(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> Codebooks | None:
    """Codebooks learned from all usable vectors; None if there is none.

    They start as the parts of the 64 vectors with the smallest keys (nulls
    last, ties by vector) and move twice to the mean, rounded down, of the parts
    nearest to them; an entry without parts stays. Vectors that differ in length
    from the first one are left out. Its length must be a multiple of the number
    of parts.
    """
    kept = vectors.select(F.col(key).alias("_key"), F.col(vector).alias("vector")).filter(usable("vector"))
    first = kept.orderBy(F.col("_key").asc_nulls_last(), "vector").limit(ENTRIES).collect()
    if not first:
        return None
    length = len(first[0].vector)
    if length % PARTS:
        raise ValueError(f"vectors of {length} components can't be cut into {PARTS} equal parts")
    start = whole_numbers(pa.array([r.vector for r in first if len(r.vector) == length], pa.list_(pa.float64())))
    codebooks = Codebooks(start.reshape(len(start), PARTS, -1).transpose(1, 0, 2))
    same = kept.filter(F.size("vector") == length).select("vector")
    for _ in range(ROUNDS):
        sums = _sums(same, codebooks)
        entries = codebooks.entries.copy()
        used = sums[:, :, -1] > 0
        entries[used] = (sums[used][:, :-1] // sums[used][:, -1:]).astype(np.int64)
        codebooks = Codebooks(entries)
    return codebooks


def compress_vectors(vectors: DataFrame, codebooks: Codebooks, vector: str = "embedding") -> DataFrame:
    """Usable vectors with their ``code`` (one byte per part) and ``error``, the squared
    distance to the entries it stands for, in units of the whole components.

    Null vectors, vectors with null or non-finite components and those of another
    length are dropped. Other columns stay; ones named like the new ones are replaced.
    """
    parts, _, width = codebooks.entries.shape

    def run(rows: pa.Array) -> pa.Array:
        codes, errors = [], []
        for at in range(0, len(rows), 4096):
            number, square = codebooks.assign(whole_numbers(rows.slice(at, 4096)))
            codes += [row.tobytes() for row in number.astype(np.uint8)]
            errors.append(square.sum(axis=1))
        return pa.StructArray.from_arrays([pa.array(codes, pa.binary()), pa.array(np.concatenate([np.empty(0, np.int64), *errors]))], ["code", "error"])

    kept = vectors.drop("code", "error").filter(usable(vector, parts * width))
    row = F.struct(*kept.columns).alias("row")  # keeps any names apart from those used here
    coded = kept.select(row, F.arrow_udf(run, "code binary, error long")(vector).alias("coded"))
    return coded.select("row.*", "coded.*")


def decompress(codes: np.ndarray, codebooks: Codebooks) -> np.ndarray:
    """The vectors that codes (vector, part) stand for."""
    return (codebooks.entries[np.arange(len(codebooks.entries)), codes].reshape(len(codes), -1) + 0.5) / SCALE
