"""Bottom-k fingerprints of documents.

A fingerprint keeps the ``k`` smallest hashes of a text's 5-word shingles. The
``k`` smallest of two fingerprints together are the fingerprint of both texts'
shingles, so parts can be sketched apart and merged. From fingerprints alone
one can estimate how much two texts share and how many distinct shingles a text
has. With ``k`` = 128 the standard error of a resemblance is at most 0.045.

A fingerprint is text: the base64 form of its hashes, six bytes each, ascending.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postmill.llm.textscan import parts, shingles

K = 128
_BITS = 48


def bottom(values: np.ndarray, k: int = K) -> np.ndarray:
    """The ``k`` smallest distinct hashes."""
    if len(values) > 8 * k:
        # All but the lowest hashes of a long text can go before sorting; repeats may call for more.
        low = values[values <= np.partition(values, 4 * k)[4 * k]]
        found = np.unique(low)
        if len(found) >= k:
            return found[:k]
    return np.unique(values)[:k]


def merge(*sketches: np.ndarray, k: int = K) -> np.ndarray:
    """The fingerprint of all parts together."""
    return bottom(np.concatenate(sketches), k)


def to_text(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(fingerprint), dtype=np.uint8).reshape(-1, 6)
    return np.pad(raw, ((0, 0), (2, 0))).reshape(-1).view(">u8").astype(np.uint64)


def resemblance(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated Jaccard similarity; two empty texts are alike."""
    both = merge(a, b, k=k)
    if not len(both):
        return 1.0
    return float(np.isin(both, a, assume_unique=True).astype(int) @ np.isin(both, b, assume_unique=True).astype(int)) / len(both)


def distinct_shingles(sketch: np.ndarray, k: int = K) -> float:
    """Estimated number of distinct shingles; exact below ``k``."""
    return float(len(sketch)) if len(sketch) < k else (k - 1) * 2.0**_BITS / float(sketch[-1])


def containment(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated share of ``a``'s shingles that ``b`` holds too."""
    if not len(a):
        return 1.0
    alike = resemblance(a, b, k)
    shared = alike / (1 + alike) * (distinct_shingles(a, k) + distinct_shingles(b, k))
    return min(1.0, shared / distinct_shingles(a, k))


def sketches(column: pa.Array, k: int = K) -> list[np.ndarray]:
    """The fingerprint of every text of a column."""
    values, bounds = shingles(column)
    values >>= np.uint64(64 - _BITS)
    return [bottom(values[a:b], k) for a, b in zip(bounds[:-1], bounds[1:])]


def fingerprint_documents(docs: DataFrame, text: str, others: Sequence[str] = (), k: int = K) -> DataFrame:
    """Add ``<column>_fingerprint`` for ``text`` and every column of ``others``,
    and ``<other>_likeness``, the estimated resemblance of each of these to ``text``.

    The text columns themselves are dropped and columns of the added names replaced;
    all other columns stay. A null text
    is an empty one; an empty or wordless text has an empty fingerprint, which is
    like another empty one (1.0) and unlike the rest (0.0).
    """
    columns = [text, *others]
    made = [f"{c}_fingerprint string" for c in columns] + [f"{c}_likeness double" for c in others]
    kept = [c for c in docs.columns if c not in (*columns, *(m.split()[0] for m in made))]
    types = dict(docs.dtypes)
    schema = ", ".join([*(f"`{c}` {types[c]}" for c in kept), *made])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, batch.schema.get_field_index(text)):
                first, *rest = [sketches(part.column(c), k) for c in columns]
                arrays = [part.column(c) for c in kept]
                arrays += [pa.array([to_text(s) for s in x], pa.string()) for x in (first, *rest)]
                arrays += [pa.array([resemblance(a, b, k) for a, b in zip(first, x)], pa.float64()) for x in rest]
                yield pa.RecordBatch.from_arrays(arrays, [*kept, *(m.split()[0] for m in made)])

    return docs.mapInArrow(run, schema)
