"""Pack token sequences by hierarchical best fit.

Documents longer than a sequence are cut; full pieces are sequences by
themselves. All other pieces are dealt to groups of bounded size, and each
group packs its own by best fit, longest first. Nearly full bins are done. The
emptier ones go on as items of the next round, where the bins of several groups
meet, until one group is left. After best fit no two bins of a group fit into
one, so a group has at most one bin that is half empty or more: it and the
emptiest others (``CARRIED`` at most) are all that can gain from another round,
and the rest are done too. So no round's group grows with the input.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmill.session import materialize

GROUP = 20_000
FAN_IN = 64
CARRIED = 200
NEARLY_FULL = 0.99

# How the vocabulary's pre-tokenizer splits text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_encoding(model: bytes) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` JSON file, in the library that runs it fastest.
    Ids are the same; the file's added tokens are read as one token each wherever a text holds them."""
    held = json.loads(model)
    vocabulary, added = held["model"]["vocab"], {t["content"]: t["id"] for t in held["added_tokens"]}
    # Byte-level vocabularies write each byte as a printable character: itself, or the next free one from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in added and all(c in byte_of for c in token)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)


def encoder(model: bytes) -> Callable[[str], list[int]]:
    """Token ids of a text. The fast library gives up on very long runs of white space;
    such texts go to the other one, which is only loaded for them."""
    fast = read_encoding(model)
    thorough: list[tokenizers.Tokenizer] = []

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:
            if not thorough:
                thorough.append(tokenizers.Tokenizer.from_buffer(model))
            return thorough[0].encode(text, add_special_tokens=False).ids

    return encode


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of every item and its offset there. Longest first; each goes to the fullest bin it fits."""
    bins, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    rooms: list[int] = []  # distinct free sizes, ascending
    free: dict[int, list[int]] = {}
    count = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        at = bisect_left(rooms, length)
        if at < len(rooms):
            room = rooms[at]
            chosen = free[room].pop()
            if not free[room]:
                del free[room], rooms[at]
        else:
            room, chosen = capacity, count
            count += 1
        bins[i], offsets[i] = chosen, capacity - room
        if left := room - length:
            if left not in free:
                insort(rooms, left)
                free[left] = []
            free[left].append(chosen)
    return bins, offsets


def token_pieces(docs: DataFrame, tokenizer: str, end: int, capacity: int, key: str, text: str) -> DataFrame:
    """``key``, ``piece``, ``start``, ``length``, ``ids_crc32`` and ``ids`` of every
    document's pieces; only its first may be shorter than ``capacity``."""
    with open(tokenizer, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(model.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                for name, said in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = np.array([*encode(said or ""), end], dtype="<u4")
                    cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                    rows += [(name, i, a, b - a, zlib.crc32(ids[a:b].tobytes()), ids[a:b]) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))]
                columns = list(zip(*rows))
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["id", "piece", "start", "length", "ids_crc32", "ids"])

    pieces = docs.select(F.col(key).cast("long"), text).mapInArrow(run, "id long, piece int, start long, length long, ids_crc32 long, ids array<int>")
    return pieces.withColumnRenamed("id", key)


def pack(items: DataFrame, capacity: int) -> DataFrame:
    """``item``, ``sequence_id`` and ``offset`` for items with a unique ``item`` number and a
    ``length`` below ``capacity``."""
    groups = max(1, -(-items.count() // GROUP))
    waiting = items.select("item", "length", F.pmod(F.xxhash64("item"), F.lit(groups)).alias("group"))
    found = None
    while True:
        last = groups == 1

        def fit(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("item").reset_index(drop=True)
            rows["bin"], rows["offset"] = best_fit(rows["length"].to_numpy(), capacity)
            bins = rows.groupby("bin").agg(bin_id=("item", "min"), fill=("length", "sum"))
            emptiest = bins["fill"].rank(method="first") <= CARRIED
            bins["open"] = (bins["fill"] < NEARLY_FULL * capacity) & emptiest & (not last)
            return rows.join(bins, on="bin")[["item", "group", "offset", "bin_id", "fill", "open"]]

        # A bin is named after its smallest item, so that names stay unique in all rounds.
        round_ = materialize(
            waiting.groupBy("group").applyInPandas(fit, "item long, group long, offset long, bin_id long, fill long, open boolean")
        )
        step = round_.select("item", "bin_id", "offset")
        if found is None:
            found = step
        else:
            later = step.select(F.col("item").alias("bin_id"), F.col("bin_id").alias("_next"), F.col("offset").alias("_more"))
            found = found.join(later, "bin_id", "left").select(
                "item", F.coalesce("_next", "bin_id").alias("bin_id"), (F.col("offset") + F.coalesce("_more", F.lit(0))).alias("offset")
            )
        if last:
            return found.withColumnRenamed("bin_id", "sequence_id")
        groups = -(-groups // FAN_IN)
        open_bins = round_.filter("open").groupBy("bin_id").agg(F.first("fill").alias("length"), F.first("group").alias("group"))
        waiting = open_bins.select(F.col("bin_id").alias("item"), "length", F.floor(F.col("group") / FAN_IN).alias("group"))


def pack_documents(docs: DataFrame, tokenizer: str, end: int = 2, capacity: int = 1024, key: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """Pack all documents, each followed by token ``end``, into sequences of ``capacity`` tokens.

    Returns per piece: ``key``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``, and its token ids if ``with_ids``. A null text
    is empty and has the end token only. Repeated rows are packed as often as they
    come. Other columns are ignored.
    """
    columns = [key, "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    pieces = token_pieces(docs, tokenizer, end, capacity, key, text).select(*columns)
    pieces = materialize(pieces.withColumn("item", F.monotonically_increasing_id()))
    packed = pack(pieces.filter(F.col("length") < capacity).select("item", "length"), capacity)
    placed = pieces.join(packed, "item", "left")
    return placed.select(*columns, F.coalesce("sequence_id", "item").alias("sequence_id"), F.coalesce("offset", F.lit(0)).cast("long").alias("offset"))
