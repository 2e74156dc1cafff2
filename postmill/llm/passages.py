"""Remove every passage that occurs more than once, by sorting suffixes bucket by bucket.

A byte goes if some ``length``-byte string that covers it also starts anywhere
else in the corpus. Comparing all suffixes at once would need the whole corpus
in one place, so suffixes are put into buckets that any two equal strings share:

1. Every ``length``-byte string is led by its smallest ``length // 5``-byte piece (by
   hash, leftmost first), its anchor. Equal strings have equal anchors in equal
   places, so an anchor with the text on one side of it is a bucket, and one that
   occurs once holds no repeat. Most text ends here, having cost a row or two per anchor.
2. Only buckets with a repeat get the text around their anchors. They are sorted
   apart from each other, a bounded number of rows at a time. A cover sample of
   positions, every ``step`` bytes from the anchor, is ranked first. Strings then
   compare by 64-bit hashes of the few bytes around the samples and by the rank there,
   so long equal passages are never compared byte by byte.
3. Strings of equal rank are repeats; their documents lose the bytes they cover.

A passage that very many texts share, each with other text around it, makes a
bucket that grows with the corpus. The strings of such a large bucket are not
ranked: their 64-bit hashes are counted, a sum that every task can start on its own.

Equal texts collapse to one with a weight before step 2. Texts are told apart by
a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmill.llm.textscan import BYTE_CODES, mix, prefix_sums, text_bytes
from postmill.session import materialize

# Rows of whole buckets that are ranked together.
ROWS = 4096
# Stretches of the largest bucket that one task ranks; that takes about 4 KB for each.
LARGE = 1 << 14
_PLACE_BITS = 21
_SPAN = (1 << _PLACE_BITS) - 1024


def anchors(raw: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of one text: their hashes, the places of their anchors, and the first string start in each.

    Strings with more text before their anchor than after it share the half
    before, the others the half after; so the bucket's hash covers that half too,
    and a short common line with different neighbours makes no common bucket.
    String starts from ``firsts[i]`` up to ``firsts[i + 1]`` belong to bucket ``i``.
    """
    gram, starts = length // 5, len(raw) - length + 1
    side = (length - gram) // 2
    hashes, places, firsts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    width = length - gram + 1
    for low in range(0, starts, _SPAN - length):
        part = raw[low : low + _SPAN]
        many = len(part) - length + 1
        if many <= 0:
            break
        sums, down = prefix_sums(BYTE_CODES[part])
        grams = mix((sums[gram:] - sums[:-gram]) * down[: len(part) - gram + 1])
        # Order by hash, then by place; the low bits hold the place.
        order = (grams & ~np.uint64((1 << _PLACE_BITS) - 1)) | np.arange(len(grams), dtype=np.uint64)
        blocks = np.full(-(-len(order) // width) * width, np.iinfo(np.uint64).max)
        blocks[: len(order)] = order
        blocks = blocks.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
        back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
        least = np.minimum(back[:many], ahead[width - 1 : width - 1 + many])
        led = (least & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
        left = np.arange(many) <= led - side
        first = np.flatnonzero(np.concatenate([[True], (led[1:] != led[:-1]) | (left[1:] != left[:-1])]))
        at, left = led[first], left[first]
        begin = np.where(left, at - side, at)
        hashes.append(mix((sums[begin + gram + side] - sums[begin]) * down[begin] + left.astype(np.uint64)))
        places.append(at + low)
        firsts.append(first + low)
    return np.concatenate(hashes), np.concatenate(places), np.concatenate(firsts)


def anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    """(``bucket``, ``id``) for every anchor of every text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = text_bytes(batch.column(1))
            found = [anchors(raw[a:b], length)[0] for a, b in zip(offsets[:-1], offsets[1:])]
            ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(x) for x in found])
            hashes = np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(ids, pa.int64())], ["bucket", "id"])

    return docs.select("_id", "_text").mapInArrow(run, "bucket long, id long")


def among(values: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``chosen``."""
    if not len(chosen):
        return np.zeros(len(values), dtype=bool)
    return chosen[np.minimum(np.searchsorted(chosen, values), len(chosen) - 1)] == values


def large_buckets(docs: DataFrame, suspected: np.ndarray, length: int) -> np.ndarray:
    """Those of the buckets ``suspected`` (sorted) that have more than ``LARGE`` stretches, equal ones of a batch taken as one."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = text_bytes(batch.column(0))
            seen = set()
            for low, high in zip(offsets[:-1], offsets[1:]):
                own = raw[low:high]
                hashes, _, firsts = anchors(own, length)
                hashes, ends = hashes.view(np.int64), np.append(firsts[1:], len(own) - length + 1)
                hit = among(hashes, suspected)
                seen.update((h, hash(own[a : b + length - 1].tobytes())) for h, a, b in zip(hashes[hit].tolist(), firsts[hit].tolist(), ends[hit].tolist()))
            buckets, counts = np.unique(np.array([h for h, _ in seen], dtype=np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(counts)], ["bucket", "n"])

    counts = docs.select("_text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    return np.array(sorted(r.bucket for r in counts.filter(F.col("n") > LARGE).collect()), dtype=np.int64)


def stretches(texts: DataFrame, length: int, large: np.ndarray) -> DataFrame:
    """The text of each of the ``buckets`` but the ``large`` ones. ``lead``: from its first string to the anchor.

    Equal stretches of one batch are one row with all their places, so a line
    that is repeated all over costs little.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = text_bytes(batch.column(1))
            rows: dict[tuple, list] = {}
            for i, (name, copies) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist())):
                own = raw[offsets[i] : offsets[i + 1]]
                wanted = batch.column(3)[i].values.to_numpy(zero_copy_only=False)
                hashes, places, firsts = anchors(own, length)
                hashes = hashes.view(np.int64)
                ends = np.append(firsts[1:], len(own) - length + 1)
                for j in np.flatnonzero(np.isin(hashes, wanted) & ~among(hashes, large)).tolist():
                    a, b = int(firsts[j]), int(ends[j])
                    held = rows.setdefault((int(hashes[j]), int(places[j]) - a, own[a : b + length - 1].tobytes()), [0, [], []])
                    held[0] += copies
                    held[1].append(name)
                    held[2].append(a)
            if rows:
                columns = [*zip(*rows), *zip(*rows.values())]
                types = [pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], ["bucket", "lead", "bytes", "copies", "ids", "starts"]
                )

    return texts.mapInArrow(run, "bucket long, lead int, bytes binary, copies long, ids array<long>, starts array<long>")


def repeated_strings(buckets: np.ndarray, leads: np.ndarray, texts: list[bytes], copies: np.ndarray, length: int) -> np.ndarray:
    """Which strings of whole buckets occur more than once.

    Returns a table with a row per stretch and a column per place, counted from
    ``length - length // 5`` bytes before the anchor; stretches are aligned by it.
    """
    step = length // 5
    width = length - step  # the anchor's column
    table = np.zeros((len(texts), width + length), dtype=np.uint8)
    lows = width - leads
    for i, text in enumerate(texts):
        table[i, lows[i] : lows[i] + len(text)] = np.frombuffer(text, dtype=np.uint8)
    ends = lows + np.array([len(t) for t in texts]) - length + 1
    # The cover sample: ranks of the ``steps`` blocks that follow each sampled column.
    steps = length // step - 1
    blocks = [
        np.unique(np.ascontiguousarray(table[:, at : at + step]).view(f"V{step}").reshape(-1), return_inverse=True)[1]
        for at in range(0, table.shape[1] - step + 1, step)
    ]
    ranks = []
    for at in range(len(blocks) - steps + 1):
        rank = blocks[at]
        for block in blocks[at + 1 : at + steps]:
            rank = np.unique(rank * len(texts) + block, return_inverse=True)[1]
        ranks.append(rank)
    sums, down = np.zeros((len(texts), table.shape[1] + 1), dtype=np.uint64), prefix_sums(np.zeros(table.shape[1], np.uint64))[1]
    for i in range(len(texts)):
        sums[i] = prefix_sums(BYTE_CODES[table[i]])[0]
    piece = lambda a, b: (sums[:, b] - sums[:, a]) * down[a]
    bucket = mix(buckets.view(np.uint64))
    out = np.zeros((len(texts), width + 1), dtype=bool)
    for column in range(width + 1):
        rows = np.flatnonzero((lows <= column) & (column < ends))
        sample = -(-column // step)
        first, last = sample * step, (sample + steps) * step
        rank = ranks[sample].astype(np.uint64)
        keys = mix(mix(mix(piece(column, first)) + piece(last, column + length)) + rank + bucket)[rows]
        _, same = np.unique(keys, return_inverse=True)
        out[rows, column] = np.bincount(same, weights=copies[rows])[same] > 1
    return out


def _runs_of_repeats(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """From stretches sorted by bucket: (``id``, ``start``, ``end``) of the bytes that repeats cover."""

    def solve(table: pa.Table) -> pa.RecordBatch:
        leads = table["lead"].to_numpy()
        hit = repeated_strings(table["bucket"].to_numpy(), leads, table["bytes"].to_pylist(), table["copies"].to_numpy(), length)
        edges = np.diff(np.pad(hit, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (rows, a), b = np.nonzero(edges == 1), np.nonzero(edges == -1)[1]
        shift = leads[rows] - (length - length // 5)
        places = table.select(["ids", "starts"]).take(pa.array(rows))
        ids, starts = (pa.concat_arrays([x.flatten() for x in places[c].chunks] or [pa.array([], pa.int64())]).to_numpy() for c in ("ids", "starts"))
        times = pc.list_value_length(places["ids"]).to_numpy()
        a, b = np.repeat(a + shift, times) + starts, np.repeat(b + shift + length - 1, times) + starts
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(a), pa.array(b)], ["id", "start", "end"])

    held: list[pa.Table] = []
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        if sum(t.num_rows for t in held) < ROWS:
            continue
        table = pa.concat_tables(held)
        buckets = table["bucket"].to_numpy()
        whole = int(np.searchsorted(buckets, buckets[-1]))  # the last bucket may go on
        at = 0
        while at < whole:
            to = min(whole, at + ROWS)
            to = whole if to == whole else max(int(np.searchsorted(buckets, buckets[to])), int(np.searchsorted(buckets, buckets[at], side="right")))
            yield solve(table.slice(at, to - at))
            at = to
        held = [table.slice(whole)]
    if sum(t.num_rows for t in held):
        yield solve(pa.concat_tables(held))


def hashed_strings(docs: DataFrame, large: np.ndarray, length: int) -> DataFrame:
    """The hashes of all strings in the buckets ``large`` (sorted), in a row per text and anchor.

    ``start`` is the place of the first string; the others follow byte by byte.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = text_bytes(batch.column(1))
            names, rows, copies = np.unique(batch.column(0).to_numpy(), return_index=True, return_counts=True)
            for name, i, times in zip(names.tolist(), rows.tolist(), copies.tolist()):
                own = raw[offsets[i] : offsets[i + 1]]
                hashes, _, firsts = anchors(own, length)
                hashes, ends = hashes.view(np.int64), np.append(firsts[1:], len(own) - length + 1)
                hit = np.flatnonzero(among(hashes, large))
                found = []
                for a, b in zip(firsts[hit].tolist(), ends[hit].tolist()):
                    sums, down = prefix_sums(BYTE_CODES[own[a : b + length - 1]])
                    found.append(mix((sums[length:] - sums[:-length]) * down[: b - a]).view(np.int64))
                if found:
                    columns = [pa.array(np.full(len(hit), name)), pa.array(firsts[hit]), pa.array(found, pa.list_(pa.int64())), pa.array(np.full(len(hit), times))]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "start", "strings", "copies"])

    rows = docs.select("_id", "_text").mapInArrow(run, "id long, start long, strings array<long>, copies long")
    return rows.groupBy("id", "start").agg(F.first("strings").alias("strings"), F.sum("copies").alias("copies"))


def counted_repeats(docs: DataFrame, large: np.ndarray, length: int) -> DataFrame:
    """(``id``, ``start``, ``end``) of every string in the buckets ``large`` that occurs more than once."""
    held = materialize(hashed_strings(docs, large, length))
    strings = held.select("id", "start", "copies", F.posexplode("strings").alias("_at", "string"))
    often = materialize(strings.groupBy("string").agg(F.sum("copies").alias("_n")).filter("_n > 1").select("string"))
    start = F.col("start") + F.col("_at")
    return strings.join(often, "string", "left_semi").select("id", start.alias("start"), (start + length).alias("end"))


def _merged(spans: pa.Array) -> pa.Array:
    """Maximal runs of overlapping or touching spans, per row."""
    out = []
    for row in spans:
        a, b = np.sort(row.values.field("start").to_numpy()), np.sort(row.values.field("end").to_numpy())
        new = np.flatnonzero(np.concatenate([[True], a[1:] > b[:-1]]))
        out.append([{"start": x, "end": y} for x, y in zip(a[new].tolist(), b[np.append(new[1:] - 1, len(b) - 1)].tolist())])
    return pa.array(out, spans.type)


def find_repeats(docs: DataFrame, text: str = "text", length: int = 200) -> DataFrame:
    """Add ``repeats``: the maximal byte ranges (``start``, ``end``) of each text covered by
    ``length``-byte strings that also start anywhere else, in this or another row.

    Ranges count UTF-8 bytes and may cut a character. A null, empty or short text
    has none, nor has a text without repeats. All rows and other columns stay; a
    column named ``repeats`` is replaced.
    """
    spans_type = "array<struct<start:bigint,end:bigint>>"
    named = docs.drop("repeats").withColumn("_id", F.xxhash64(text))
    long = named.filter(F.octet_length(text) >= length).select("_id", F.col(text).alias("_text"))
    seen = materialize(anchor_rows(long, length))
    # Counts add up before they are shuffled, so no task gets all rows of a bucket.
    often = seen.groupBy("bucket").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    many = F.when(F.col("_n") > LARGE, F.col("bucket"))
    shared = materialize(seen.join(often, "bucket").groupBy("id").agg(F.collect_set("bucket").alias("buckets"), F.collect_set(many).alias("many")))
    large = np.array(sorted(r[0] for r in shared.select(F.explode("many")).distinct().collect()), dtype=np.int64)
    if len(large):
        large = large_buckets(long, large, length)
    buckets = shared.select(F.col("id").alias("_id"), "buckets")
    texts = long.groupBy("_id").agg(F.first("_text").alias("_text"), F.count(F.lit(1)).alias("copies"))
    found = stretches(texts.join(buckets, "_id"), length, large).repartition("bucket").sortWithinPartitions("bucket")
    runs = found.mapInArrow(lambda batches: _runs_of_repeats(batches, length), "id long, start long, end long")
    if len(large):
        runs = runs.union(counted_repeats(long, large, length))
    merge = F.arrow_udf(_merged, spans_type)
    spans = runs.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("_spans")).select(F.col("id").alias("_id"), merge("_spans").alias("repeats"))
    joined = named.join(materialize(spans), "_id", "left").drop("_id")
    return joined.withColumn("repeats", F.coalesce("repeats", F.array().cast(spans_type)))


def kept_bytes(text: str, repeats: str = "repeats") -> Column:
    """The bytes of a text outside its repeats, joined."""
    raw = F.encode(F.coalesce(text, F.lit("")), "UTF-8")
    ends = F.concat(F.col(repeats)["start"], F.array(F.octet_length(raw).cast("long")))
    starts = F.concat(F.array(F.lit(0).cast("long")), F.col(repeats)["end"])
    gaps = F.zip_with(starts, ends, lambda a, b: F.substring(raw, (a + 1).cast("int"), (b - a).cast("int")))
    return F.aggregate(gaps, F.lit(b""), lambda whole, part: F.concat(whole, part))


def kept_text(text: str, repeats: str = "repeats") -> Column:
    """The text outside its repeats; characters that a cut splits go too.

    It is decoded once, also where a filter on it follows. Spark would copy a
    deterministic function into the filter, and each task would need two Python workers.
    """
    whole = F.arrow_udf(lambda raw: pa.array([r.as_py().decode("utf-8", "ignore") for r in raw], pa.string()), "string")
    return F.when(F.size(repeats) > 0, whole.asNondeterministic()(kept_bytes(text, repeats))).otherwise(F.col(text))
