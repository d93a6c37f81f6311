"""Removing repeated passages: every byte of a long string that also starts earlier in the corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskbook.llm.storage import SharedTables

#: Bytes of an anchor. Equal strings choose equal anchors, which bring them together.
ANCHOR = 24
#: Contexts that a suffix array covers, on average: under a megabyte.
SHARD_CONTEXTS = 4_000
#: Contexts of one anchor that a suffix array takes: about half a gigabyte at work.
ANCHOR_CONTEXTS = 40_000

_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
_BASE = 0x5851F42D4C957F2D
_power_cache: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    if len(_power_cache.get(base, ())) < n:
        factors = np.full(2 * n, base, np.uint64)
        factors[0] = 1
        _power_cache[base] = np.cumprod(factors)
    return _power_cache[base][:n]


def _extremes(pick, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest (``pick``) of every ``width`` neighbours, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - width + reach], values[width - reach :]) if reach < width else values


def anchors(octets: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text: their positions, hashes, and hashes of all that equal strings may share around them.

    In every string of ``length`` bytes the anchors with the smallest hash are chosen, so
    equal strings have an anchor in common, at the same place.
    """
    none = np.zeros(0, np.int64)
    if len(octets) < length:
        return none, none, none
    words = np.ndarray((len(octets) - 7,), "<u8", octets, strides=(1,)).copy()
    words = (words ^ (words >> np.uint64(29))) * _MIX[0]
    words ^= words >> np.uint64(32)
    grams = words[: len(words) - 16] + words[8 : len(words) - 8] * _MIX[1] + words[16:] * _MIX[2]
    grams ^= grams >> np.uint64(31)
    width = length - ANCHOR + 1
    least = _extremes(np.minimum, grams, width)
    edge = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(_extremes(np.maximum, np.concatenate([edge, least, edge]), width) == grams)
    starts, ends = context(at, len(octets), length)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(_BASE, len(words)))])
    inverse = _powers(pow(_BASE, -1, 2**64), len(words))
    around = (sums[ends - 7] - sums[starts]) * inverse[starts] + (at - starts).astype(np.uint64)
    return at, grams[at].view(np.int64), around.view(np.int64)


def stands_earlier(ids: np.ndarray, ties: np.ndarray, at: np.ndarray, gram: np.ndarray, around: np.ndarray) -> np.ndarray:
    """Whether an equal anchor with equal surroundings stands earlier among these."""
    order = np.lexsort((at, ties, ids, around, gram))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(gram[order]) != 0) | (np.diff(around[order]) != 0)
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    earlier = np.empty(len(order), bool)
    earlier[order] = (ids[order] != ids[first]) | (ties[order] != ties[first]) | (at[order] != at[first])
    return earlier


def context(at: np.ndarray, size: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the bytes that strings of ``length`` with an anchor at ``at`` can cover."""
    return np.maximum(0, at + ANCHOR - length), np.minimum(size, at + length)


def suffix_order(octets: np.ndarray) -> np.ndarray:
    """The suffixes of ``octets`` in order, by their starts.

    Larsson-Sadakane refinement: suffixes are ranked by 8 bytes, then by twice as many at a
    time, each time sorting only groups that are still tied.
    """
    size = len(octets)
    padded = np.concatenate([octets, np.zeros(8, np.uint8)])
    key = np.ndarray((size,), ">u8", padded.tobytes(), strides=(1,)).astype(np.uint64)
    depth = 8
    order = np.argsort(key)
    fresh = np.concatenate([[True], np.diff(key[order]) != 0])
    rank = np.empty(size, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(size), 0))
    tied = np.flatnonzero(~(fresh & np.append(fresh[1:], True)))
    while len(tied):
        members = order[tied]
        ahead = members + depth
        # Of suffixes that end here, the shorter comes first.
        following = np.where(ahead < size, rank[np.minimum(ahead, size - 1)], size - 1 - ahead)
        pair = rank[members] * (size + depth) + following + depth
        inner = np.argsort(pair)
        members, pair = members[inner], pair[inner]
        order[tied] = members
        fresh = np.concatenate([[True], pair[1:] != pair[:-1]])
        rank[members] = np.maximum.accumulate(np.where(fresh, tied, 0))
        tied = tied[~(fresh & np.append(fresh[1:], True))]
        depth *= 2
    return order


def common_prefixes(octets: np.ndarray, order: np.ndarray, begins: np.ndarray, most: int) -> np.ndarray:
    """Bytes, up to ``most``, that each suffix in ``order`` shares with the one before it.

    Kasai's pass: the next suffix of the text shares at most one byte less than this one, so
    few bytes are compared again.  It runs side by side from each of ``begins``.
    """
    size = len(octets)
    # Eight bytes from every place, the first one lowest.
    words = np.ndarray((size + most,), "<u8", np.append(octets, np.zeros(most + 7, np.uint8)).tobytes(), strides=(1,)).copy()
    before = np.full(size, -1)
    before[order[1:]] = order[:-1]
    sizes = np.diff(np.append(begins, size))
    longest = np.argsort(-sizes, kind="stable")
    begins, sizes = begins[longest], sizes[longest]
    running = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
    common = np.zeros(size, np.int64)
    shared = np.zeros(len(begins), np.int64)
    for step, lanes in enumerate(running.tolist()):
        at = begins[:lanes] + step
        other = before[at]
        shared = np.maximum(shared[:lanes] - 1, 0)
        growing = np.flatnonzero(shared < most)
        while len(growing):
            reach = shared[growing]
            unlike = words[at[growing] + reach] ^ words[other[growing] + reach]
            # The lowest bit that differs tells how many bytes are equal.
            equal = np.bitwise_count((unlike & -unlike) - np.uint64(1)) // 8
            shared[growing] = reach + equal
            growing = growing[(equal == 8) & (reach + 8 < most)]
        shared = np.where(other < 0, 0, np.minimum(np.minimum(shared, most), size - np.maximum(at, other)))
        common[at] = shared
    return common[order]


def repeated_spans(contexts: list[bytes], places: np.ndarray, length: int) -> tuple[list[tuple[int, int, int]], np.ndarray, np.ndarray]:
    """Spans (context, start, end) whose strings of ``length`` bytes also start at a smaller place.

    ``places`` numbers the first byte of each context in corpus order.  Also returns
    context and offset of the earliest occurrence of each different string.
    """
    sizes = np.fromiter(map(len, contexts), np.int64, len(contexts))
    begins = np.cumsum(sizes) - sizes
    octets = np.frombuffer(b"".join(contexts), np.uint8)
    order = suffix_order(octets)
    # Neighbours in order that share enough bytes start with the same string.
    string = np.empty(len(octets), np.int64)
    string[order] = np.cumsum(common_prefixes(octets, order, begins, length) < length) - 1
    owner = np.repeat(np.arange(len(contexts)), sizes)
    offset = np.arange(len(octets)) - begins[owner]
    whole = np.flatnonzero(offset + length <= sizes[owner])
    place = places[owner[whole]] + offset[whole]
    earliest = np.full(len(octets), np.iinfo(np.int64).max)
    np.minimum.at(earliest, string[whole], place)
    repeated = place > earliest[string[whole]]
    later, first = whole[repeated], whole[~repeated]
    if not len(later):
        return [], owner[first], offset[first]
    # Starts at most a length apart in one context cover one span.
    cut = np.flatnonzero((np.diff(later) > length) | (np.diff(owner[later]) != 0))
    low, high = later[np.concatenate([[0], cut + 1])], later[np.concatenate([cut, [len(later) - 1]])]
    spans = list(zip(owner[low].tolist(), offset[low].tolist(), (offset[high] + length).tolist()))
    return spans, owner[first], offset[first]


def remove_spans(octets: bytes, spans: list[tuple[int, int]]) -> tuple[list[tuple[int, int]], bytes]:
    """Merge overlapping and touching spans, and cut them out."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    edges = [0, *(x for span in merged for x in span), len(octets)]
    return [tuple(m) for m in merged], b"".join(octets[a:b] for a, b in zip(edges[::2], edges[1::2]))


def deal_contexts(unsettled: DataFrame, size: int, most: int) -> DataFrame:
    """Add ``shard``, so that about ``size`` contexts share one.

    An anchor with more than ``most`` contexts has negative shards of its own, with about
    that many each at most.  Merging them takes a row per string, so smaller anchors stay whole.
    """
    shards = max(1, unsettled.count() // size)
    large = unsettled.groupBy("gram").count().where(F.col("count") > most)
    part = F.pmod(F.xxhash64("id", "tie", "at"), F.ceil(F.col("count") / most))
    own = -1 - F.pmod(F.xxhash64("gram", part), F.lit(2**62))
    return unsettled.join(large, "gram", "left").withColumn("shard", F.when(F.col("count").isNull(), F.pmod("gram", F.lit(shards))).otherwise(own)).drop("count")


def text_tie() -> Column:
    """Tells documents that share an id apart by their text."""
    return F.hash(F.coalesce("text", F.lit("")))


def remove_repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """Cut every byte out of ``text`` that a string of ``length`` bytes covers which also starts earlier.

    Earlier is a smaller ``doc_id`` or, in one document, a smaller position; strings may
    overlap, do not cross documents, and are judged on the input.  Returns ``doc_id``,
    ``n_bytes``, ``spans`` (start and end of each maximal run that was cut out) and
    ``kept`` (the other bytes).  Null texts are empty, null ids come first, documents that
    share an id are ordered by a hash of their text, and rows that repeat both id and
    text are one document returned as often as given.

    Anchors bring equal strings together without comparing documents: where all that
    could be equal around an anchor is, the later ones are repeated as a whole.  Where
    contexts of one anchor differ, as at the ends of a passage, the first of each kind
    goes to a suffix array, which finds the strings that they share.  An anchor with many
    contexts has several suffix arrays; the earliest places of their strings are then merged.
    """
    tables = SharedTables(docs.sparkSession)
    texts = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), text_tie().alias("tie"), F.coalesce("text", F.lit("")).alias("text"))

    def find_anchors(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                found = [anchors(t.as_buffer().to_pybytes() if t.is_valid else b"", length) for t in part.column(2)]
                rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
                at, gram, around = (np.concatenate([f[k] for f in found]) for k in range(3))
                ids, ties = (part.column(k).to_numpy()[rows] for k in range(2))
                later = stands_earlier(ids, ties, at, gram, around)
                columns = [pa.array(c) for c in (ids, ties, at.astype(np.int32), gram, around, later)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "tie", "at", "gram", "around", "later"])

    found = texts.mapInArrow(find_anchors, "id long, tie int, at int, gram long, around long, later boolean")
    # Anchors found to be repeated where they were read need no comparison: they are spread evenly,
    # so that a passage in a third of all documents does not meet in one task.
    dealt = found.withColumn("key", F.when(F.col("later"), F.xxhash64("id", "tie", "at")).otherwise(F.col("gram")))
    kinds = Window.partitionBy("key", "later")
    same = Window.partitionBy("key", "later", "around").orderBy("id", "tie", "at")
    marks = tables.write(
        dealt.withColumn("mixed", F.min("around").over(kinds) != F.max("around").over(kinds))
        .withColumn("repeated", F.col("later") | (F.dense_rank().over(same) > 1))
        .where("repeated or mixed")
        .select("id", "tie", "at", F.when(~F.col("repeated"), F.col("gram")).alias("gram"))
        .distinct()
    )
    unsettled = deal_contexts(marks.where("gram is not null"), SHARD_CONTEXTS, ANCHOR_CONTEXTS)

    def cut_contexts(batches):
        for batch in batches:
            out = []
            for id, tie, text, places in zip(*(batch.column(k) for k in range(4))):
                octets = text.as_buffer().to_pybytes() if len(text.as_py()) else b""
                for place in places.as_py():
                    start, end = context(np.int64(place["at"]), len(octets), length)
                    out.append((place["shard"], id.as_py(), tie.as_py(), int(start), octets[start:end]))
            columns = list(zip(*out)) or [()] * 5
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["shard", "id", "tie", "start", "octets"])

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("tie", "ascending"), ("start", "ascending")]).combine_chunks()
        ids, ties, starts = (table.column(c).to_numpy() for c in ("id", "tie", "start"))
        document = np.cumsum(np.concatenate([[0], (ids[1:] != ids[:-1]) | (ties[1:] != ties[:-1])]))
        contexts = table.column("octets").to_pylist()
        spans, first, offset = repeated_spans(contexts, (document << 36) + starts, length)
        owner, low, high = (np.array(x, np.int64) for x in (zip(*spans) if spans else ((), (), ())))
        found = pa.table({"id": ids[owner], "tie": ties[owner], "start": starts[owner] + low, "end": starts[owner] + high})
        found = found.append_column("string", pa.nulls(len(owner), pa.binary()))
        if table.column("shard")[0].as_py() >= 0:
            return found
        strings = pa.array([contexts[c][o : o + length] for c, o in zip(first.tolist(), offset.tolist())], pa.binary())
        begin = starts[first] + offset
        return pa.concat_tables([found, pa.table({"id": ids[first], "tie": ties[first], "start": begin, "end": begin + length, "string": strings})])

    by_document = unsettled.groupBy("id", "tie").agg(F.collect_list(F.struct("at", "shard")).alias("places"))
    searched = tables.write(
        texts.dropDuplicates(["id", "tie"])
        .join(by_document, ["id", "tie"])
        .select("id", "tie", "text", "places")
        .mapInArrow(cut_contexts, "shard long, id long, tie int, start long, octets binary")
        .groupBy("shard")
        .applyInArrow(search, "id long, tie int, start long, end long, string binary")
        .withColumn("string", F.when(F.col("string").isNotNull(), F.struct(F.xxhash64("string").alias("a"), F.xxhash64(F.lit(1), "string").alias("b"))))
    )
    # Each suffix array names a string once, so a string has no more places here than its anchor has arrays.
    places = F.sort_array(F.collect_set(F.struct("id", "tie", "start", "end")))
    merged = searched.where("string is not null").groupBy("string").agg(places.alias("places")).where(F.size("places") > 1)
    shared = searched.where("string is null").drop("string").union(
        merged.select(F.explode(F.slice("places", 2, F.size("places"))).alias("p")).select("p.*")
    )
    settled = marks.where("gram is null").select(
        "id", "tie", F.greatest(F.col("at") + ANCHOR - length, F.lit(0)).cast("long").alias("start"), (F.col("at") + length).cast("long").alias("end")
    )
    spans = settled.union(shared).groupBy("id", "tie").agg(F.collect_list(F.struct("start", "end")).alias("found"))

    def remove(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                cuts, kept, sizes = [], [], []
                for text, found in zip(part.column(1), part.column(2).to_pylist()):
                    octets = text.as_buffer().to_pybytes() if len(text.as_py()) else b""
                    merged, rest = remove_spans(octets, [(s["start"], min(s["end"], len(octets))) for s in found or ()])
                    cuts.append([{"start": a, "end": b} for a, b in merged])
                    kept.append(rest)
                    sizes.append(len(octets))
                kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(cuts, kind), pa.array(kept, pa.binary())],
                    ["doc_id", "n_bytes", "spans", "kept"],
                )

    return (
        texts.join(spans, ["id", "tie"], "left")
        .select(F.nullif("id", F.lit(-(2**63))).alias("doc_id"), "text", "found")
        .mapInArrow(remove, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
    )
