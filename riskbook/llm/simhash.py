"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbook.llm.components import connected_components, local_roots
from riskbook.llm.storage import SharedTables

#: Bits that links may differ in within one block key; bounds a key's distinct fingerprints at 2**16.
FREE_BITS = 16
#: Shingle hashes whose bits are unpacked at a time.
CHUNK = 1 << 15
HASH_SEED = 42


def simhash(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of a text: bit i is 1 if over half the shingle hashes have it.

    Only A-Z are lower-cased and only ASCII white space separates words.  A text
    with fewer words than a shingle is one shingle; without words it is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in zip(starts, ends[size - 1 :].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        octets = hashes[at : at + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def block_masks(max_bits: int) -> list[int]:
    """Signed masks of the bits that a block key keeps.

    The 64 bits are cut into blocks; fingerprints at most ``max_bits`` apart agree
    on all blocks but ``max_bits``, so they share the key of at least one mask.
    """
    width = FREE_BITS // max(1, max_bits)
    blocks = [((1 << min(width, 64 - at)) - 1) << at for at in range(0, 64, width)]
    kept = [~sum(free) & (2**64 - 1) for free in itertools.combinations(blocks, max_bits)]
    return [m - 2**64 if m >= 2**63 else m for m in kept]


def close_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the values of one block key as all pairs within ``max_bits`` would.

    Each value is linked to the smallest it reaches, so a key yields fewer links than values.
    """
    if len(values) == 2:
        a, b = int(values[0]), int(values[1])
        return [(a, b)] if ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits else []
    values = np.sort(values)
    differing = np.bitwise_or.reduce(values ^ values[0])
    bits = [np.int64(1) << np.int64(i) for i in range(64) if (int(differing) >> i) & 1]
    left, right = [], []
    for count in range(1, max_bits + 1):
        for flipped in itertools.combinations(bits, count):
            other = values ^ np.bitwise_or.reduce(np.array(flipped))
            at = np.minimum(np.searchsorted(values, other), len(values) - 1)
            found = np.flatnonzero(values[at] == other)
            left.append(found)
            right.append(at[found])
    if not left:
        return []
    root = local_roots(len(values), np.concatenate(left), np.concatenate(right))
    linked = np.flatnonzero(root != np.arange(len(values)))
    return list(zip(values[linked].tolist(), values[root[linked]].tolist()))


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Returns ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id reachable, for every row of ``docs``.  Null and empty texts have
    fingerprint zero and link like any other; repeated rows are all returned; null
    ids never name a component unless it has no other id.  Other columns of
    ``docs`` are ignored.

    Equal fingerprints are combined first, so copies cost one row per task.  Only
    distinct fingerprints meet in blocks, and a block key leaves 16 bits open: it
    holds at most 65,536 of them at any corpus size.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be between 0 and 3")
    tables = SharedTables(docs.sparkSession)

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    marked = tables.write(docs.select(F.col(id_col).alias("id"), fingerprint(text_col).alias("fp")))
    distinct = tables.write(marked.groupBy("fp").agg(F.min("id").alias("id")))

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def links_of(groups: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in close_links(np.asarray(g), max_bits)] for g in groups])

    masks = F.array(*[F.lit(m).cast("long") for m in block_masks(max_bits)])
    links = (
        distinct.select("fp", F.posexplode(masks).alias("block", "mask"))
        .groupBy("block", F.col("fp").bitwiseAND(F.col("mask")).alias("key"))
        .agg(F.collect_list("fp").alias("fps"))
        .where(F.size("fps") > 1)
        .select(F.explode(links_of("fps")).alias("link"))
        .select("link.a", "link.b")
    )
    roots = connected_components(links, tables)
    rooted = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "id", F.coalesce("root", "fp").alias("root")
    )
    named = rooted.join(rooted.groupBy("root").agg(F.min("id").alias("component_id")), "root").select(
        "fp", "component_id"
    )
    return marked.join(named, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest ``doc_id``.

    Of rows that repeat that id one stays.  Documents without an id are kept, as
    nothing tells them apart from the others of their group.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    chosen = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.where("doc_id is not null").join(chosen, "doc_id", "left_semi")
    return kept.dropDuplicates(["doc_id"]).select(docs.columns).union(docs.where("doc_id is null"))
