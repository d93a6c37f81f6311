"""Token packing: documents cut and laid into fixed-length training sequences."""

from __future__ import annotations

import itertools
import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose tokens a Python worker remembers for good: the first it meets, as frequent ones come early.
REMEMBERED_WORDS = 300_000
#: Documents that are encoded at a time.
SLICE = 1_500
#: Documents that are packed together, on average.
GROUP_DOCS = 2048


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    Only for tokenizers whose tokens never span a blank, a line break, or a letter and the
    punctuation mark after it, and do not depend on neighbouring words.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id = Tokenizer.from_str(tokenizer_json), end_id
        self.known: dict[str, int] = {}
        self.ids, self.sizes = np.array([self.end_id], np.int32), np.array([1], np.int32)

    def tokens(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: list[str]) -> None:
        """Encode words that were not seen before and remember them.

        Words of letters alone are encoded many at a time, with a full stop after each:
        its id is in none of them, so it shows where each ends.
        """
        plain, marked = [w for w in words if w.isalpha()], [w for w in words if not w.isalpha()]
        joined = self.tokens([" . ".join([*plain[i : i + 200], ""]) for i in range(0, len(plain), 200)])
        ids = np.fromiter(itertools.chain.from_iterable(joined), np.int32)
        is_stop = ids == self.tokens(["."])[0][0]
        sizes = np.diff(np.flatnonzero(is_stop), prepend=-1) - 1
        apart = self.tokens(marked)
        self.known.update(zip(plain + marked, itertools.count(len(self.sizes))))
        self.ids = np.concatenate([self.ids, ids[~is_stop], np.fromiter(itertools.chain.from_iterable(apart), np.int32)])
        self.sizes = np.concatenate([self.sizes, sizes, np.fromiter(map(len, apart), np.int32)], dtype=np.int32)

    def numbers(self, words: list[str]) -> np.ndarray:
        """The place of each word in :attr:`sizes`; place 0 is the end id."""
        if len(self.known) > 1.5 * REMEMBERED_WORDS:
            self.known = dict(itertools.islice(self.known.items(), REMEMBERED_WORDS))
            self.sizes = self.sizes[: REMEMBERED_WORDS + 1]
            self.ids = self.ids[: self.sizes.sum()].copy()
        new = [w for w in words if w not in self.known]
        if new:
            self.learn(new)
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as little-endian 32-bit integers, with the end id after them.

        A null text counts as empty.
        """
        texts = pc.fill_null(texts, "")
        # The tokenizer lower-cases too, but looks for its special strings before that.
        texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        # Cut off from its marks, a word is the same one wherever it stands in a sentence.
        apart = pc.replace_substring_regex(texts, r"(\pL)([.,;:!?])", r"\1 \2")
        words = pc.split_pattern(pc.replace_substring(apart, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        places = self.numbers(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        ends = words.offsets.to_numpy()[1:] - words.offsets[0].as_py()
        places = np.insert(places, ends, 0)
        sizes = self.sizes[places]
        firsts = np.cumsum(self.sizes, dtype=np.int64) - self.sizes
        upto = np.cumsum(sizes, dtype=np.int64)
        ids = self.ids[np.repeat(firsts[places] - upto + sizes, sizes) + np.arange(upto[-1] if len(upto) else 0)]
        offsets = 4 * np.concatenate([[0], upto[ends + np.arange(len(ends))]])
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids.astype("<i4", copy=False))]
        return pa.Array.from_buffers(pa.binary(), len(texts), buffers)


_encoders: dict[tuple, WordEncoder] = {}


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: largest first, each into the first bin that has room.

    A tournament tree holds the most room below each node, so a bin is found in
    logarithmic time.
    """
    leaves = 1 << max(0, int(len(sizes) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack_sequences(
    docs: DataFrame, tokenizer_json: str, length: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenize whole documents and pack them into sequences of at most ``length`` tokens.

    ``tokenizer_json`` is the tokenizer's definition, as text.  Each document is followed
    by ``end_id``.  Returns one row per piece of a document: ``id_col``, ``start`` (its
    document's tokens before it), ``length``, ``ids``, ``ids_crc32`` (of the ids as
    little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset``
    (its place in the sequence; places have no gaps).  A document's full sequences are
    cut off first; what is left is packed with that of other documents by first-fit
    decreasing.  Random groups of documents are packed on their own, so a group has a
    few megabytes at any corpus size.

    Null and empty texts are one piece with the end id; repeated rows and null ids are
    packed like others; an empty table gives no rows.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    groups = max(1, docs.count() // GROUP_DOCS)
    kind = dict(docs.dtypes)[id_col]

    def tokenize(batches):
        key = (shared.value, end_id)
        if key not in _encoders:
            _encoders[key] = WordEncoder(*key)
        encoder = _encoders[key]
        random = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            for part in (batch.slice(i, SLICE) for i in range(0, batch.num_rows, SLICE)):
                group = pa.array(random.integers(0, groups, part.num_rows), pa.int64())
                columns = [group, part.column(0), encoder.encode(part.column(1))]
                yield pa.RecordBatch.from_arrays(columns, ["group", "id", "ids"])

    def pack(table: pa.Table) -> pa.Table:
        sizes = pc.binary_length(table.column("ids")).to_numpy().astype(np.int64) // 4
        ids = np.frombuffer(b"".join(table.column("ids").to_pylist()), "<i4")
        pieces = -(-sizes // length)
        doc = np.repeat(np.arange(len(sizes)), pieces)
        start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
        size = np.minimum(length, sizes[doc] - start)
        bins, offsets = first_fit_decreasing(size, length)
        cuts = np.concatenate([[0], np.cumsum(size)])
        group = table.column("group")[0].as_py()
        return pa.table(
            {
                id_col: table.column("id").take(pa.array(doc)),
                "start": start,
                "length": size,
                "ids": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids)),
                "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in itertools.pairwise(cuts)], pa.int64()),
                "doc_tokens": sizes[doc],
                "sequence_id": group * 2**32 + bins,
                "offset": offsets,
            }
        )

    return (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(tokenize, f"group long, id {kind}, ids binary")
        .groupBy("group")
        .applyInArrow(
            pack,
            f"`{id_col}` {kind}, start long, length long, ids array<int>, ids_crc32 long, "
            "doc_tokens long, sequence_id long, offset long",
        )
    )
