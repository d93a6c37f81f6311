"""Document fingerprints from prefix polynomial hashes."""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The Mersenne prime 2**31 - 1: products of two residues fit in 64 bits.
PRIME = np.uint64(2**31 - 1)
#: Two independent bases; their hashes together have 62 bits.
BASES = (911_382_323, 972_663_749)
#: Code points in a sketched span, and spans that a sketch keeps.
SPAN, KEPT = 24, 64

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo the prime for i below ``n``; kept and grown per Python worker."""
    have = _powers.get(base, np.ones(1, np.uint64))
    while len(have) < n:
        step = np.uint64(int(have[-1]) * base % int(PRIME))
        have = np.concatenate([have, have * step % PRIME])
    _powers[base] = have
    return have[:n]


class PrefixHashes:
    """Prefix hashes of one text, one array per base.

    Entry i hashes the first i code points, so two entries give any span's hash
    without reading the span again.
    """

    def __init__(self, text: str, bases=BASES):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.length = len(codes)
        self.sums = {}
        for base in bases:
            sums = np.zeros(len(codes) + 1, np.uint64)
            # Terms stay below 2**31, so a sum over 2**32 code points still fits.
            np.cumsum(codes * powers(base, len(codes)) % PRIME, out=sums[1:])
            self.sums[base] = sums % PRIME

    def spans(self, base: int, size: int) -> np.ndarray:
        """Hashes of all spans of ``size`` code points, the same wherever a span stands."""
        sums, n = self.sums[base], self.length - size + 1
        inverse = powers(pow(base, -1, int(PRIME)), n)
        return (sums[size:] + PRIME - sums[:n]) % PRIME * inverse % PRIME

    def same(self, start: int, other: PrefixHashes, other_start: int, size: int) -> bool:
        """Whether two spans are equal, up to a hash collision."""
        p = int(PRIME)
        for base, sums in self.sums.items():
            mine = int(sums[start + size]) - int(sums[start])
            theirs = int(other.sums[base][other_start + size]) - int(other.sums[base][other_start])
            shift = int(powers(base, max(start, other_start) + 1)[other_start])
            other_shift = int(powers(base, max(start, other_start) + 1)[start])
            if (mine * shift - theirs * other_shift) % p:
                return False
        return True

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Length of the longest equal spans from both starts on, by binary search."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.same(start, other, other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low


def fingerprint(text: str | None) -> str:
    """Length, whole-text hash and a sketch: the smallest distinct span hashes, all in hex.

    A null text counts as empty.  A text shorter than a span is its own only span.
    """
    hashes = PrefixHashes(text or "")
    if not hashes.length:
        return "0-0-"
    whole = 0
    for sums in hashes.sums.values():
        whole = whole << 31 | int(sums[-1])
    found = hashes.spans(BASES[0], min(SPAN, hashes.length))
    limit = int(PRIME) * 4 * KEPT // len(found)
    low = np.unique(found[found <= np.uint64(limit)])
    if len(low) < KEPT and limit < int(PRIME):
        low = np.unique(found)
    return f"{hashes.length:x}-{whole:016x}-" + "".join(f"{h:08x}" for h in low[:KEPT].tolist())


def likeness(a: str, b: str) -> float:
    """Estimated share of spans that two fingerprinted texts have in common (Dice), 1 for equal texts."""
    if a == b:
        return 1.0
    x, y = ({s[i : i + 8] for i in range(0, len(s), 8)} for s in (a.rsplit("-", 1)[1], b.rsplit("-", 1)[1]))
    union = sorted(x | y)[:KEPT]
    if not union:
        return 0.0
    shared = sum(h in x and h in y for h in union) / len(union)
    return 2 * shared / (1 + shared)


@functools.lru_cache(maxsize=4)
def recent_fingerprint(text: str) -> str:
    """:func:`fingerprint` of a text that is likely to come again at once, as the next text becomes the text."""
    return fingerprint(text)


@F.pandas_udf(T.StringType())
def text_fingerprint(texts: pd.Series) -> pd.Series:
    """Column form of :func:`fingerprint`."""
    return pd.Series([fingerprint(t) for t in texts], dtype="object")


def compare_versions(texts: DataFrame) -> DataFrame:
    """Fingerprint each text and its edited version, and compare them.

    ``texts`` has ``text``, ``edited`` and ``next_text``.  They are replaced by
    ``fingerprint``, ``edited_fingerprint``, ``near_edited``, ``near_next`` (the likeness of
    the text's fingerprint to that of ``edited`` and of ``next_text``) and
    ``unedited_chars``, the code points before the first edit.  Null texts count as empty.
    """

    @F.pandas_udf("fingerprint string, edited_fingerprint string, near_edited double, near_next double, unedited_chars long")
    def compare(text: pd.Series, edited: pd.Series, following: pd.Series) -> pd.DataFrame:
        rows = []
        for one, changed, other in zip(text, edited, following):
            mine, theirs = recent_fingerprint(one or ""), fingerprint(changed)
            same = PrefixHashes(one or "").common_extension(0, PrefixHashes(changed or ""), 0)
            rows.append((mine, theirs, likeness(mine, theirs), likeness(mine, recent_fingerprint(other or "")), same))
        names = ["fingerprint", "edited_fingerprint", "near_edited", "near_next", "unedited_chars"]
        return pd.DataFrame(rows, columns=names)

    others = [c for c in texts.columns if c not in ("text", "edited", "next_text")]
    return texts.select(*others, compare("text", "edited", "next_text").alias("versions_")).select(*others, "versions_.*")
