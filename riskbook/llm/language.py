"""Language identification by compression: a text belongs to the language whose samples shorten it most."""

from __future__ import annotations

import math
import re

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of sample text in a language's dictionary, and characters taken from one document.
DICTIONARY_BYTES, EXCERPT = 131_072, 1_000
#: Bytes that are compressed at a time: in longer stretches a text becomes its own dictionary.
STRETCH = 2_048
#: Languages whose smallest sizes differ by less than this share are too close to call.
NARROW = 0.01
UNDETERMINED = "und"

_NO_LETTERS = re.compile(r"[\W\d_]+")
_compressors: dict[tuple, list] = {}


def letters_only(text: str) -> str:
    """Lower-case words with one blank between; what else stands in a text says little about its language."""
    return _NO_LETTERS.sub(" ", text.lower()).strip()


def fit_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """Sample text per language, from rows with ``text`` and ``lang``; null ones are passed over.

    Documents are drawn by a hash of their text, about twice as many as a dictionary
    holds, and one excerpt is taken from anywhere in each; so the sample's size does not
    depend on the table's.  The most frequent language comes first; one without any
    letter is not learnt.
    """
    rows = labelled.where("lang is not null and text is not null")
    wanted = 2 * DICTIONARY_BYTES // EXCERPT
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return {}
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, wanted / n))])
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    shift = F.pmod(F.xxhash64("text", F.lit("excerpt")), F.lit(1_000_000)) / 1_000_000
    start = (F.greatest(F.length("text") - EXCERPT, F.lit(0)) * shift).cast("int") + 1
    # Equal texts are drawn together; one text per language is there in any case.
    always = rows.groupBy("lang").agg(F.min_by("text", F.xxhash64("text")).alias("text"))
    drawn = rows.where(place < shares[F.col("lang")]).select("lang", "text").union(always)
    drawn = drawn.select("lang", F.substring("text", start, F.lit(EXCERPT)).alias("text"))
    samples: dict[str, bytearray] = {}
    for row in drawn.distinct().orderBy("lang", F.xxhash64("text")).toLocalIterator():
        sample = samples.setdefault(row.lang, bytearray())
        if len(sample) < DICTIONARY_BYTES:
            sample += letters_only(row.text).encode("utf-8", "surrogatepass") + b" "
    common = sorted(samples, key=lambda lang: (-counts[lang], lang))
    return {lang: bytes(samples[lang][:DICTIONARY_BYTES]) for lang in common if samples[lang].strip()}


def compressors(dictionaries: tuple) -> list:
    """One compressor per (language, sample), built once per Python worker."""
    if dictionaries not in _compressors:
        built = []
        for lang, sample in dictionaries:
            data = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=3)
            built.append((lang, zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False)))
        _compressors[dictionaries] = built
    return _compressors[dictionaries]


def classify(text: str | None, dictionaries: tuple) -> tuple[str, str, float]:
    """Language, closest language and confidence of a whole text.

    The language is ``und`` if the margin is narrow; both are if the text is null or has
    no letter, or if no language was learnt.  Of equally close languages the first wins.
    """
    octets = letters_only(text or "").encode("utf-8", "surrogatepass")
    # Fractions and Roman numerals are no letters either.
    if not dictionaries or not any(c.isalpha() for c in text or ""):
        return UNDETERMINED, UNDETERMINED, 0.0
    stretches = [octets[i : i + STRETCH] for i in range(0, len(octets), STRETCH)]
    sizes = [(sum(len(c.compress(s)) for s in stretches), lang) for lang, c in compressors(dictionaries)]
    sizes.sort(key=lambda x: x[0])
    (best, lang), second = sizes[0], sizes[1][0] if len(sizes) > 1 else 2 * sizes[0][0]
    margin = (second - best) / second
    return lang if margin >= NARROW else UNDETERMINED, lang, 1 / (1 + math.exp(-margin / NARROW))


def identify(docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang``, ``closest`` and ``score`` (0 to 1); columns of these names are replaced.

    ``lang`` is ``und`` where two languages fit about equally well; ``closest`` still names the better one.
    Each row is judged by itself, repeated ones alike; an empty table gives an empty one.
    """
    known = tuple(dictionaries.items())

    @F.pandas_udf("lang string, closest string, score double")
    def guess(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([classify(t, known) for t in texts], columns=["lang", "closest", "score"])

    others = [c for c in docs.columns if c not in ("lang", "closest", "score")]
    return docs.select(*others, guess(text_col).alias("guess_")).select(*others, "guess_.*")
