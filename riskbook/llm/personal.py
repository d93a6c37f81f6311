"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field for what they miss."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

#: Texts that the model learns from, on average, and rounds over what stands out in them.
SAMPLE_TEXTS, ROUNDS = 250, 4
#: Atoms that a segment has at most: runs of letters or digits, and single other characters.
LONGEST = 16
#: Characters that are divided into segments at a time.
STRETCH = 4096
#: Score that a segment needs above leaving its atoms outside; a doubtful one is not reported.
LEAST_MARGIN = 2.0

# A digit before a number would make it the tail of one that has been tried already.
_MAIL_NAME, _MAIL_HOST = re.compile(r"[A-Za-z0-9._%+-]+\Z"), re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_NAME = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ATOM = re.compile(r"[0-9]+|[^\W\d_]+|.", re.DOTALL)
_MARK, _SPACE = re.compile(r"[0-9@]"), re.compile(r"\s")


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their ``@``: a long text without one costs nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and not _NOT_NAME.match(text, start - 1):
            start -= 1
        host = _MAIL_HOST.match(text, at + 1)
        if start < at and host:
            yield start, host.end()
        done = host.end() if start < at and host else at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """What the fixed patterns find: (kind, start, end) in code points, by kind, then start."""
    spans = [("email", *s) for s in _emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    spans += [("card", *m.span()) for m in _CARD.finditer(text) if 16 <= len(_digits(m[0])) <= 19 and luhn(_digits(m[0]))]
    return spans + [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]


def islands(text: str) -> Iterator[tuple[int, int]]:
    """Stretches that may hold personal data: neighbouring words with a digit or an ``@``.

    Longer ones than :data:`STRETCH` are cut, at a blank if there is one.
    """
    for begin, end in _marked_words(text):
        while end - begin > STRETCH:
            cut = text.rfind(" ", begin + 1, begin + STRETCH)
            cut = cut if cut > 0 else begin + STRETCH
            yield begin, cut
            begin = cut
        yield begin, end


def _marked_words(text: str) -> Iterator[tuple[int, int]]:
    mark, begin, end = _MARK.search(text), 0, -1
    while mark:
        start = mark.start()
        while start > max(end, 0) and not text[start - 1].isspace():
            start -= 1
        space = _SPACE.search(text, mark.end())
        stop = space.start() if space else len(text)
        if end >= 0 and start <= end + 1:
            end = stop
        else:
            if end >= 0:
                yield begin, end
            begin, end = start, stop
        mark = _MARK.search(text, stop)
    if end >= 0:
        yield begin, end


@lru_cache(100_000)
def span_features(shape: str, digits: int, checked: bool, small: bool, before: str, after: str) -> tuple[str, ...]:
    """Features of a whole segment: its form, its numbers, and what it touches."""
    framed = f"^{shape}$"
    parts = [f"{a}{b}{c}" for a, b, c in zip(framed, framed[1:], framed[2:] + " ")]
    return ("any", f"digits{digits}", f"{digits}luhn{checked}", f"small{small}{shape.count('.')}", f"before{before}", f"after{after}", f"all{shape}", *parts)


def _touching(character: str) -> str:
    return "a" if character.isalpha() else "9" if character.isdigit() else " " if character.isspace() else character


class Segments:
    """All candidate segments of a stretch: ``ends[j]`` has (first atom, features) of those that end before atom ``j``."""

    def __init__(self, text: str, start: int, stop: int):
        atoms = list(_ATOM.finditer(text, start, stop))
        self.places = [a.start() for a in atoms] + [stop]
        self.ends: list[list[tuple[int, tuple[str, ...]]]] = [[] for _ in self.places]
        forms = ["9" if a[0].isdigit() else "a" if a[0].isalpha() else a[0] for a in atoms]
        for i, form in enumerate(forms):
            if form.isspace():
                continue
            before = _touching(text[atoms[i].start() - 1]) if atoms[i].start() else "^"
            for j in range(i + 1, min(i + LONGEST, len(atoms)) + 1):
                if forms[j - 1].isspace() or not ("9" in forms[i:j] or "@" in forms[i:j]):
                    continue
                numbers = [a[0] for a, f in zip(atoms[i:j], forms[i:j]) if f == "9"]
                digits = "".join(numbers)
                after = _touching(text[self.places[j]]) if self.places[j] < len(text) else "$"
                features = span_features(
                    "".join(forms[i:j]), min(len(digits), 20), len(digits) >= 12 and digits.isascii() and luhn(digits[:30]),
                    all(len(n) <= 3 and n.isdecimal() and int(n) <= 255 for n in numbers), before, after,
                )
                self.ends[j].append((i, features))


class SegmentModel:
    """Weights of segment features per kind, and of a kind directly after another.

    State 0 is an atom outside any segment and scores 0 by itself.
    """

    def __init__(self):
        self.weights: dict[str, np.ndarray] = {}
        self.follows = np.zeros((len(KINDS) + 1, len(KINDS) + 1))

    def scores(self, features: tuple[str, ...]) -> np.ndarray:
        return sum((self.weights[f] for f in features if f in self.weights), np.zeros(len(KINDS)))

    def arcs(self, segments: Segments) -> list[list[tuple[int, np.ndarray, tuple[str, ...]]]]:
        """Per end: (start, score of each state, features), the atom outside first."""
        nothing = np.append(0.0, np.full(len(KINDS), -np.inf))
        return [
            [(j - 1, nothing, ())] * (j > 0) + [(i, np.append(-np.inf, self.scores(f)), f) for i, f in ending]
            for j, ending in enumerate(segments.ends)
        ]

    def decode(self, segments: Segments) -> list[tuple[str, int, int]]:
        """The best division into segments and atoms outside, with kinds and boundaries chosen together."""
        arcs, n = self.arcs(segments), len(segments.places) - 1
        best, back = np.full((n + 1, len(KINDS) + 1), -np.inf), {}
        best[0, 0] = 0
        for j in range(1, n + 1):
            for i, score, _ in arcs[j]:
                through = best[i][:, None] + self.follows
                total = through.max(axis=0) + score - LEAST_MARGIN * (np.arange(len(score)) > 0)
                for y in np.flatnonzero(total > best[j]):
                    best[j, y], back[j, y] = total[y], (i, int(through[:, y].argmax()))
        spans, j, y = [], n, int(best[n].argmax())
        while j > 0:
            i, previous = back[j, y]
            if y:
                spans.append((KINDS[y - 1], segments.places[i], segments.places[j]))
            j, y = i, previous
        return spans[::-1]

    def learn(self, segments: Segments, wanted: dict[tuple[int, int], int], rate: float) -> None:
        """One step up the likelihood of the division with the ``wanted`` kinds by (start, end) atom."""
        arcs, n, states = self.arcs(segments), len(segments.places) - 1, len(KINDS) + 1
        ahead, behind = np.full((n + 1, states), -np.inf), np.full((n + 1, states), -np.inf)
        ahead[0, 0], behind[n] = 0, 0
        into = [np.logaddexp.reduce(ahead[0][:, None] + self.follows, axis=0)] + [None] * n
        for j in range(1, n + 1):
            ahead[j] = np.logaddexp.reduce([into[i] + score for i, score, _ in arcs[j]], axis=0)
            into[j] = np.logaddexp.reduce(ahead[j][:, None] + self.follows, axis=0)
        total = np.logaddexp.reduce(ahead[n])
        change = np.zeros_like(self.follows)
        for j in range(n, 0, -1):
            for i, score, features in arcs[j]:
                onward = score + behind[j]
                behind[i] = np.logaddexp(behind[i], np.logaddexp.reduce(self.follows + onward, axis=1))
                change -= np.exp(ahead[i][:, None] + self.follows + onward - total)
                if features:
                    step = -np.exp(into[i] + onward - total)[1:]
                    if (i, j) in wanted:
                        step[wanted[i, j] - 1] += 1
                    if np.abs(step).max() > 1e-4:
                        for f in features:
                            self.weights[f] = self.weights.get(f, np.zeros(len(KINDS))) + rate * step
        j, y, kinds = n, None, {end: (start, kind) for (start, end), kind in wanted.items()}
        while j > 0:
            i, previous = kinds.get(j, (j - 1, 0))
            if y is not None:
                change[previous, y] += 1
            j, y = i, previous
        change[0, y or 0] += 1
        self.follows += rate * change


def examples(text: str) -> Iterator[tuple[Segments, dict[tuple[int, int], int]]]:
    """Stretches of a text with what the patterns find there as the right answer.

    A phone number is also shown without its country code, which the pattern needs and people leave out.
    """
    spans = pattern_spans(text)
    for start, stop in islands(text):
        inside = [s for s in spans if start <= s[1] and s[2] <= stop]
        versions = [(text[max(start - 1, 0) : stop + 1], min(start, 1), inside)]
        for kind, a, b in inside:
            local = re.sub(r"\A\+[0-9]+[ .-]*", "", text[a:b])
            if kind == "phone" and len(_digits(local)) >= 7:
                versions.append((f" {local} ", 1, [("phone", start, start + len(local))]))
        for part, lead, found in versions:
            segments = Segments(part, lead, len(part) - (part[-1:].isspace() and len(part) > lead + 1))
            number = {p: k for k, p in enumerate(segments.places)}
            wanted = {(number.get(a - start + lead), number.get(b - start + lead)): KINDS.index(kind) + 1 for kind, a, b in found}
            taken, sound = 0, True
            for a, b in sorted(wanted, key=str):
                sound = sound and a is not None and b is not None and b - a <= LONGEST
            for a, b in sorted(wanted) if sound else ():
                sound, taken = sound and a >= taken, b
            if sound and segments.places[:-1]:
                yield segments, wanted


def fit_segments(docs: DataFrame, text_col: str = "text") -> SegmentModel:
    """A model learnt from what the patterns find in about :data:`SAMPLE_TEXTS` texts with digits or an ``@``, drawn by hash."""
    marked = docs.where(F.col(text_col).rlike("[0-9@]")).select(F.col(text_col).alias("text"))
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    share = SAMPLE_TEXTS / max(1, marked.count())
    cut = F.udf(lambda t: [t[max(a - 1, 0) : b + 1] for a, b in islands(t)][:20], "array<string>")
    drawn = marked.where(place < share * 1_000_000).select(F.explode(cut("text")).alias("part")).distinct().orderBy("part")
    shown = [e for r in drawn.limit(5 * SAMPLE_TEXTS).collect() if len(r.part) < 500 for e in examples(r.part)]
    model = SegmentModel()
    order = np.random.default_rng(5)
    for k in range(ROUNDS):
        for i in order.permutation(len(shown)):
            model.learn(*shown[i], rate=0.2 / (1 + k))
    return model


def all_spans(text: str, model: SegmentModel) -> list[tuple[str, int, int, bool]]:
    """Pattern spans (True), and those of the model that touch none of them (False), by kind, then start."""
    base = pattern_spans(text)
    spans = [(*s, True) for s in base]
    for start, stop in islands(text):
        here = [s for s in base if s[1] < stop and s[2] > start]
        if sum(b - a for _, a, b in here) < stop - start:
            found = model.decode(Segments(text, start, stop))
            spans += [(*s, False) for s in found if not any(s[1] < b and s[2] > a for _, a, b in here)]
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1:]))


def find_personal_data(docs: DataFrame, model: SegmentModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``spans`` (kind, start, end, by_pattern), which replaces a column of that name.

    Offsets count code points, ``end`` excluded.  What the fixed patterns find always stays;
    the model adds segments beside it.  Null and empty texts have no spans.
    """

    @F.pandas_udf("array<struct<kind:string,start:long,end:long,by_pattern:boolean>>")
    def find(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "by_pattern")
        return pd.Series([[dict(zip(names, s)) for s in all_spans(t or "", model)] for t in texts], dtype=object)

    return docs.withColumn("spans", find(text_col))
