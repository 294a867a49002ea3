"""Secrets in text: credentials of known form, and strings that look random.

Assigned passwords and tokens, access key ids and long hexadecimal strings are
found by pattern. Every other long string of letters, digits and signs is
tested:

- Its encoding (hexadecimal, base32, letters and digits, base64) is inferred
  from its characters.
- If they are drawn at random, they use the encoding's alphabet evenly
  (chi-squared test), rise and fall across its middle as often as chance has it
  (runs test) and do not depend on the one before (serial correlation). A
  string that fails a test isn't random.
- For the others the p-value is the chance that ordinary text, with the letter
  frequencies of the document around it, would be that even. The tested
  strings themselves don't count as text around; where little else is left, the
  letters of all documents decide. Short strings can't reach low values.
- Over all documents the Benjamini-Hochberg procedure, run for each class of
  lengths, picks the strings to report, so that the expected share of ordinary
  ones among them stays below ``FALSE_SHARE``.

Null and empty texts have no secrets. Strings that touch a pattern's match are
not reported twice, numbers are never taken for secrets.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate
from math import erfc, log10, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FALSE_SHARE = 0.01
NOT_RANDOM = 0.01  # a string whose tests give less than this isn't random
LENGTHS = (20, 28, 40, 64, 128)  # where classes of lengths begin
CORPUS_LETTERS = 500  # that all documents add to the letters of each
GRADES = 10  # for each power of ten of a p-value
KINDS = ("assign", "access", "hex", "random")
# kind, pattern, group whose length counts, least length
PATTERNS = (
    ("assign", re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("(?<![0-9a-f])[0-9a-f]{32,}"), 0, 32),
)
LONG = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = [(a.encode(), np.array([a.find(chr(b)) for b in range(128)])) for a in (
    DIGITS + "abcdef", DIGITS + "ABCDEF", UPPER + "234567", UPPER + LOWER + DIGITS,
    UPPER + LOWER + DIGITS + "+/", UPPER + LOWER + DIGITS + "-_", UPPER + LOWER + DIGITS + "+/-_")]

Span = tuple[int, int, str]


def _above(z: float) -> float:
    """The chance that a normal variable is larger than ``z``."""
    return erfc(z / sqrt(2)) / 2


def random_tests(values: np.ndarray, size: int) -> tuple[float, float, float]:
    """p-values of the chi-squared, runs and serial correlation tests for
    symbols 0 to size - 1 drawn evenly and independently."""
    n = len(values)
    even = ((np.bincount(values, minlength=size) - n / size) ** 2).sum() * size / n
    p_even = _above((even - (size - 1)) / sqrt(2 * (size - 1) * (n - 1) / n))
    high = values >= size / 2
    n1 = int(high.sum())
    n0 = n - n1
    if not n0 or not n1:
        return p_even, 0.0, 0.0
    runs = 1 + int((high[1:] != high[:-1]).sum())
    mean = 1 + 2 * n0 * n1 / n
    p_runs = 2 * _above(abs(runs - mean) / sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9)))
    centred = values - values.mean()
    serial = (centred[1:] * centred[:-1]).sum() / (centred ** 2).sum()
    return p_even, p_runs, 2 * _above(abs(serial + 1 / n) * sqrt(n))


def text_chance(piece: bytes, letters: np.ndarray) -> float:
    """The chance that ordinary text, whose bytes occur as often as in
    ``letters``, looks as random as ``piece``; 1 if it fails a test."""
    if piece.isdigit():
        return 1.0
    alphabet, place = next(e for e in ENCODINGS if not piece.translate(None, e[0]))
    values, size = place[np.frombuffer(piece, np.uint8)], len(alphabet)
    if 3 * min(random_tests(values, size)) < NOT_RANDOM:
        return 1.0
    n = len(values)
    share = (letters[np.frombuffer(alphabet, np.uint8)] + 1) / (letters[np.frombuffer(alphabet, np.uint8)] + 1).sum()
    excess = n * (size * (share ** 2).sum() - 1)
    even = ((np.bincount(values, minlength=size) - n / size) ** 2).sum() * size / n
    return _above((size - 1 + excess - even) / sqrt(2 * (size - 1 + 2 * excess)))


def known_secrets(text: str) -> list[Span]:
    return [(m.start(), m.end(), kind) for kind, pattern, group, least in PATTERNS
            for m in pattern.finditer(text) if len(m[group]) >= least]


def ordinary_letters(text: str, known: list[Span]) -> np.ndarray:
    """How often each byte occurs outside known secrets and long strings."""
    parts, at = [], 0
    for start, end in sorted([(a, b) for a, b, _ in known] + [m.span() for m in LONG.finditer(text)]):
        parts.append(text[at:max(at, start)])
        at = max(at, end)
    rest = "".join([*parts, text[at:]]).encode("utf-8", "replace")
    return np.bincount(np.frombuffer(rest, np.uint8), minlength=256)


def corpus_letters(documents: DataFrame) -> np.ndarray:
    """The ordinary letters of all documents, brought to ``CORPUS_LETTERS``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(256, np.int64)
        for batch in batches:
            for text in batch["text"].dropna():
                total += ordinary_letters(text, known_secrets(text))
        yield pd.DataFrame({"byte": np.arange(256), "n": total})

    letters = np.zeros(256)
    for byte, n in documents.select("text").mapInPandas(count, "byte int, n long").groupBy("byte").agg(
            F.sum("n")).collect():
        letters[byte] = n
    return letters * (CORPUS_LETTERS / max(letters.sum(), 1))


def tested_strings(text: str, known: list[Span],
                   common: np.ndarray | None = None) -> list[tuple[int, int, int, int]]:
    """(start, end, class of lengths, grade) of the long strings that touch no
    known secret. A grade g stands for p-values up to 10 ** (-g / GRADES).
    ``common`` are letters to add to those of the text."""
    begins = sorted(a for a, _, _ in known)
    reach = [0, *accumulate((b for _, b, _ in sorted(known)), max)]  # how far the first n known secrets go
    found = [m for m in LONG.finditer(text) if reach[bisect_left(begins, m.end())] <= m.start()]
    if not found:
        return []
    letters = ordinary_letters(text, known) + (0 if common is None else common)
    grades = (int(-GRADES * log10(max(text_chance(m[0].encode(), letters), 1e-30))) for m in found)
    return [(m.start(), m.end(), sum(len(m[0]) >= n for n in LENGTHS), g)
            for m, g in zip(found, grades, strict=True)]


def accepted_grades(counts: list[tuple[int, int, int]], false_share: float = FALSE_SHARE) -> dict[int, int]:
    """The least grade to report in each class of lengths, from (class, grade,
    strings): the Benjamini-Hochberg procedure on p-values rounded up."""
    least = {}
    for kind in {c[0] for c in counts}:
        grades = sorted(((g, n) for k, g, n in counts if k == kind), reverse=True)
        total, so_far = sum(n for _, n in grades), 0
        for grade, n in grades:
            so_far += n
            if 10 ** (-grade / GRADES) <= false_share * so_far / total:
                least[kind] = grade
    return least


def fit(documents: DataFrame, false_share: float = FALSE_SHARE, common: np.ndarray | None = None) -> dict[int, int]:
    """The grades to report, from the tested strings of all documents. What
    reaches the driver is a count for each class and grade, 1,800 at most."""

    @F.pandas_udf("array<struct<length_class int, grade int>>")
    def graded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"length_class": k, "grade": g}
                              for _, _, k, g in tested_strings(t, known_secrets(t), common)] for t in texts.fillna("")])

    found = documents.select(F.explode(graded(F.col("text"))).alias("x")).groupBy(
        "x.length_class", "x.grade").count()
    return accepted_grades([tuple(r) for r in found.collect()], false_share)


def secrets_in(text: str | None, least: dict[int, int], common: np.ndarray | None = None) -> list[Span]:
    """Known and random-looking secrets by start, then kind."""
    known = known_secrets(text or "")
    odd = [(a, b, "random") for a, b, k, grade in tested_strings(text or "", known, common)
           if grade >= least.get(k, 1 << 30)]
    return sorted(known + odd, key=lambda s: (s[0], KINDS.index(s[2])))


def secrets(least: dict[int, int], common: np.ndarray | None = None) -> Callable[[Column], Column]:
    """A function from a text column to array<struct(kind, start, end)>, in
    code points, the end exclusive."""

    @F.pandas_udf("array<struct<kind string, start int, end int>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for a, b, k in secrets_in(t, least, common)]
                             for t in texts])

    return find


def masked(text: str | None, least: dict[int, int], mask: str = "[secret]",
           common: np.ndarray | None = None) -> str | None:
    """``text`` with ``mask`` in place of each secret; touching ones share one."""
    parts, at = [], 0
    for start, end, _ in secrets_in(text, least, common):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def mask_secrets(documents: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """``documents`` with the secrets in column text masked."""
    common = corpus_letters(documents)
    least = fit(documents, false_share, common)

    @F.pandas_udf("string")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([masked(t, least, common=common) for t in texts], dtype=object)

    return documents.withColumn("text", mask(F.col("text")))
