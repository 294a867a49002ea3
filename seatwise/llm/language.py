"""The language of a text by compression.

Each language has a zstandard dictionary of raw content: text of labelled
documents. A whole text is compressed piece by piece with each dictionary; the
language whose dictionary leaves the fewest bytes is the answer. Where the
runner-up is hardly longer, the answer is marked as uncertain.

Texts that are null or have no letter are ``und``, with score 0 and not
certain. Equal lengths go to the first language in alphabetical order. Without
any learned language every text is ``und``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.compression import LEAD, compressed_lengths

MAX_ROWS = 300  # labelled documents of each language that are learned from
CONTENT_BYTES = 65_536  # of each dictionary
FROM_ONE = 500  # bytes that one document gives to a dictionary at once
TAKEN = 4  # such passages of a document at most, evenly from its whole text
PIECE = 2_000  # bytes that are compressed at once
MIN_MARGIN = 0.01  # of the best length, by which the runner-up must be longer
LETTERS = re.compile(r"[^\W\d_]+")  # and numerals such as ½, which are taken out after it


def _plain(text: str) -> bytes:
    """Lower-case words of letters; a word that repeats at once counts once."""
    words = [w if w.isalpha() else "".join(filter(str.isalpha, w)) for w in LETTERS.findall(text.lower())]
    words = [w for w in words if w]
    return " ".join(w for w, before in zip(words, [None, *words], strict=False)
                    if w != before).encode("utf-8", "replace")


def fit(rows: list[tuple[str, str]]) -> dict[str, bytes]:
    """Dictionary content for each language from (text, lang) rows.

    Labelled documents may quote other languages. So first dictionaries judge
    the passages, and the final ones hold those that agree with their label."""
    passages = [(plain[i:i + FROM_ONE], lang) for text, lang in rows for plain in [_plain(text)]
                for i in range(0, len(plain), max(FROM_ONE, -(-len(plain) // TAKEN)))]
    first = _contents(passages[::2])
    identify = identifier(first)
    agreed = [(p, lang) for p, lang in passages[1::2] if identify(p.decode("utf-8", "ignore"))[0] == lang]
    return first | _contents(agreed)


def _contents(passages: list[tuple[bytes, str]]) -> dict[str, bytes]:
    contents: dict[str, bytes] = {}
    for passage, lang in passages:
        if len(contents.get(lang, b"")) < CONTENT_BYTES:
            contents[lang] = contents.get(lang, b"") + b" " + passage
    return dict(sorted(contents.items()))


def identifier(contents: dict[str, bytes]) -> Callable[[str | None], tuple[str, float, bool]]:
    """A function from a text to its language, a score from 0 to 1 and whether
    the margin is wide enough."""
    lengths = {lang: compressed_lengths(content) for lang, content in contents.items()}

    def identify(text: str | None) -> tuple[str, float, bool]:
        plain = _plain(text or "")
        if not plain or not lengths:
            return "und", 0.0, False
        plain = b" " + plain + b" "
        pieces = [LEAD + plain[i:i + PIECE] for i in range(0, len(plain), PIECE)]
        sizes = {lang: sum(of(pieces)) for lang, of in lengths.items()}
        best, *others = sorted(sizes, key=sizes.get)
        ahead = [sizes[lang] - sizes[best] for lang in others]
        score = 1 / (1 + sum(0.5 ** min(n, 60) for n in ahead))
        return best, score, not ahead or ahead[0] >= MIN_MARGIN * sizes[best]

    return identify


def language(spark: SparkSession, contents: dict[str, bytes]) -> Callable[[Column], Column]:
    """A function from a text column to struct(lang, score, certain)."""
    shared = spark.sparkContext.broadcast(contents)

    @F.pandas_udf("lang string, score double, certain boolean")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        of = identifier(shared.value)
        for texts in batches:
            yield pd.DataFrame([of(t) for t in texts], columns=["lang", "score", "certain"])

    return identify
