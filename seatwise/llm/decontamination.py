"""Finding test items inside training documents with suffix arrays.

Each task lays the words of a few documents end to end (a shard), sorts the
shard's suffixes, and looks every suffix of the test items up by binary search.
The hits grow into the longest verbatim matches with their places in item and
document. Documents stay where they are: nothing is shuffled.

The test items travel to the tasks in blocks of at most ``BLOCK_CHARS``
characters, so a large test set is searched block by block.

Defined results for odd rows: a null or wordless document has no match; a null
or wordless item never matches; repeated items with one id count as one; an
item without id yields matches whose ``item_id`` is null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.llm.frames import free_name, staged

WINDOW = 10
BLOCK_CHARS = 16_000_000
SHARD_WORDS = 1_000_000

MATCHES = ("n_words long, matches array<struct<"
           "item_id string, item_start int, start int, n_words int>>")

# Words are runs of ASCII letters and digits and of any non-ASCII characters;
# A-Z count as a-z. In UTF-8 that can be decided byte by byte.
FOLD = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower()
              else b + 32 if chr(b).isupper() else 0x20 for b in range(256))


def words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(FOLD).split() if text else []


@dataclass
class Items:
    """A block of test items, laid end to end as word numbers (0 between items)."""

    numbers: dict[bytes, int]
    ids: list[str | None]
    owner: np.ndarray  # of each place, the item
    begin: np.ndarray  # of each item, its first place
    windows: np.ndarray  # distinct windows, one a row, padded with 0
    sizes: np.ndarray  # words in each window
    first: np.ndarray  # places[first[w]:first[w + 1]] are where window w begins
    places: np.ndarray

    @property
    def shortest(self) -> int:
        return int(self.sizes.min())


def index_items(rows: list[tuple[str | None, str | None]], window: int = WINDOW) -> Items:
    """The windows of (item_id, text) rows. An item of fewer words than
    ``window`` is one window, one without words has none."""
    numbers: dict[bytes, int] = {}
    ids, owner, begin, found, at = [], [], [], {}, 0
    for item_id, text in dict.fromkeys(rows):
        codes = [numbers.setdefault(w, len(numbers) + 1) for w in words(text)]
        if not codes:
            continue
        for i in range(max(1, len(codes) - window + 1)):
            found.setdefault(tuple(codes[i:i + window]), []).append(at + i)
        begin.append(at)
        owner += [len(ids)] * (len(codes) + 1)
        ids.append(item_id)
        at += len(codes) + 1
    windows = np.zeros((len(found), window), np.int64)
    for row, codes in zip(windows, found, strict=True):
        row[:len(codes)] = codes
    return Items(numbers, ids, np.array(owner), np.array(begin), windows,
                 np.count_nonzero(windows, axis=1),
                 np.cumsum([0, *map(len, found.values())]),
                 np.array([p for places in found.values() for p in places]))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for sizes[0] numbers, then the next."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``codes`` in the order of the suffixes that begin there,
    compared over ``depth`` numbers at least, by doubling the compared length."""
    rank, span = codes.astype(np.int64), 1
    while True:
        after = np.zeros_like(rank)
        after[:-span] = rank[span:]
        key = rank * (max(rank.max(), after.max()) + 1) + after
        order = np.argsort(key, kind="stable")
        steps = np.diff(key[order], prepend=-1) != 0
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(steps)
        span *= 2
        if span >= depth or steps.all() or span >= len(codes):
            return order


def _bound(codes: np.ndarray, order: np.ndarray, items: Items, after: bool) -> np.ndarray:
    """For each window, how many suffixes come before those that begin with it
    (``after``: how many come before the first one beyond them)."""
    low, high = np.zeros(len(items.windows), np.int64), np.full(len(items.windows), len(order))
    width = np.arange(items.windows.shape[1])
    inside = width < items.sizes[:, None]
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        suffix = codes[order[middle][:, None] + width]
        differs = (suffix != items.windows[open_]) & inside[open_]
        k = differs.argmax(axis=1), np.arange(len(open_))
        less = suffix[k[1], k[0]] < items.windows[open_][k[1], k[0]]
        right = np.where(differs.any(axis=1), less, after)
        low[open_[right]] = middle[right] + 1
        high[open_[~right]] = middle[~right]
    return low


def longest_matches(codes: np.ndarray, items: Items) -> tuple[np.ndarray, ...]:
    """Places in ``codes``, places in the items, and lengths of the longest
    verbatim matches of at least a window."""
    none = np.zeros(0, np.int64)
    if not items.ids:
        return none, none, none
    # Only stretches of words that the items know, as long as the shortest
    # window, can hold a match: the others needn't be sorted.
    edges = np.flatnonzero(np.diff((codes > 0).astype(np.int8), prepend=0, append=0))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    kept = sizes >= items.shortest
    if not kept.any():
        return none, none, none
    place = ranges(starts[kept], sizes[kept] + 1)
    shard = np.append(codes, 0)[place]
    width = items.windows.shape[1]
    order = suffix_array(shard, width)
    shard = np.append(shard, np.zeros(width, np.int64))
    low, high = _bound(shard, order, items, False), _bound(shard, order, items, True)
    window = np.repeat(np.arange(len(low)), high - low)
    at = place[order[ranges(low, high - low)]]
    # each occurrence, with each place where the items have that window
    n = np.diff(items.first)[window]
    there = items.places[ranges(items.first[window], n)]
    at, size = np.repeat(at, n), np.repeat(items.sizes[window], n)
    # windows that follow each other in both texts are one match
    order = np.lexsort((at, at - there))
    at, there, size = at[order], there[order], size[order]
    new = (np.diff(at, prepend=-2) != 1) | (np.diff(there, prepend=-2) != 1)
    last = np.append(np.flatnonzero(new)[1:], len(at)) - 1 if len(at) else none
    return at[new], there[new], at[last] + size[last] - at[new]


def match_texts(texts: list[str | None], items: Items) -> list[dict]:
    """For each text its number of words and its matches."""
    split = [words(t) for t in texts]
    sizes = np.array([len(w) + 1 for w in split])
    codes = np.zeros(sizes.sum(), np.int64)
    begins = np.cumsum(sizes) - sizes
    for w, b in zip(split, begins, strict=True):
        codes[b:b + len(w)] = list(map(items.numbers.get, w, repeat(0)))
    out = [{"n_words": len(w), "matches": []} for w in split]
    at, there, size = longest_matches(codes, items)
    if not len(at):
        return out
    text = np.searchsorted(begins, at, side="right") - 1
    item = items.owner[there]
    for k, i, start, item_start, n in zip(text.tolist(), item.tolist(), (at - begins[text]).tolist(),
                                          (there - items.begin[item]).tolist(), size.tolist(),
                                          strict=True):
        out[k]["matches"].append({"item_id": items.ids[i], "item_start": item_start,
                                  "start": start, "n_words": n})
    return out


def _finder(block) -> Callable[[Column], Column]:
    """A column function that looks up one broadcast block of items."""

    @F.pandas_udf(MATCHES)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        items = block.value
        for texts in batches:
            rows, shard, size = [], [], 0
            for text in texts:
                shard.append(text)
                size += len(text or "") // 6 + 1
                if size >= SHARD_WORDS:
                    rows += match_texts(shard, items)
                    shard, size = [], 0
            rows += match_texts(shard, items) if shard else []
            yield pd.DataFrame(rows, columns=["n_words", "matches"])

    return find


def with_leaks(documents: DataFrame, benchmark: DataFrame, name: str, window: int = WINDOW,
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``documents`` with struct(n_words, matches) in column ``name``: the longest
    verbatim matches of ``window`` words or more between column text and the items of
    ``benchmark`` (item_id, text).

    Blocks are searched one after the other. What a block gives is written to the
    shared folder before the next one is read, so driver and tasks hold one at a time."""
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    n = chars // block_chars + 1
    for k in range(n):
        block = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k)
        items = benchmark.sparkSession.sparkContext.broadcast(index_items([tuple(r) for r in block.collect()], window))
        found = _finder(items)(F.col("text"))
        if k:
            found = F.struct(found["n_words"].alias("n_words"),
                             F.concat(F.col(name)["matches"], found["matches"]).alias("matches"))
        documents = documents.withColumn(name, found)
        if k < n - 1:
            documents = staged(documents, "leaks")
            items.destroy()
    return documents


def matched_words(matches: Column) -> Column:
    """How many words of the text lie inside any match."""
    places = F.transform(matches, lambda m: F.sequence(m["start"], m["start"] + m["n_words"] - 1))
    return F.size(F.array_distinct(F.flatten(places))).cast("long")


def remove_leaks(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``documents`` whose text shares no window with an item."""
    leaks = free_name(documents, "leaks")
    return with_leaks(documents, benchmark, leaks, window).where(F.size(F.col(leaks)["matches"]) == 0).drop(leaks)
