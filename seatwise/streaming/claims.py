"""First claim wins, on a stream: of all events that claim the same thing, the
earliest one gets it, whatever the order they arrive in.

A ballot claims its token, a check-in the right to vote of a voter. Every event
gets a decision as it arrives. If an earlier event arrives late it takes the claim
over, and the decision on the one that held it is corrected.

The state store keeps the winning event of each claim for the whole election.
Claims are dealt into ``BUCKETS`` groups and a group's state is one packed array, so
Python works on arrays and never on single events, and a claim made very often
costs no more than others. What an event carries along is opaque bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 64
_NUMBERS = {"key1": "i8", "key2": "i8", "at": "i8", "event_id": "i8", "election": "i4", "district": "i4"}
DECISION = ("key1 long, key2 long, at long, event_id long, election int, district int, content binary, "
            "reason string, won int, refused int")


def decide(width: int, late: str) -> Callable:
    """The state function for events that carry ``width`` bytes; ``late`` is the
    reason given to events whose claim is taken."""
    held_type = np.dtype([*_NUMBERS.items(), *([("content", f"V{width}")] if width else [])])

    def packed(rows: pd.DataFrame) -> np.ndarray:
        out = np.zeros(len(rows), held_type)
        for name in _NUMBERS:
            out[name] = rows[name]
        if width:
            out["content"] = np.frombuffer(b"".join(rows["content"]), f"V{width}")
        return out

    def unpacked(events: np.ndarray) -> pd.DataFrame:
        out = pd.DataFrame({name: events[name] for name in _NUMBERS})
        return out.assign(content=events["content"].tolist() if width else None)

    def of_bucket(key: tuple, frames: Iterable[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        held = np.frombuffer(state.get[0], held_type) if state.exists else np.zeros(0, held_type)
        for rows in frames:
            rows = rows.drop(columns="bucket")
            failed = rows["reason"].notna()
            yield rows[failed].assign(content=None, won=0, refused=1)
            events = np.concatenate([held, packed(rows[~failed])])
            events = events[np.lexsort([events[c] for c in ("event_id", "at", "key2", "key1")])]
            wins = np.ones(len(events), bool)
            wins[1:] = (np.diff(events["key1"]) != 0) | (np.diff(events["key2"]) != 0)
            before = np.isin(events["event_id"], held["event_id"])
            told = wins != before  # new winners, and those that lose to an earlier event
            told |= ~wins
            yield unpacked(events[told]).assign(
                reason=np.where(wins[told], None, late), won=wins[told].astype(int) - before[told],
                refused=(~wins[told]).astype(int))
            held = events[wins]
        state.update((held.tobytes(),))

    return of_bucket


def first_claims(events: DataFrame, late: str, width: int = 0) -> DataFrame:
    """A decision (``DECISION``) on each of the streamed ``events`` (key1, key2, at,
    event_id, election, district, content, reason), each event id once. Numbers are
    never null. Events with a reason have failed a check and claim nothing.

    ``won`` is 1 for an event that gets its claim, -1 for one that loses it again and
    0 for others; ``refused`` is 1 for each event that doesn't have its claim in the end."""
    dealt = events.withColumn("bucket", F.pmod(F.xxhash64("key1", "key2"), F.lit(BUCKETS)))
    return dealt.groupBy("bucket").applyInPandasWithState(
        decide(width, late), DECISION, "held binary", "update", "NoTimeout")
