"""Small helpers on DataFrames shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from seatwise.session import run_folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder in the cluster's shared folder and read
    back. It cuts the lineage and survives the loss of executors."""
    path = run_folder(df.sparkSession, f"corpus-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Rows that arrive sorted by ``keys``, dealt anew so that no group of equal
    keys is split."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
        cut = len(last) - int(np.argmin(last[::-1])) if not last.all() else 0
        same = held and (held[-1][keys].iloc[-1] == batch[keys].iloc[-1]).all()
        if cut or held and not same:
            whole = batch.iloc[:cut]
            yield pd.concat([*held, whole])
            held = []
        held.append(batch.iloc[cut:])
    if held:
        yield pd.concat(held)
