"""Reading groups of rows from sorted batches, whatever the number of rows in a group."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd


def sorted_groups(batches: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[tuple[tuple, Iterator[pd.DataFrame]]]:
    """(key values, parts of the group) for every group of rows that stand together in ``batches``.

    A group that spans many batches arrives in as many parts, so only one batch is in memory at a time.
    The key columns must hold no nulls. Take a group's parts before asking for the next group.
    """
    for key, parts in groupby(_cut(batches, keys), key=itemgetter(0)):
        yield key, (part for _, part in parts)


def _cut(batches: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    for batch in batches:
        if not len(batch):
            continue
        columns = [batch[key].to_numpy() for key in keys]
        changed = np.zeros(len(batch) - 1, dtype=bool)
        for column in columns:
            changed |= column[1:] != column[:-1]
        starts = [0, *(np.flatnonzero(changed) + 1), len(batch)]
        for start, end in zip(starts, starts[1:]):
            yield tuple(column[start] for column in columns), batch.iloc[start:end]
