"""Groups of nearly equal embeddings: an exact join of vectors within an angle of each other.

Pivots, drawn from the vectors, partition each label's vectors: every vector lives in the cell of its closest
pivot. It is copied into another cell only if the triangle inequality allows a neighbour there, so each cell
holds all neighbours of the vectors that live in it and is joined on its own. Nothing is approximate: the
number of pivots changes the work, not the result. Where vectors point in all directions and have many
components, pivots exclude little, and a label costs up to a comparison of all its vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.columns import stored, table
from jobsift.llm.components import components
from jobsift.llm.sorted_groups import sorted_groups

MIN_COSINE = 0.98
# A cell's own vectors are joined this many at a time, so a task never holds more.
SLICE_ROWS = 4096
# Pivots are kept by every task. Large labels get one for each SLICE_ROWS vectors, all together at most this many.
MAX_PIVOTS = 2048
# Rounding in a product of two vectors of length one stays far below this.
ROUNDING = 1e-9

CELL_SCHEMA = "label long, size int, cell int, at_home boolean, node long, copies long"
MATCH_SCHEMA = "node long, other long, links long"


def _unit(vectors: Iterable) -> np.ndarray:
    """The vectors as rows of length one."""
    rows = np.stack([np.asarray(vector, dtype=np.float64) for vector in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """One row for each different vector of a label, with the number of its copies.

    Vectors that cannot be compared are left out: null label or vector, all zero, or holding a null or
    non-finite component.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    return usable.groupBy("label", "embedding").agg(F.count("*").alias("copies")).select(
        F.monotonically_increasing_id().alias("node"),
        F.col("label").cast("long"),
        F.size("embedding").alias("size"),
        "embedding",
        "copies",
    )


def choose_pivots(nodes: DataFrame) -> dict[tuple[int, int], np.ndarray]:
    """Pivots of each (label, size) with more vectors than one slice holds: a bounded random sample."""
    share = max(SLICE_ROWS, nodes.count() / MAX_PIVOTS)
    large = nodes.groupBy("label", "size").count().where(F.col("count") > share)
    draw = F.pmod(F.xxhash64(F.lit("pivot"), "node"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    drawn = nodes.where(draw < 1 / share).join(large, ["label", "size"], "left_semi").limit(2 * MAX_PIVOTS)
    pivots: dict[tuple[int, int], list] = {}
    for row in drawn.select("label", "size", "embedding").collect():
        pivots.setdefault((row.label, row.size), []).append(row.embedding)
    return {group: _unit(rows) for group, rows in pivots.items()}


def cells_of(units: np.ndarray, pivots: np.ndarray, angle: float) -> tuple[np.ndarray, np.ndarray]:
    """The closest pivot of each vector, and which cells may hold a neighbour within ``angle`` of it."""
    products = np.clip(units @ pivots.T, -1, 1)
    home = products.argmax(axis=1)
    nearest = products[np.arange(len(units)), home]
    # A neighbour y in cell j is no closer to the home pivot i than to j, so d(x, j) <= d(x, i) + 2 d(x, y).
    near = np.arccos(products) <= np.arccos(nearest)[:, None] + 2 * angle + 1e-6
    # In space, x also lies no further from the plane between i and j than from y.
    between = np.sqrt(np.maximum(0, 2 - 2 * np.clip(pivots @ pivots.T, -1, 1)))[home]
    near &= nearest[:, None] - products <= 2 * np.sin(angle / 2) * between + 1e-6
    near[np.arange(len(units)), home] = True
    return home, near


def _place_in_cells(pivots: dict, angle: float):
    def place(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (label, size), rows in batch.groupby(["label", "size"]):
                units = _unit(rows["embedding"])
                home, near = cells_of(units, pivots.get((label, size), units[:1]), angle)
                row, cell = np.nonzero(near)
                for start in range(0, len(row), SLICE_ROWS):
                    r, c = row[start : start + SLICE_ROWS], cell[start : start + SLICE_ROWS]
                    yield pd.DataFrame(
                        {
                            "label": label,
                            "size": size,
                            "cell": c,
                            "at_home": c == home[r],
                            "node": rows["node"].to_numpy()[r],
                            "copies": rows["copies"].to_numpy()[r],
                            "embedding": rows["embedding"].to_numpy()[r],
                        }
                    )

    return place


def close_pairs(own: np.ndarray, others: np.ndarray, min_cosine: float) -> np.ndarray:
    """Whether each pair of vectors of length one has at least ``min_cosine``."""
    products = own @ others.T
    close = products >= min_cosine
    for i, j in zip(*np.nonzero(np.abs(products - min_cosine) < ROUNDING), strict=True):
        close[i, j] = float(np.sum(own[i].astype(np.longdouble) * others[j])) >= min_cosine
    return close


def _join_slices(min_cosine: float):
    """For the vectors that live in a slice of a cell: their links, counted, and enough pairs to connect them."""

    def join(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, parts in sorted_groups(batches, ["label", "size", "cell", "slice"]):
            own, waiting = [], None
            for part in parts:
                lives_here = part["lives_here"].to_numpy()
                own.append(part[lives_here])
                if not lives_here.all():
                    waiting = part[~lives_here]
                    break
            own = pd.concat(own)
            if not len(own):
                continue
            units, nodes = _unit(own["embedding"]), own["node"].to_numpy()
            links = own["copies"].to_numpy() - 1
            root = np.arange(len(nodes))
            for part in chain([own], [] if waiting is None else [waiting], parts):
                for start in range(0, len(part), 1024):
                    others = part.iloc[start : start + 1024]
                    close = close_pairs(units, _unit(others["embedding"]), min_cosine)
                    close &= nodes[:, None] != others["node"].to_numpy()
                    links = links + close @ others["copies"].to_numpy()
                    linked = np.flatnonzero(close.any(axis=0))
                    first = close[:, linked].argmax(axis=0)
                    if len(linked):
                        yield _matches(others["node"].to_numpy()[linked], nodes[first])
                    _connect(root, close[:, linked], first)
            yield _matches(nodes, nodes[root], links)

    return join


def _connect(root: np.ndarray, close: np.ndarray, first: np.ndarray) -> None:
    """Give the vectors linked with the same other vector one root."""
    for column in range(len(first)):
        roots = np.unique(root[close[:, column]])
        if len(roots) > 1:
            root[np.isin(root, roots)] = roots[0]


def _matches(node: np.ndarray, other: np.ndarray, links: np.ndarray | None = None) -> pd.DataFrame:
    return pd.DataFrame({"node": node, "other": other, "links": 0 if links is None else links})


def close_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    ``vectors`` has ``vec_id`` (long), ``embedding`` (array of numbers) and ``label`` (integer); other columns
    are not looked at. Two vectors of the same label and length are linked when their cosine is at least
    ``min_cosine``. ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest
    ``vec_id`` reachable by links, itself included, and ``kept`` marks the vector that bears it.

    Vectors that are null, zero, or hold a null or non-finite component, and those without a label, are linked
    with nothing. Every row counts as a vector of its own, repeated rows too. An empty table gives no rows.
    """
    angle = float(np.arccos(min_cosine))
    nodes = stored(distinct_vectors(vectors), "distinct-vectors")
    place = _place_in_cells(choose_pivots(nodes), angle)
    as_given = nodes.schema["embedding"].dataType.simpleString()
    members = nodes.mapInPandas(place, f"{CELL_SCHEMA}, embedding {as_given}")
    cell = ["label", "size", "cell"]
    slices = members.where("at_home").groupBy(cell).agg(F.ceil(F.count("*") / SLICE_ROWS).cast("int").alias("slices"))
    members = members.join(slices, cell).withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    lives_here = F.col("at_home") & (F.pmod(F.xxhash64("node"), F.col("slices")) == F.col("slice"))
    members = members.withColumn("lives_here", lives_here).drop("at_home", "slices")
    members = members.repartition(*cell, "slice").sortWithinPartitions(*cell, "slice", F.desc("lives_here"))
    matches = stored(members.mapInPandas(_join_slices(min_cosine), MATCH_SCHEMA), "close-vectors")

    links = matches.groupBy("node").agg(F.sum("links").alias("n_links"))
    groups = components(matches.select(F.col("node").alias("a"), F.col("other").alias("b")))
    found = nodes.join(links, "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    known = vectors.select("vec_id", F.col("label").cast("long"), "embedding").join(
        found.select("label", "embedding", "n_links", "component"), ["label", "embedding"], "left"
    )
    smallest = known.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    result = known.join(smallest, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of nearly equal vectors among all stored embeddings."""
    return close_vectors(table(spark, folder, "embeddings"))
