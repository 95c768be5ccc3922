"""A sparse matrix of documents and words in compressed rows, cut into shards.

A shard holds the rows of some neighbouring documents as little-endian 32-bit integers: ``starts`` says where
each document's entries begin, ``counts`` how often their words occur, and ``columns`` where in the shard's
list ``words`` they stand. ``numbers`` gives the same words' places in a dictionary that all shards share. A
word is a longest run of characters other than space, tab, line feed, vertical tab, form feed and carriage
return, compared exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.columns import stored

# A shard takes documents until their texts reach this size; a longer text has a shard of its own.
SHARD_BYTES = 16 << 20


def _shards(character_sets: list[bytes]):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64)
            start = 0
            while start < len(ends):
                limit = SHARD_BYTES + (ends[start - 1] if start else 0)
                size = max(1, int(np.searchsorted(ends, limit, "right")) - start)
                yield _shard(batch.slice(start, size), character_sets)
                start += size

    return cut


def _shard(documents: pa.RecordBatch, character_sets: list[bytes]) -> pa.RecordBatch:
    places = defaultdict(count().__next__)
    starts, columns, counts, characters = [0], [], [], []
    for text in documents.column("text"):
        text = text.as_py()
        found = Counter(text.split())  # bytes are split at just the six characters named above
        columns.append(np.fromiter(map(places.__getitem__, found), "<i4", len(found)))
        counts.append(np.fromiter(found.values(), "<i4", len(found)))
        starts.append(starts[-1] + len(found))
        characters.append([len(text) - len(text.translate(None, members)) for members in character_sets])
    facts = documents.column("facts")
    arrays = {
        "facts": _one_list(facts),
        "characters": _one_list(pa.array(characters, pa.list_(pa.int64()))),
        "starts": pa.array([np.array(starts, "<i4").tobytes()]),
        "columns": pa.array([np.concatenate(columns).tobytes()]),
        "counts": pa.array([np.concatenate(counts).tobytes()]),
        "words": _one_list(pa.array(list(places), pa.binary())),
    }
    return pa.RecordBatch.from_arrays(list(arrays.values()), list(arrays))


def _one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def term_matrix(documents: DataFrame, character_sets: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The matrix of ``documents`` and its dictionary, both written to the shared work folder.

    ``documents`` has ``text`` (null: no words) and ``facts``, a struct carried along. The matrix has a row a
    shard: ``facts`` and ``characters``, with an element for each document, and the arrays named above.
    ``characters`` counts a document's characters of each of ``character_sets`` (ASCII). The dictionary has
    ``number`` and ``word`` (in UTF-8). Numbers are 64-bit hashes, so that shards need not wait for each other;
    should two words share one, the dictionary lists both, and documents still count them apart. An empty
    table gives no shards and no words.
    """
    texts = documents.select(F.coalesce("text", F.lit("")).cast("binary").alias("text"), "facts")
    facts = texts.schema["facts"].dataType.simpleString()
    schema = (
        f"facts array<{facts}>, characters array<array<long>>, starts binary, columns binary, counts binary, "
        "words array<binary>"
    )
    cut = _shards([members.encode("ascii") for members in character_sets or []])
    matrix = stored(texts.mapInArrow(cut, schema), "term-matrix")
    matrix = matrix.withColumn("numbers", F.transform("words", lambda word: F.xxhash64(word)))
    # A shard names each of its words once, so a frequent word has one row for each shard at most.
    words = matrix.select(F.explode("words").alias("word")).distinct()
    return matrix, stored(words.select(F.xxhash64("word").alias("number"), "word"), "term-dictionary")


def _row_sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in range(len(batch)):
            facts, characters, starts, counts = (column[shard] for column in batch.columns)
            starts = np.frombuffer(starts.as_py(), "<i4")
            sums = np.append(0, np.cumsum(np.frombuffer(counts.as_py(), "<i4"), dtype=np.int64))
            arrays = {
                "facts": facts.values,
                "characters": characters.values,
                "n_words": pa.array(sums[starts[1:]] - sums[starts[:-1]]),
                "n_distinct": pa.array(np.diff(starts).astype(np.int64)),
            }
            yield pa.RecordBatch.from_arrays(list(arrays.values()), list(arrays))


def row_sizes(matrix: DataFrame) -> DataFrame:
    """``facts``, ``characters``, ``n_words`` (the row's sum) and ``n_distinct`` (its entries) of each document."""
    facts = matrix.schema["facts"].dataType.elementType.simpleString()
    schema = f"facts {facts}, characters array<long>, n_words long, n_distinct long"
    return matrix.select("facts", "characters", "starts", "counts").mapInArrow(_row_sizes, schema)
