"""Repeated passages, found by content-defined chunking.

A gear hash rolls over the bytes of every text, and a chunk ends wherever the hash is the smallest
within ``reach`` neighbouring places. That depends on the text nearby alone, so an insertion moves no
boundary further on, and a passage that two documents share is cut the same way in both. Chunks are
deduplicated by digest; texts are then read again only around the repeated ones.

There, every run of whole words that just reaches the shortest length is looked up in the same way.
What such runs cover is the passage, from its first word to its last. No occurrence is compared with
a chosen other one, so it doesn't matter which documents hold the whole passage and which a part.

Only a digest, a document number and a place are shuffled for a chunk or a run of words; start and
length share one number, as these rows are the bulk of what is written to disk. Digests that stand in a
large share of the documents are spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.llm.columns import stored, table
from jobsift.llm.words import mix, power_table, utf8

MIN_PASSAGE_BYTES = 80
PIECE_BYTES = 1 << 20
# Short texts are hashed together, in stretches of about this many bytes.
JOINED_BYTES = 1 << 17
# The gear hash forgets a byte after GEAR_BYTES more: each one shifts it by 64 / GEAR_BYTES bits.
GEAR_BYTES = 16
# Text without a space for this many bytes on both sides may be cut between any two letters.
UNSPACED = 20
# One document in SAMPLED tells which digests are widespread: those of one row in WIDESPREAD or more.
SAMPLED, WIDESPREAD, SPREAD = 64, 1000, 64

GEAR = mix(np.arange(1000, 1256, dtype=np.uint64))
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = mix(np.arange(5000, 5256, dtype=np.uint64))

SPANS = "digest long, doc_id long, span long"


def span_bits(size: int) -> int:
    """Low bits of a span that hold its length, where runs of words have ``size`` bytes or a little more."""
    return (2 * size).bit_length()


def _start(span: Column, bits: int) -> Column:
    return F.shiftright(span, bits)


def _end(span: Column, bits: int) -> Column:
    return F.shiftright(span, bits) + span.bitwiseAND(F.lit((1 << bits) - 1))


def longest_reach(size: int) -> int:
    """The greatest reach with which any ``size`` bytes hold two boundaries that do not depend on the text around them."""
    return (size - GEAR_BYTES + 1) // 2


def gear_hash(raw: np.ndarray) -> np.ndarray:
    """For each byte from the GEAR_BYTES-th on, the rolling hash of the GEAR_BYTES bytes that end with it."""
    total, reach = GEAR[raw], 1
    while reach < GEAR_BYTES:
        shifted = total[:-reach] << np.uint64(reach * 64 // GEAR_BYTES)
        total = total.copy()
        total[reach:] += shifted
        reach *= 2
    return total[GEAR_BYTES - 1 :]


def digests(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each ``raw[start:end]``."""
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[raw] * power_table(BASE, len(raw))[: len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * power_table(BASE_INVERSE, len(raw) + 1)[starts]).view(np.int64)


def _of_neighbours(choose: np.ufunc, values: np.ndarray, reach: int) -> np.ndarray:
    """The smallest or greatest of every ``reach`` neighbouring ``values``."""
    span = 1
    while span < reach:
        step = min(span, reach - span)
        values = choose(values[:-step], values[step:])
        span += step
    return values


def boundaries(raw: np.ndarray, text_ends: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose gear hash is the smallest of some ``reach`` neighbouring ones of one text, and these hashes.

    ``raw`` holds texts of GEAR_BYTES + reach bytes or more, one after another. A place is where the hashed
    bytes begin. There is one in any ``reach`` places of a text at least.
    """
    hashes = gear_hash(raw)
    least = _of_neighbours(np.minimum, hashes, reach)
    across = (text_ends[:-1, None] - np.arange(1, reach + GEAR_BYTES - 1)).ravel()
    least[across[across < len(least)]] = 0
    # No neighbourhood's smallest hash is above that of a place within it, so the greatest one tells.
    around = np.pad(least, reach - 1)
    chosen = np.flatnonzero(_of_neighbours(np.maximum, around, reach) == hashes)
    # A long run of one letter has a boundary everywhere; within such runs, few are kept.
    same, block = hashes[chosen[1:]] == hashes[chosen[:-1]], chosen // (reach // 2)
    same &= np.diff(chosen) < GEAR_BYTES
    kept = np.ones(len(chosen), dtype=bool)
    kept[1:-1] = ~(same[:-1] & same[1:] & (block[1:-1] == block[:-2]))
    chosen = chosen[kept]
    return chosen, hashes[chosen]


def _joined(parts: Iterable[tuple], gap: bytes = b"") -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of texts put together, with ``gap`` around each: the bytes, where each part begins, and the parts' other values.

    A part is its bytes and some whole numbers.
    """
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size >= JOINED_BYTES:
            yield _put_together(held, gap)
            held, size = [], 0
    if held:
        yield _put_together(held, gap)


def _put_together(parts: list[tuple], gap: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    raw = np.frombuffer(gap + gap.join(part[0] for part in parts) + gap, dtype=np.uint8)
    sizes = np.array([len(part[0]) + len(gap) for part in parts])
    return raw, np.cumsum(sizes) - sizes + len(gap), np.array([part[1:] for part in parts], dtype=np.int64).T


def chunks(texts: Iterable[bytes], reach: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Number of the text, start, length and digest of every chunk, each with the bytes that set its first boundary."""
    # The pieces of a long text overlap by so much that no chunk is lost between them.
    pieces = (
        (data[offset : offset + PIECE_BYTES + GEAR_BYTES + 4 * reach], k, offset)
        for k, data in enumerate(texts)
        for offset in range(0, len(data), PIECE_BYTES)
        if len(data) - offset >= GEAR_BYTES + 2 * reach - 1
    )
    for raw, begins, (numbers, offsets) in _joined(pieces):
        places, hashes = boundaries(raw, np.append(begins[1:], len(raw)), reach)
        piece = np.searchsorted(begins, places, side="right") - 1
        whole = np.flatnonzero(piece[1:] == piece[:-1])
        starts, ends, piece = places[whole], places[whole + 1] + GEAR_BYTES, piece[whole]
        # Where a few letters repeat at once, chunks may have any length, so they count as equal.
        same = hashes[whole] == hashes[whole + 1]
        values = np.where(same, mix(hashes[whole]).view(np.int64), digests(raw, starts, ends))
        yield numbers[piece], starts - begins[piece] + offsets[piece], ends - starts, values


def _around(k: int, data: bytes, first: int, last: int, size: int) -> Iterator[tuple]:
    """``data[first:last]`` in pieces with the text around them.

    With each: ``k``, where its bytes begin in ``data``, and, counted from there, ``first``, ``last`` and where the piece begins.
    """
    for at in range(first, last, PIECE_BYTES):
        begin = max(0, at - size - 3 * UNSPACED)
        yield data[begin : min(last, at + PIECE_BYTES + size) + 3 * UNSPACED], k, begin, first - begin, last - begin, at - begin


def word_runs(stretches: Iterable[tuple], size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Number, start, length and digest of the shortest runs of whole words of ``size`` bytes or more.

    A stretch is a number, a text, and the first byte and the end of what to search. One run begins with each word
    there, and one ends with each word.
    """
    pieces = (piece for stretch in stretches for piece in _around(*stretch, size))
    for raw, begins, (numbers, offsets, firsts, lasts, own) in _joined(pieces, b" " * UNSPACED):
        firsts, lasts, own = firsts + begins, lasts + begins, own + begins
        piece_of = lambda places: np.searchsorted(begins, places, side="right") - 1
        space = (raw == 32) | ((raw >= 9) & (raw <= 13))
        spaces = np.append(0, np.cumsum(space))
        unspaced = np.zeros(len(raw) + 1, dtype=bool)
        unspaced[UNSPACED:-UNSPACED] = spaces[2 * UNSPACED :] == spaces[: -2 * UNSPACED]
        unspaced = unspaced[:-1]
        unspaced &= (raw & 0xC0) != 0x80
        before = np.append(True, space[:-1])
        starts = np.flatnonzero(before & ~space | unspaced)
        ends = np.flatnonzero(~before & space | unspaced)
        start_piece, end_piece = piece_of(starts), piece_of(ends)
        kept = starts >= firsts[start_piece]
        starts, start_piece = starts[kept], start_piece[kept]
        kept = ends <= lasts[end_piece]
        ends, end_piece = ends[kept], end_piece[kept]
        if not len(starts) or not len(ends):
            continue
        # The first end past the shortest length, for every start.
        nearest = np.searchsorted(ends, starts + size)
        found = nearest < len(ends)
        nearest[~found] = 0
        found &= end_piece[nearest] == start_piece
        mine = found & (starts >= own[start_piece]) & (starts < own[start_piece] + PIECE_BYTES)
        # The last start before the shortest length, for every end. Where that start's run has this end, it is known already.
        latest = np.searchsorted(starts, ends - size, side="right") - 1
        late = (latest >= 0) & (start_piece[latest] == end_piece) & (ends[nearest[latest]] != ends)
        late &= (ends > own[end_piece]) & (ends <= own[end_piece] + PIECE_BYTES + size)
        run_starts, run_ends = np.append(starts[mine], starts[latest[late]]), np.append(ends[nearest[mine]], ends[late])
        piece = np.append(start_piece[mine], end_piece[late])
        yield numbers[piece], run_starts - begins[piece] + offsets[piece], run_ends - run_starts, digests(raw, run_starts, run_ends)


def _span_rows(doc_ids: np.ndarray, found: tuple, bits: int) -> pd.DataFrame:
    numbers, starts, sizes, values = found
    return pd.DataFrame({"digest": values, "doc_id": doc_ids[numbers], "span": starts << bits | sizes})


def _chunk_rows(batches: Iterator[pd.DataFrame], reach: int, bits: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for found in chunks(map(utf8, batch["text"]), reach):
            yield _span_rows(batch["doc_id"].to_numpy(), found, bits)


def _word_run_rows(batches: Iterator[pd.DataFrame], reach: int, size: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for found in word_runs(_stretches_of(batch, reach), size):
            yield _span_rows(batch["doc_id"].to_numpy(), found, span_bits(size))


def _stretches_of(batch: pd.DataFrame, reach: int) -> Iterator[tuple[int, bytes, int, int]]:
    for k, (text, stretches) in enumerate(zip(batch["text"], batch["stretches"], strict=True)):
        data = utf8(text)
        for x in stretches:
            yield k, data, max(0, x["start"] - reach), min(len(data), x["end"] + reach)


def _widespread(sample: DataFrame) -> list[int]:
    """Digests of one row in WIDESPREAD or more of the ``sample``, so WIDESPREAD digests at most."""
    place = F.struct("doc_id", "span")
    counts = sample.groupBy("digest").agg(F.count("*").alias("rows"), (F.min(place) != F.max(place)).alias("repeats"))
    often = F.col("rows") > max(SAMPLED, sample.count() / WIDESPREAD)
    return [row["digest"] for row in counts.where(often & F.col("repeats")).collect()]


def _in_sample() -> Column:
    return F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(SAMPLED)) == 0


def _same_digest(widespread: list[int]) -> Window:
    """Rows of one digest; those of a ``widespread`` one in SPREAD parts."""
    if not widespread:
        return Window.partitionBy("digest")
    part = F.when(F.col("digest").isin(widespread), F.pmod(F.xxhash64("doc_id", "span"), F.lit(SPREAD))).otherwise(0)
    return Window.partitionBy("digest", part)


def _stretches(rows: DataFrame, reach: int, size: int) -> DataFrame:
    """Stretches of neighbouring repeated chunks, long enough to lie in a repeated passage of ``size`` bytes."""
    bits = span_bits(size)
    cut = lambda documents: documents.mapInPandas(partial(_chunk_rows, reach=reach, bits=bits), SPANS)
    widespread = _widespread(cut(rows.where(_in_sample())))
    place = F.struct("doc_id", "span")
    same = _same_digest(widespread)
    repeated = (
        cut(rows)
        .select("*", F.min(place).over(same).alias("first"), F.max(place).over(same).alias("last"))
        .where((F.col("first") != F.col("last")) | F.col("digest").isin(widespread))
        .select("doc_id", "span")
    )
    in_text = Window.partitionBy("doc_id").orderBy("span")
    return (
        repeated.withColumn("previous", F.lag("span").over(in_text))
        .withColumn("start", _start(F.col("span"), bits))
        .withColumn("end", _end(F.col("span"), bits))
        # A chunk begins GEAR_BYTES before the end of the last one.
        .withColumn("breaks", F.when(_end(F.col("previous"), bits) >= F.col("start") + GEAR_BYTES, 0).otherwise(1))
        .withColumn("stretch", F.sum("breaks").over(in_text))
        .groupBy("doc_id", "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .where(F.col("end") - F.col("start") > size - 2 * reach)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("stretches"))
    )


def find_repeats(documents: DataFrame, min_bytes: int = MIN_PASSAGE_BYTES) -> DataFrame:
    """Every occurrence of a passage that the ``documents`` hold more than once.

    Needs ``doc_id`` (a whole number) and ``text``. Returns ``doc_id``, ``start`` and ``bytes`` (place and
    length in the text's UTF-8 form), ``first_doc_id`` (the smallest doc_id that has some of it) and
    ``is_first`` (this is the occurrence to keep). A passage has ``min_bytes`` (64 at least) or more and
    begins and ends with whole words, or with whole letters where no space is near. Repeated texts that
    overlap count as one passage. Of a passage that an earlier document holds in part, that part is not
    first; the two rows may then overlap.

    Rows without a doc_id or text are left out, and a row that is repeated whole counts once. Of different
    texts with one doc_id, passages at the same place count as one occurrence.
    """
    if min_bytes < 4 * GEAR_BYTES:
        raise ValueError(f"min_bytes must be {4 * GEAR_BYTES} or more")
    reach = longest_reach(min_bytes)
    bits = span_bits(min_bytes)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").dropna()
    stretches = stored(_stretches(rows, reach, min_bytes), "repeated-chunks")
    runs = lambda texts: texts.join(stretches, "doc_id").mapInPandas(partial(_word_run_rows, reach=reach, size=min_bytes), SPANS)
    widespread = _widespread(runs(rows.where(_in_sample())))
    place = F.struct("doc_id", "span")
    same = _same_digest(widespread)
    is_widespread = F.col("digest").isin(widespread)
    # In a text that repeats itself at once, what overlaps the first occurrence belongs to it.
    is_first = (F.col("first.doc_id") == F.col("doc_id")) & (_start(F.col("span"), bits) < _end(F.col("first.span"), bits))
    found = stored(
        runs(rows)
        .select("*", F.min(place).over(same).alias("first"), F.max(place).over(same).alias("last"))
        .where((F.col("first") != F.col("last")) | is_widespread)
        .select(
            "doc_id",
            "span",
            F.col("first.doc_id").alias("first_doc_id"),
            is_first.alias("is_first"),
            # The first of a part only; the first of all parts is known when all are written.
            F.when(is_widespread, F.struct("digest", "first")).alias("part"),
        ),
        "repeated-runs",
    )
    repeated = found.drop("part")
    if widespread:
        firsts = found.where("part IS NOT NULL").groupBy("part.digest").agg(F.min("part.first").alias("first"))
        number = lambda value: F.lit(value).cast("long")
        # One entry for each widespread digest, so WIDESPREAD at most.
        entries = [x for digest, first in firsts.collect() for x in (number(digest), F.struct(number(first.doc_id).alias("doc_id"), number(first.span).alias("span")))]
        if entries:
            repeated = found.withColumn("first", F.create_map(*entries)[F.col("part.digest")]).select(
                "doc_id", "span", F.coalesce("first.doc_id", "first_doc_id").alias("first_doc_id"), F.coalesce(is_first, "is_first").alias("is_first")
            )
    repeated = (
        repeated.repartition("doc_id")
        .withColumn("start", _start(F.col("span"), bits))
        .withColumn("end", _end(F.col("span"), bits))
    )
    in_text = Window.partitionBy("doc_id", "is_first").orderBy("start", "end")
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    return (
        repeated.withColumn("breaks", F.when(F.col("start") <= reached, 0).otherwise(1))
        .withColumn("run", F.sum("breaks").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "is_first", "run")
        .agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("bytes"), F.min("first_doc_id").alias("first_doc_id"))
        .select("doc_id", "start", "bytes", "first_doc_id", "is_first")
    )


def cut_repeats(documents: DataFrame, min_bytes: int = MIN_PASSAGE_BYTES) -> DataFrame:
    """``documents`` with every repeated passage cut out of ``text`` but for its first occurrence.

    Documents without repeats, and those without a doc_id, stay as they are. The other columns stay.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        left = []
        for text, found in zip(texts, spans, strict=True):
            if found is not None and text is not None:
                data, kept, at = utf8(text), [], 0
                for span in sorted(found, key=lambda x: x["start"]):
                    kept.append(data[at : span["start"]])
                    at = span["start"] + span["bytes"]
                text = b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")
            left.append(text)
        return pd.Series(left, dtype=object)

    spans = (
        find_repeats(documents, min_bytes)
        .where(~F.col("is_first"))
        .groupBy(F.col("doc_id").alias("cut_doc_id"))
        .agg(F.collect_list(F.struct("start", "bytes")).alias("cut_spans"))
    )
    joined = documents.join(spans, F.col("doc_id") == F.col("cut_doc_id"), "left")
    return joined.withColumn("text", cut("text", "cut_spans")).select(*[documents[f"`{name}`"] if name != "text" else "text" for name in documents.columns])


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that repeat within or across documents, one row per occurrence."""
    return find_repeats(table(spark, folder, "documents"))
