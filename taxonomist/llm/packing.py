"""Packing pieces of tokenised documents into sequences of equal length.

Only the histogram of piece lengths is packed, at the driver: lengths are placed longest
first, each into the pack with the most free space, and packs with the same contents are
one pattern with a count. Pieces then find their place by their rank among the pieces
of their length.
"""

from __future__ import annotations

import heapq
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonomist.llm.ordering import with_running_totals
from taxonomist.llm.storage import stored
from taxonomist.llm.tokens import token_ids

SEQUENCE_TOKENS = 1024


def cut(ids: Column, size: int = SEQUENCE_TOKENS) -> Column:
    """Array of a document's pieces: start, length and CRC-32 of the ids.

    All pieces but the last have `size` ids. The CRC-32 is that of the ids as little-endian
    unsigned 32-bit integers.
    """

    @F.arrow_udf("array<struct<start:long,length:long,ids_crc32:long>>")
    def pieces(column: pa.Array) -> pa.Array:
        bounds = np.asarray(column.offsets).astype(np.int64)
        values = np.ascontiguousarray(np.asarray(column.values), "<u4")
        counts = -(-np.diff(bounds) // size)
        ends = np.cumsum(counts)
        start = (np.arange(counts.sum()) - np.repeat(ends - counts, counts)) * size
        at = np.repeat(bounds[:-1], counts) + start
        length = np.minimum(size, np.repeat(bounds[1:], counts) - at)
        crc = [zlib.crc32(values[a:a + n]) for a, n in zip(at, length)]
        return pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], ends]).astype(np.int32)),
            pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(crc, pa.int64())],
                                       ["start", "length", "ids_crc32"]))

    return pieces(ids)


def pack_histogram(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (lengths in one sequence) and how many sequences have each.

    counts: number of pieces by length, from 1 to `size`.
    """
    packs: dict[int, list] = {}  # free space to patterns and their counts
    free: list[int] = []  # the free spaces that occur, negative, as a heap
    done = []

    def add(space: int, pattern: tuple[int, ...], count: int) -> None:
        if not space:
            done.append((pattern, count))
            return
        if not packs.get(space):
            packs[space] = []
            heapq.heappush(free, -space)
        packs[space].append((pattern, count))

    for length in sorted(counts, reverse=True):
        left, changed = counts[length], []
        while left and free and -free[0] >= length:
            space = -free[0]
            pattern, count = packs[space].pop()
            if not packs[space]:
                heapq.heappop(free)
            fits = min(left, count)
            if fits < count:
                add(space, pattern, count - fits)
            left -= fits
            add(space - length, (*pattern, length), fits)
        if left:
            each = size // length
            full, rest = divmod(left, each)
            changed = [((length,) * each, full), ((length,) * rest, 1)]
        for pattern, count in changed:
            if pattern and count:
                add(size - length * len(pattern), pattern, count)
    return done + [x for patterns in packs.values() for x in patterns]


def pack(pieces: DataFrame, order: list[str], size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset, the piece's place in its sequence, gapless from 0.

    pieces: `length` from 1 to `size`, and the columns `order`, which together identify a piece. Equal
    pieces may swap places. The driver receives one count for each length, and sends back
    the patterns that it made of them.
    """
    ranked = stored(with_running_totals(pieces, ["length", *order], "place"))
    counts = {r.length: r.n for r in
              ranked.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    begin = dict(zip(sorted(counts), np.cumsum([0, *(counts[x] for x in sorted(counts))]).tolist()))
    slots, sequences = [], 0
    for pattern, count in pack_histogram(counts, size):
        offset = 0
        for length in pattern:
            slots.append((length, begin[length], begin[length] + count, sequences, offset))
            begin[length] += count
            offset += length
        sequences += count
    table = pieces.sparkSession.createDataFrame(
        slots, "slot_length long, from_place long, to_place long, first_sequence long, offset long")
    here = (F.col("length") == F.col("slot_length")) & (F.col("place") >= F.col("from_place")) & (
        F.col("place") < F.col("to_place"))
    # The patterns depend on `size`, not on the number of pieces.
    return ranked.join(F.broadcast(table), here).select(
        *pieces.columns,
        (F.col("first_sequence") + F.col("place") - F.col("from_place")).alias("sequence_id"), "offset")


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int,
                   size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise documents and pack them: one row for each piece.

    Returns doc_id, start (the document's ids before the piece), length, ids_crc32, doc_tokens, sequence_id
    and offset. Each document's ids are followed by `end_id`, so a null or empty text has one id.
    """
    ids = token_ids(F.col("text"), tokenizer, end_id, documents.sparkSession)
    cuts = documents.select("doc_id", cut(ids, size).alias("pieces"))
    last = F.element_at("pieces", -1)
    pieces = stored(cuts).select("doc_id", F.explode("pieces").alias("piece"),
                                 (last["start"] + last["length"]).alias("doc_tokens"))
    return pack(pieces.select("doc_id", "piece.*", "doc_tokens"), ["doc_id", "start"], size)
