"""Groups of near-duplicate documents by ProbMinHash, banding and exact verification.

A text is its runs of five words, weighted by how often they occur in it. In each
signature the weighted runs arrive as Poisson processes, and the first arrival in each of
SLOTS slots is kept: two texts agree in a slot with their probability Jaccard similarity.
Texts that agree in a whole band of slots are compared run by run, and those with
SIMILARITY or more are linked. Linked texts and exact copies form a group.

Most texts of a band are linked by a comparison with its best connected text. For those that
are still in different groups, all pairs count: parity bits of their word runs give a lower
bound of the runs in which two texts differ, and only pairs that it can't rule out are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BinaryType, DoubleType, IntegerType, LongType, StructType)

from taxonomist.llm.storage import stored
from taxonomist.llm.textarrays import blocks, mix, shingles, text_bytes, words
from taxonomist.operators.graph import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 25
BAND_SLOTS = 5
# How much more a word run can weigh for its repeats. Texts with a similarity of 0.8 miss all bands once in
# 20,000 times; if all runs that only one of them has are repeated and no others, once in 300 times.
REPEATED = 0.5
SLOTS = BANDS * BAND_SLOTS
PARITY_WORDS = 16  # of 64 bits
CELL = 1024  # texts of a band that are held against as many others at a time


def weighted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and weight of the distinct word runs of each text, sorted by row."""
    row, hashes = shingles(words(*text_bytes(texts)), SHINGLE_WORDS)
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    first = np.flatnonzero(new)
    repeats = np.diff(np.append(first, len(row)))
    return row[first], hashes[first], 1 + REPEATED * (1 - 1 / repeats)


def signatures(row: np.ndarray, hashes: np.ndarray, weight: np.ndarray, count: int) -> np.ndarray:
    """Signature of each of `count` rows: 32 bits of the first element to arrive in each slot.

    Each round draws the next arrival of all elements that could still be first somewhere;
    an element is done as soon as it arrives later than the first arrivals of all slots.
    """
    unset = np.uint64(0xFFFFFFFFFFFFFFFF)
    first = np.full((count, SLOTS), unset)
    time = np.zeros(len(row))
    step = np.uint64(0)
    while len(row):
        step += np.uint64(0x9E3779B97F4A7C15)
        drawn = mix(hashes ^ step)
        time = time - np.log(((drawn >> np.uint64(12)) + np.uint64(1)) * 2.0 ** -52) / weight
        slot = ((drawn & np.uint64(0xFFF)) * np.uint64(SLOTS)) >> np.uint64(12)
        bits = time.astype(np.float32).view(np.uint32).astype(np.uint64)  # ordered as the times
        np.minimum.at(first.reshape(-1), row * SLOTS + slot.astype(np.int64),
                      (bits << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF)))
        on = bits <= (first.max(axis=1) >> np.uint64(32))[row]
        row, hashes, weight, time = row[on], hashes[on], weight[on], time[on]
        step = step * np.uint64(3)
    return first & np.uint64(0xFFFFFFFF)


def parities(row: np.ndarray, hashes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of distinct 32-bit hashes of each row, and for each bit whether an odd number fall on it.

    The bits in which two texts differ are never more than the hashes that only one of them has.
    """
    short = hashes >> np.uint64(32)
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (short[1:] != short[:-1])
    row, short = row[new], short[new]
    bits = np.zeros(count * PARITY_WORDS, np.uint64)
    word = (short >> np.uint64(6)) % np.uint64(PARITY_WORDS)
    np.bitwise_xor.at(bits, row * PARITY_WORDS + word.astype(np.int64),
                      np.uint64(1) << (short & np.uint64(63)))
    return np.bincount(row, minlength=count), bits.reshape(count, PARITY_WORDS)


@F.arrow_udf(StructType().add("bands", ArrayType(LongType())).add("runs", IntegerType()).add(
    "parity", BinaryType()))
def sketch(texts: pa.Array) -> pa.Array:
    """One hash for each band of a text's signature, and the result of `parities`.

    A text without words has no bands.
    """
    parts, runs, parity = [], [np.zeros(0, np.int64)], []
    for part in blocks(texts):
        row, hashes, weight = weighted_shingles(part)
        slots = signatures(row, hashes, weight, len(part)).reshape(len(part), BANDS, BAND_SLOTS)
        keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), slots.shape[:2])
        for i in range(BAND_SLOTS):
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + slots[:, :, i])
        filled = np.isin(np.arange(len(part)), row)
        parts.append((filled, keys[filled]))
        sizes, bits = parities(row, hashes, len(part))
        runs.append(sizes)
        parity += [x.tobytes() for x in bits]
    filled = np.concatenate([np.zeros(0, bool), *(f for f, _ in parts)])
    keys = np.concatenate([np.zeros((0, BANDS), np.uint64), *(k for _, k in parts)])
    found = pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)),
        pa.array(keys.reshape(-1).view(np.int64)))
    return pa.StructArray.from_arrays(
        [found, pa.array(np.concatenate(runs).astype(np.int32)), pa.array(parity, pa.binary())],
        ["bands", "runs", "parity"])


@F.arrow_udf(BinaryType())
def shingle_set(texts: pa.Array) -> pa.Array:
    """The distinct word runs of a text as sorted 32-bit hashes."""
    out = []
    for part in blocks(texts):
        row, hashes, _ = weighted_shingles(part)
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        ends = np.searchsorted(row, np.arange(len(part) + 1))
        out += [np.unique(short[a:b]).tobytes() for a, b in zip(ends, ends[1:])]
    return pa.array(out, pa.binary())


@F.arrow_udf(DoubleType())
def jaccard(ones: pa.Array, others: pa.Array) -> pa.Array:
    """Jaccard similarity of two results of `shingle_set`."""
    out = []
    for one, other in zip(ones, others):
        a, b = (np.frombuffer(x.as_buffer(), np.uint32) for x in (one, other))
        both = np.sort(np.concatenate([a, b]), kind="stable")
        shared = np.count_nonzero(both[1:] == both[:-1])
        out.append(shared / max(len(both) - shared, 1))
    return pa.array(out, pa.float64())


@F.arrow_udf(ArrayType(StructType().add("i", IntegerType()).add("j", IntegerType())))
def unlike_pairs(one: pa.Array, other: pa.Array) -> pa.Array:
    """Positions of the pairs of two cells that are in different groups and may be similar enough."""

    def columns(cell):
        parity = np.frombuffer(b"".join(cell.field("parity").to_pylist()), np.uint64)
        return (np.asarray(cell.field("group")), np.asarray(cell.field("runs"), dtype=np.int64),
                parity.reshape(-1, PARITY_WORDS))

    most = (1 - SIMILARITY) / (1 + SIMILARITY)  # part of both texts' runs that only one may have
    counts, left, right = [0], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a, b in zip(one, other):
        (group, runs, parity), (groups, sizes, others) = columns(a.values), columns(b.values)
        found = 0
        for i in range(len(runs)):
            apart = np.bitwise_count(others ^ parity[i]).sum(axis=1, dtype=np.int64)
            limit = most * (sizes + runs[i]) + 1e-6
            j = np.flatnonzero((apart <= limit) & (np.abs(sizes - runs[i]) <= limit)
                               & (groups != group[i]))
            left.append(np.full(len(j), i))
            right.append(j)
            found += len(j)
        counts.append(found)
    pairs = pa.StructArray.from_arrays(
        [pa.array(np.concatenate(x).astype(np.int32)) for x in (left, right)], ["i", "j"])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(counts).astype(np.int32)), pairs)


def crowded_bands(texts: DataFrame) -> DataFrame:
    """band, text_id and met for bands with several texts; met: how many texts a text meets in all."""
    members = texts.select("text_id", F.explode("sketch.bands").alias("band"))
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    met = members.join(shared, "band").groupBy("text_id").agg(
        F.sum("size").alias("met"), F.collect_list("band").alias("bands"))
    return met.select(F.explode("bands").alias("band"), "text_id", "met")


def central_pairs(crowded: DataFrame) -> DataFrame:
    """Pairs a < b of each text with the best and the least connected text of each of its bands.

    The best connected text shares most bands with others and so lies in the middle of its
    group. In bands of up to three texts these are all pairs.
    """
    rank = F.struct("met", "text_id")
    ends = crowded.groupBy("band").agg(F.max_by("text_id", rank).alias("most"),
                                       F.min_by("text_id", rank).alias("least"))
    return crowded.join(ends, "band").select(
        "text_id", F.explode(F.array("most", "least")).alias("other")).filter(
        "text_id != other").select(F.least("text_id", "other").alias("a"),
                                   F.greatest("text_id", "other").alias("b")).distinct()


def remaining_pairs(crowded: DataFrame, texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs a < b in a common band that are in different groups and may be similar enough.

    groups: node and component of the texts linked so far. The texts of a band outside its
    largest group are held against all texts of the band, in cells of about CELL texts.
    """
    grouped = stored(crowded.join(groups.withColumnRenamed("node", "text_id"), "text_id", "left").select(
        "band", "text_id", F.coalesce("component", "text_id").alias("group")))
    sizes = grouped.groupBy("band", "group").agg(
        F.count(F.lit(1)).alias("n"), F.expr("bit_xor(xxhash64(text_id))").alias("texts"))
    mixed = sizes.groupBy("band").agg(
        F.sum("n").alias("size"), F.max("n").alias("inner"), F.expr("bit_xor(texts)").alias("texts"),
        F.max_by("group", F.struct("n", "group")).alias("largest")).filter("size > 3 and size > inner")
    # Bands with the same texts would give the same pairs.
    mixed = stored(mixed.groupBy("size", "texts").agg(F.min_by(
        F.struct("band", "largest", "inner"), "band").alias("b")).select(
        "b.*", (F.col("size") - F.col("b.inner")).alias("outer")))
    outside = F.col("group") != F.col("largest")
    placed = grouped.join(mixed, "band").select(
        "band", "text_id", F.xxhash64("group").alias("group"), outside.alias("outside"),
        F.expr(f"pmod(xxhash64(text_id), ceil(if(group != largest, outer, inner) / {CELL}))").alias("cell"),
        F.ceil(F.col("outer") / CELL).alias("outer_cells"), F.ceil(F.col("inner") / CELL).alias("inner_cells"))
    own = texts.select("text_id", "sketch.runs", "sketch.parity")
    cells = stored(placed.join(own, "text_id").groupBy(
        "band", "outside", "cell", "outer_cells", "inner_cells").agg(
        F.collect_list(F.struct("text_id", "group", "runs", "parity")).alias("texts")))
    partners = F.expr("""concat(
        transform(sequence(cell, outer_cells - 1), x -> struct(true as outside, x as cell)),
        transform(sequence(0L, inner_cells - 1), x -> struct(false as outside, x as cell)))""")
    ones = cells.filter("outside").select("band", F.col("texts").alias("one"), F.explode(partners).alias("p"))
    met = ones.select("band", "one", "p.*").join(
        cells.select("band", "outside", "cell", F.col("texts").alias("other")), ["band", "outside", "cell"])
    numbers = [F.transform(c, lambda x: F.struct(x["group"], x["runs"], x["parity"])) for c in ("one", "other")]
    found = met.select(F.col("one.text_id").alias("one"), F.col("other.text_id").alias("other"),
                       F.explode(unlike_pairs(*numbers)).alias("pair"))
    a, b = F.col("one")[F.col("pair.i")], F.col("other")[F.col("pair.j")]
    return found.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs a, b with SIMILARITY or more. sets: doc_id and its `shingle_set`."""
    compared = pairs.join(sets.toDF("a", "runs_a"), "a").join(sets.toDF("b", "runs_b"), "b")
    return compared.select("a", "b", jaccard("runs_a", "runs_b").alias("similarity")).filter(
        F.col("similarity") >= SIMILARITY).select("a", "b")


def linked_groups(own: DataFrame, texts: DataFrame) -> DataFrame:
    """node and component of all texts with a near duplicate. own: doc_id, text."""
    crowded = stored(crowded_bands(texts))
    sets = own.select("doc_id", shingle_set(F.col("text")).alias("runs"))
    groups = stored(connected_components(stored(similar_pairs(central_pairs(crowded), sets))))
    pairs = stored(remaining_pairs(crowded, texts, groups))
    if pairs.isEmpty():
        return groups
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    sets = stored(own.join(wanted, "doc_id", "left_semi").select(
        "doc_id", shingle_set(F.col("text")).alias("runs")))
    links = stored(similar_pairs(pairs, sets))
    return connected_components(links.unionByName(
        groups.filter("node != component").select(F.col("node").alias("a"), F.col("component").alias("b"))))


def near_duplicate_groups(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, text_id and class_id.

    text_id: the smallest id among the documents with exactly this text. class_id: the
    smallest id of the document's group; it is its own id if it has no near duplicate. A null
    text is like no other; texts without words are only alike if they are equal. key must be unique.
    """
    own = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    signed = stored(own.select("doc_id", F.unhex(F.md5("text")).alias("hash"),
                               sketch(F.col("text")).alias("sketch")))
    texts = stored(signed.filter("hash is not null").groupBy("hash").agg(
        F.min("doc_id").alias("text_id"), F.first("sketch").alias("sketch")))
    groups = linked_groups(own, texts)
    return signed.select("doc_id", "hash").join(texts.select("hash", "text_id"), "hash", "left").join(
        groups.select(F.col("node").alias("text_id"), "component"), "text_id", "left").select(
        "doc_id", F.coalesce("text_id", "doc_id").alias("text_id"),
        F.coalesce("component", "text_id", "doc_id").alias("class_id"))
