"""Language identification by Bloom filters that answer with a set of languages.

A Bloom filter per language would need one lookup per language and n-gram. Here all
filters share their slots: each slot is a bit mask of languages, and the AND of an
n-gram's slots is the set of languages whose filters contain it. More languages than a mask
has bits take several masks for each slot. A text's language is
the one that contains most of its n-grams, after correction for false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonomist.llm.textarrays import SEGMENT_BYTES, Tally, blocks, mix, text_bytes

GRAM_BYTES = 4
SLOT_BITS = 20
LOOKUPS = 2
MASK_LANGUAGES = 63  # each slot has a mask for every so many languages

# A language contains an n-gram if the n-gram's share of the language's n-grams is at
# least MIN_SHARE, and at least MIN_OF_BEST of its share in the language that uses it most.
# Texts with a wrong label then leave no trace, however many there are.
MIN_SHARE = 2e-6
MIN_OF_BEST = 0.2

UNKNOWN = "und"


class LanguageFilter(NamedTuple):
    """Masks by part of the languages and slot, and each language's share of set slots."""

    languages: list[str]
    masks: np.ndarray
    filled: np.ndarray


def grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and code of every run of GRAM_BYTES bytes of the lower-cased texts, in parts.

    ASCII characters that are no letters count as spaces; runs with two of them in a row
    tell nothing about a language and are left out.
    """
    data, bounds = text_bytes(pc.utf8_lower(texts))
    for begin in range(0, len(data), SEGMENT_BYTES):
        part = data[begin:begin + SEGMENT_BYTES + GRAM_BYTES - 1]
        part = np.where((part >= 128) | ((part >= 97) & (part <= 122)), part, 32).astype(np.uint8)
        count = max(len(part) - GRAM_BYTES + 1, 0)
        codes = np.zeros(count, np.uint32)
        for shift in range(GRAM_BYTES):
            codes = (codes << np.uint32(8)) | part[shift:shift + count]
        inside = np.clip(bounds - begin, 0, len(part))
        rows = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(inside))
        gap = part == 32
        double = np.append(gap[1:] & gap[:-1], False)
        use = rows[:count] == rows[len(rows) - count:]
        for shift in range(GRAM_BYTES - 1):
            use &= ~double[shift:shift + count]
        yield rows[:count][use], codes[use]


def slots(codes: np.ndarray) -> np.ndarray:
    """The LOOKUPS slots of each n-gram, one row per lookup."""
    hashes = mix(codes.astype(np.uint64) + np.uint64(1))
    return np.stack([(hashes >> np.uint64(SLOT_BITS * i)) & np.uint64((1 << SLOT_BITS) - 1)
                     for i in range(LOOKUPS)]).astype(np.int64)


def count_grams(labelled: DataFrame) -> DataFrame:
    """How often each n-gram occurs in each language. labelled: text, lang."""

    def rows(names, tally):
        keys, n = tally.take()
        return pa.RecordBatch.from_arrays(
            [pa.array(list(names), pa.string()).take(pa.array((keys >> np.uint64(32)).astype(np.int64))),
             pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    def count(batches):
        names, found = {}, Tally()
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            numbers = np.array([names.setdefault(x, len(names)) for x in langs.dictionary.to_pylist()], np.uint64)
            numbers, start = numbers[np.asarray(langs.indices)], 0
            for texts in blocks(batch.column("text")):
                for row, codes in grams(texts):
                    found.add((numbers[start + row] << np.uint64(32)) | codes)
                start += len(texts)
            if found.full():
                yield rows(names, found)
        yield rows(names, found)

    return labelled.select("text", "lang").mapInArrow(count, "lang string, gram long, n long") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def learn_languages(documents: DataFrame, text: str = "text", lang: str = "lang") -> LanguageFilter:
    """Fill the filters from all documents that have a text and a language.

    The driver receives at most one mask for each of the 2 ** SLOT_BITS slots and every
    MASK_LANGUAGES languages.
    """
    from taxonomist.llm.storage import stored

    counts = stored(count_grams(documents.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
                                .filter("text is not null and lang is not null")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n")).orderBy("lang").collect()
    languages = [r.lang for r in totals]
    masks = np.zeros((-(-len(languages) // MASK_LANGUAGES), 1 << SLOT_BITS), np.int64)
    if languages:
        numbered = documents.sparkSession.createDataFrame(
            [(r.lang, *divmod(i, MASK_LANGUAGES), r.n) for i, r in enumerate(totals)],
            "lang string, part int, bit int, total long")
        shares = counts.join(F.broadcast(numbered), "lang").select(
            "gram", F.struct((F.col("n") / F.col("total")).alias("share"), "part", "bit").alias("held"))
        table = shares.groupBy("gram").agg(F.max("held.share").alias("most"),
                                           F.collect_list("held").alias("held"))
        least = F.greatest(F.col("most") * MIN_OF_BEST, F.lit(MIN_SHARE))
        held = table.select("gram", F.explode(F.filter("held", lambda x: x["share"] >= least)).alias("x")) \
            .select("gram", "x.part", F.expr("shiftleft(1L, x.bit)").alias("mask"))

        def place(batches):
            for batch in batches:
                at = slots(np.asarray(batch.column("gram")))
                part, mask = (np.tile(np.asarray(batch.column(c)), LOOKUPS) for c in ("part", "mask"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part), pa.array(at.ravel()), pa.array(mask)], ["part", "slot", "mask"])

        filled = held.mapInArrow(place, "part int, slot long, mask long").groupBy("part", "slot").agg(
            F.bit_or("mask").alias("mask")).toArrow()
        masks[np.asarray(filled["part"]), np.asarray(filled["slot"])] = np.asarray(filled["mask"])
    return LanguageFilter(languages, masks, np.array(
        [np.mean((masks[i // MASK_LANGUAGES] >> (i % MASK_LANGUAGES)) & 1) for i in range(len(languages))]))


def _predict_block(texts: pa.Array, model: LanguageFilter) -> tuple[list, np.ndarray, np.ndarray]:
    hits, n = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
    for row, codes in grams(texts):
        at = slots(codes)
        n += np.bincount(row, minlength=len(texts))
        for part, masks in enumerate(model.masks):
            held = masks[at[0]]
            for lookup in at[1:]:
                held &= masks[lookup]
            for bit in range(min(MASK_LANGUAGES, len(model.languages) - part * MASK_LANGUAGES)):
                hits[:, part * MASK_LANGUAGES + bit] += np.bincount(row[(held >> bit) & 1 > 0], minlength=len(texts))
    false = model.filled ** LOOKUPS
    hits = np.clip((hits - n[:, None] * false) / (1 - false), 0, None)
    best = hits.argmax(axis=1)
    most, total = hits.max(axis=1), hits.sum(axis=1)
    letters = np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
                         .to_numpy(zero_copy_only=False), bool)
    names = [model.languages[b] if has else UNKNOWN for b, has in zip(best, letters)]
    return (names, np.where(letters, most / np.maximum(total, 1e-9), 0.0),
            np.where(letters, most / np.maximum(n, 1), 0.0))


def identify(text: Column, model: LanguageFilter, spark) -> Column:
    """Struct of a text's language, score and known share.

    lang_pred: one of the learned languages; `und` if the text is null or has no letter, or if
    nothing was learned. score: the language's part of the n-grams found in any language,
    0 to 1. known: the part of the text's n-grams that the language contains, 0 to 1; it is low
    for text in none of the languages. Ties go to the first language in alphabetical order.
    """
    if not model.languages:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                        F.lit(0.0).alias("known"))
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, known double")
    def predicted(texts: pa.Array) -> pa.Array:
        parts = [_predict_block(x, shared.value) for x in blocks(texts)]
        return pa.StructArray.from_arrays(
            [pa.array([x for p in parts for x in p[0]], pa.string()),
             *(pa.array(np.concatenate([np.zeros(0), *(p[i] for p in parts)])) for i in (1, 2))],
            ["lang_pred", "score", "known"])

    return predicted.asNondeterministic()(text)
