"""Language model scores by context-tree weighting over bytes.

Each byte is eight binary decisions. For every context of up to DEPTH preceding bytes and
every decision, the corpus gives counts of zeros and ones, and so a Krichevsky-Trofimov
estimate. Context-tree weighting mixes the estimates of all depths: a context's weight
against its longer contexts follows from how well each predicts the corpus.

All contexts stay in tables, whatever the size of the corpus. The log probability of each distinct
byte with its context is worked out once. Tasks that score texts hold the most frequent ones
and leave the others to a join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonomist.llm.storage import stored
from taxonomist.llm.textarrays import Tally, blocks, lower_ascii, text_bytes, words

DEPTH = 5
SEGMENT = 1 << 20
FREQUENT = 1 << 20  # entries of each kind that a worker holds, of some 30 bytes each
EDGE = 255  # stands before and after a text; no UTF-8 text contains it
GRAM, WORD = 0, 1


class Frequent:
    """The most frequent keys of one kind and their values.

    Keys are sorted. `places` leads from a key's hash to its position; of keys with the same hash it has the
    most frequent one, and the others take a binary search.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray, n: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.places = np.zeros(1 << max(len(keys) * 2, 2).bit_length(), np.int32)
        rising = np.argsort(n[order])
        self.places[self._hash(self.keys[rising])] = rising

    def _hash(self, keys: np.ndarray) -> np.ndarray:
        bits = len(self.places).bit_length() - 1
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is here, and its value or 0."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys))
        at = self.places[self._hash(keys)]
        other = np.flatnonzero(self.keys[at] != keys)
        at[other] = np.minimum(np.searchsorted(self.keys, keys[other]), len(self.keys) - 1)
        here = np.ones(len(keys), bool)
        here[other] = self.keys[at[other]] == keys[other]
        return here, np.where(here, self.values[at], 0.0)


def grams(data: np.ndarray, bounds: np.ndarray):
    """Row and code of each byte and the end of each text, in parts.

    A code holds the DEPTH bytes before and the byte itself, which is the lowest one.
    """
    lengths = np.diff(bounds) + 1
    ends = np.cumsum(lengths)
    row = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    inside = np.ones(len(row), bool)
    inside[ends - 1] = False
    framed = np.full(DEPTH + len(row), EDGE, np.uint8)
    framed[DEPTH:][inside] = data
    for begin in range(0, len(row), SEGMENT):
        here = row[begin:begin + SEGMENT]
        code = np.zeros(len(here), np.uint64)
        for at in range(begin, begin + DEPTH + 1):
            code <<= np.uint64(8)
            code |= framed[at:at + len(here)]
        # What lies before the start of a text belongs to another one.
        first = ends - lengths - begin
        for place in range(DEPTH):
            own = first[(first + place >= 0) & (first + place < len(here))] + place
            code[own] |= np.uint64((1 << 8 * (DEPTH + 1)) - (1 << 8 * (place + 1)))
        yield here, code


def count_corpus(texts: DataFrame) -> DataFrame:
    """kind (GRAM or WORD), key, n and learned: how often each byte with its context and each word occurs.

    texts: text and learn. n counts all texts, learned those to learn from.
    """

    def rows(kind, learn, tally):
        keys, n = tally.take()
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(keys), kind, np.int8)), pa.array(keys.view(np.int64)), pa.array(n),
             pa.array(n * learn)], ["kind", "key", "n", "learned"])

    def count(batches):
        found = {(kind, learn): Tally() for kind in (GRAM, WORD) for learn in (True, False)}
        for batch in batches:
            for learn in (True, False):
                for part in blocks(batch.column("text").filter(pc.equal(batch.column("learn"), learn))):
                    data, bounds = text_bytes(part)
                    data = lower_ascii(data)
                    found[WORD, learn].add(words(data, bounds).hash)
                    for _, code in grams(data, bounds):
                        found[GRAM, learn].add(code)
            for (kind, learn), tally in found.items():
                if tally.full():
                    yield rows(kind, learn, tally)
        for (kind, learn), tally in found.items():
            yield rows(kind, learn, tally)

    return texts.select("text", "learn").mapInArrow(
        count, "kind byte, key long, n long, learned long").groupBy("kind", "key").agg(
        F.sum("n").alias("n"), F.sum("learned").alias("learned"))


def log_gamma(x: Column) -> Column:
    """Stirling's series after a shift by six, for x of at least 1/2."""
    x = x.cast("double")
    product, y = x, x + 6
    for i in range(1, 6):
        product = product * (x + i)
    return ((y - 0.5) * F.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y * y * y)
            - F.log(product))


def decisions(codes: DataFrame) -> DataFrame:
    """The eight decisions of each code. codes: key, n and learned.

    A node is a context followed by the bits that are already known of the next byte, after a leading
    one. zeros and ones count what is learned, all_zeros and all_ones what occurs.
    """

    def split(batches):
        for batch in batches:
            code, n, learned = (np.asarray(batch.column(x)) for x in ("key", "n", "learned"))
            symbol = (code & 255) | 256
            for bit in range(8):
                one = (symbol >> (7 - bit)) & 1
                columns = [(code & ~255) | (symbol >> (8 - bit)), learned * (1 - one), learned * one,
                           n * (1 - one), n * one]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in columns], ["node", "zeros", "ones", "all_zeros", "all_ones"])

    return codes.select("key", "n", "learned").mapInArrow(
        split, "node long, zeros long, ones long, all_zeros long, all_ones long").groupBy("node").agg(
        *(F.sum(x).alias(x) for x in ("zeros", "ones", "all_zeros", "all_ones")))


def shorter(depth: int) -> Column:
    """A node's own context cut to its last `depth` bytes."""
    return F.col("node").bitwiseAND(F.lit((1 << 8 * (depth + 1)) - 1))


def weigh_contexts(nodes: DataFrame) -> list[DataFrame]:
    """For each depth, shortest first: node, zeros, ones and stop, and what else the longest nodes have.

    stop is the posterior weight of the node's own estimate against those of the longer contexts.
    """
    half = F.log(F.lit(0.5))
    own = (log_gamma(F.col("zeros") + 0.5) + log_gamma(F.col("ones") + 0.5)
           - log_gamma(F.col("zeros") + F.col("ones") + 1) - F.log(F.lit(np.pi)))
    levels = [stored(nodes.withColumn("stop", F.lit(1.0)))]
    longest = levels[0].select("node", "zeros", "ones", own.alias("total"))
    for depth in range(DEPTH - 1, -1, -1):
        level = (levels[-1] if depth < DEPTH - 1 else longest).groupBy(shorter(depth).alias("node")).agg(
            F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("total").alias("longer"))
        level = level.withColumn("own", own)
        best = F.greatest("own", "longer")
        total = half + best + F.log(F.exp(F.col("own") - best) + F.exp(F.col("longer") - best))
        levels.append(stored(level.select("node", "zeros", "ones", total.alias("total"),
                                          F.exp(half + F.col("own") - total).alias("stop"))))
    return levels[::-1]


def mix_estimates(levels: list[DataFrame]) -> DataFrame:
    """The longest nodes with `one`, the mixed probability of a one.

    From the shortest context on, `mixed` gathers the estimates by weight and `left` is the weight
    that remains. The longest context that was learned from takes all of it.
    """
    above = None
    for depth, level in enumerate(levels):
        estimate = (F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1)
        if above is None:
            before, left, alone = F.lit(0.0), F.lit(1.0), F.lit(0.5)
        else:
            level = level.withColumn("parent", shorter(depth - 1)).join(above, "parent")
            before, left, alone = F.col("mixed"), F.col("left"), F.col("alone")
        one = F.when(F.col("zeros") + F.col("ones") > 0, before + left * estimate).otherwise(alone)
        if depth == DEPTH:
            return level.select("node", "all_zeros", "all_ones", one.alias("one"))
        above = level.select(F.col("node").alias("parent"), one.alias("alone"),
                             (before + left * F.col("stop") * estimate).alias("mixed"),
                             (left * (1 - F.col("stop"))).alias("left"))


def code_values(nodes: DataFrame) -> DataFrame:
    """key, n and value, the log10 of its probability, of each byte with its context."""

    def multiply(batches):
        for batch in batches:
            lists = batch.column("nodes")
            row = np.repeat(np.arange(len(lists)), np.asarray(pc.list_value_length(lists)))
            prefix, one, *times = (np.asarray(x) for x in lists.flatten().flatten())
            ones = np.full((len(lists), 256), 0.5)
            ones[row, prefix] = one
            for last in (0, 1):
                used = (prefix >= 128) & (times[last] > 0)
                at, symbol = row[used], (prefix[used] << 1) | last
                value = np.zeros(len(at))
                for bit in range(8):
                    p = ones[at, symbol >> (8 - bit)]
                    value += np.log10(np.where((symbol >> (7 - bit)) & 1, p, 1 - p))
                yield pa.RecordBatch.from_arrays(
                    [pa.array((np.asarray(batch.column("context"))[at] << 8) | (symbol & 255)),
                     pa.array(times[last][used]), pa.array(value)], ["key", "n", "value"])

    # A context has at most 255 nodes.
    return nodes.groupBy(F.shiftright("node", 8).alias("context")).agg(F.collect_list(F.struct(
        F.col("node").bitwiseAND(F.lit(255)).alias("prefix"), "one", "all_zeros", "all_ones")).alias("nodes")) \
        .mapInArrow(multiply, "key long, n long, value double")


def most_frequent(entries: DataFrame) -> Frequent:
    """Up to FREQUENT of the entries (key, n and value): all that occur 2 ** k times or more, for the least such k."""
    size = F.floor(F.log2("n"))
    seen, least = 0, 64
    for r in entries.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        seen += r["count"]
        if seen > FREQUENT:
            break
        least = r["size"]
    rows = entries.filter(size >= least).select("key", "value", "n").toArrow()
    return Frequent(*(np.asarray(rows[name]).astype(kind) for name, kind in (
        ("key", np.int64), ("value", float), ("n", np.int64))))


def score(documents: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score each document by a model of those where `learn` is true; key is unique.

    Returns doc_id, n_bytes, score, n_tokens, n_known, train_tokens and base_score. score: log10 of the
    probability that the model gives the text and its end, after A-Z became a-z. A null text is empty.
    The base is a unigram model: the sum over the words and one end of
    log10((c + 0.5) / (N + 0.5 * (V + 1))), with the token's count c, all N (train_tokens) and the V distinct
    training tokens. n_known counts tokens with c > 0.
    """
    texts = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"),
                             F.coalesce(learn, F.lit(False)).alias("learn"))
    counts = stored(count_corpus(texts))
    levels = weigh_contexts(decisions(counts.filter(F.col("kind") == GRAM)))
    codes = stored(code_values(mix_estimates(levels)))
    by_word = counts.filter(F.col("kind") == WORD).select("key", "n", F.col("learned").cast("double").alias("value"))
    ends = texts.filter("learn").count()
    known = by_word.agg(F.coalesce(F.sum("value"), F.lit(0.0)), F.count_if(F.col("value") > 0)).first()
    tokens, distinct = int(known[0]) + ends, known[1] + bool(ends)
    shared = documents.sparkSession.sparkContext.broadcast((most_frequent(codes), most_frequent(by_word)))

    @F.arrow_udf("n_bytes long, n_words long, score double, n_known long, logs double,"
                 "rare_codes array<long>, rare_words array<long>")
    def scored(texts: pa.Array) -> pa.Array:
        frequent_codes, frequent_words = shared.value
        out, rare = [], ([], [])
        for part in blocks(texts):
            data, bounds = text_bytes(part)
            data, rows = lower_ascii(data), len(part)
            total, unknown = np.zeros(rows), []
            for row, code in grams(data, bounds):
                code = code.view(np.int64)
                here, value = frequent_codes.find(code)
                total += np.bincount(row, value, rows)
                unknown.append((row[~here], code[~here]))
            found = words(data, bounds)
            hashes = found.hash.view(np.int64)
            here, value = frequent_words.find(hashes)
            out.append((np.diff(bounds), np.bincount(found.row, minlength=rows), total,
                        np.bincount(found.row[here & (value > 0)], minlength=rows),
                        np.bincount(found.row[here], np.log10(value[here] + 0.5), rows)))
            for kind, (row, keys) in enumerate([
                    [np.concatenate(x) for x in zip(*unknown)] or [np.zeros(0, np.int64)] * 2,
                    (found.row[~here], hashes[~here])]):
                rare[kind].append((np.bincount(row, minlength=rows), keys))
        columns = [np.concatenate(x) for x in zip(*out)] or [np.zeros(0)] * 5
        lists = []
        for parts in rare:
            lengths, keys = (np.concatenate([np.zeros(0, np.int64), *x]) for x in list(zip(*parts)) or [(), ()])
            lists.append(pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(keys)))
        kinds = (np.int64, np.int64, float, np.int64, float)
        return pa.StructArray.from_arrays(
            [*(pa.array(c.astype(k)) for c, k in zip(columns, kinds)), *lists],
            ["n_bytes", "n_words", "score", "n_known", "logs", "rare_codes", "rare_words"])

    own = stored(texts.select("doc_id", scored(F.col("text")).alias("s")).select("doc_id", "s.*"))
    shared.unpersist()

    def looked_up(column: str, entries: DataFrame) -> DataFrame:
        return own.select("doc_id", F.explode(column).alias("key")).groupBy("doc_id", "key").agg(
            F.count(F.lit(1)).alias("times")).join(entries.select("key", "value"), "key")

    rare_codes = looked_up("rare_codes", codes).groupBy("doc_id").agg(
        F.sum(F.col("times") * F.col("value")).alias("rare_score"))
    rare_words = looked_up("rare_words", by_word).groupBy("doc_id").agg(
        F.sum(F.when(F.col("value") > 0, F.col("times")).otherwise(F.lit(0))).alias("rare_known"),
        F.sum(F.col("times") * F.log10(F.col("value") + 0.5)).alias("rare_logs"))
    norm = float(np.log10(tokens + 0.5 * (distinct + 1)))
    end = float(np.log10(ends + 0.5))
    return own.join(rare_codes, "doc_id", "left").join(rare_words, "doc_id", "left").select(
        "doc_id", "n_bytes", (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + end
         - (F.col("n_words") + 1) * norm).alias("base_score"))
