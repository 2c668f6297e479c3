"""Document quality from its words and from the record of its site.

A logistic regression on the words of a document gives evidence for or against it. Labels
also tell how good a site is, on the level of its host and of its paths: a path with few
labels is shrunk toward its host, and a host with few labels toward the average of all.
How strongly follows from how much the sites differ (empirical Bayes).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from taxonomist.llm.storage import stored
from taxonomist.llm.textarrays import blocks, lower_ascii, mix, text_bytes, words

FEATURE_BITS = 17
TRAINING_ROWS = 20_000  # about as many labelled documents fit the regression
ROUNDS = 150
STEP = 0.5
PENALTY = 2e-5


def _shape(data: np.ndarray, bounds: np.ndarray, row: np.ndarray, hashes: np.ndarray) -> list[np.ndarray]:
    """Shares of capitals, symbols, digits and repeated words, and the length, in coarse steps."""
    count = len(bounds) - 1
    size = np.maximum(np.diff(bounds), 1)

    def share(flags: np.ndarray) -> np.ndarray:
        at = np.searchsorted(bounds, np.flatnonzero(flags), "right") - 1
        return np.bincount(at, minlength=count) / size

    n = np.bincount(row, minlength=count)
    same = (row[1:] == row[:-1]) & (hashes[1:] == hashes[:-1])
    kinds = [share((data >= 65) & (data <= 90)), share((data > 32) & (data < 65)),
             share((data > 90) & (data < 97) | (data > 122) & (data < 127)),
             np.bincount(row[1:][same], minlength=count) / np.maximum(n, 1)]
    return [*(np.ceil(np.log2(k * 64 + 1) * 2) for k in kinds), np.floor(np.log2(n + 1))]


@F.arrow_udf(ArrayType(IntegerType()))
def features(texts: pa.Array) -> pa.Array:
    """Distinct feature numbers of a text: its lower-cased words without punctuation, and its shape."""
    offsets, values = [0], []
    for part in blocks(texts):
        data, bounds = text_bytes(part)
        lower = lower_ascii(data)
        letters = np.where((lower >= 97) & (lower <= 122) | (lower >= 128), lower, 32).astype(np.uint8)
        found = words(letters, bounds)
        shape = _shape(data, bounds, *words(lower, bounds)[:2])
        row = np.concatenate([found.row, *[np.arange(len(part))] * len(shape)])
        code = np.concatenate([found.hash, *(mix(s.astype(np.uint64) + np.uint64(1000 * i + 1))
                                             for i, s in enumerate(shape))])
        keys = np.unique((row.astype(np.int64) << FEATURE_BITS)
                         | (code >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
        offsets += (offsets[-1] + np.cumsum(np.bincount(keys >> FEATURE_BITS,
                                                        minlength=len(part)))).tolist()
        values.append(keys & ((1 << FEATURE_BITS) - 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(
        np.concatenate([np.zeros(0, np.int64), *values]).astype(np.int32)))


def fit(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, the last one for the constant, by adaptive gradient steps."""
    weights = np.zeros((1 << FEATURE_BITS) + 1)
    if not len(good):
        return weights
    weights[-1] = np.log((good.sum() + 1) / (len(good) - good.sum() + 1))
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feature = np.concatenate(rows)
    squares = np.full(len(weights), 1e-8)
    for _ in range(ROUNDS):
        error = 1 / (1 + np.exp(-np.bincount(row, weights[feature], len(rows)) - weights[-1])) - good
        slope = np.append(np.bincount(feature, error[row], len(weights) - 1), error.sum()) / len(rows)
        slope[:-1] += PENALTY * weights[:-1]
        squares += slope ** 2
        weights -= STEP * slope / np.sqrt(squares)
    return weights


def fit_classifier(labelled: DataFrame) -> np.ndarray:
    """Fit on `text` and `good` (boolean) of about TRAINING_ROWS rows, drawn by the hash of `doc_id`."""
    total = labelled.count()
    part = min(1.0, TRAINING_ROWS / max(total, 1))
    drawn = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(part * (1 << 20)))
    table = drawn.select(features(F.col("text")).alias("features"), "good").toArrow()
    return fit([np.asarray(x.values) for x in table["features"]],
               np.asarray(table["good"].to_numpy(), float))


def evidence(text: Column, weights: np.ndarray, spark) -> Column:
    """Log odds that a text is good. A null text has only the shape of an empty one."""
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def logit(found: pa.Array) -> pa.Array:
        values, bounds = np.asarray(found.values), np.asarray(found.offsets)
        row = np.repeat(np.arange(len(found)), np.diff(bounds))
        return pa.array(np.bincount(row, shared.value[values[bounds[0]:bounds[-1]]], len(found))
                        + shared.value[-1])

    return logit(features(text))


def site_rates(labelled: DataFrame) -> DataFrame:
    """Posterior share of good documents of each host and path, and the average of all.

    labelled: host, path and good. Returns host, path, rate and average. The prior counts of each level
    are estimated from the spread of the rates on that level, by the method of moments.
    """
    paths = stored(labelled.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("good").cast("long")).alias("good")))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))

    def prior(groups: DataFrame) -> tuple[float, float]:
        """The overall rate, and how many labels the prior is worth."""
        r = groups.agg(F.sum("good").alias("good"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("k"),
                       F.sum(F.col("good") * F.col("good") / F.col("n")).alias("squares"),
                       F.sum(F.col("n").cast("double") * F.col("n")).alias("nn")).first()
        if not r.n:
            return 0.5, 1.0
        rate = (r.good + 0.5) / (r.n + 1)
        chance = rate * (1 - rate)
        between = (r.squares - r.n * (r.good / r.n) ** 2 - (r.k - 1) * chance) / max(r.n - r.nn / r.n, 1)
        return rate, min(max(chance / max(between, 1e-9) - 1, 1.0), 1e4)

    rate, host_worth = prior(hosts)
    _, path_worth = prior(paths)
    of_host = hosts.select(F.col("host").alias("of_host"), (
        (F.col("good") + rate * host_worth) / (F.col("n") + host_worth)).alias("host_rate"))
    return paths.join(of_host, F.col("host").eqNullSafe(F.col("of_host"))).select(
        "host", "path", "host_rate", ((F.col("good") + F.col("host_rate") * path_worth)
                                      / (F.col("n") + path_worth)).alias("rate"),
        F.lit(rate).alias("average"))


def classify(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, quality (0 to 1), site_rate and kept (quality of at least 1/2) of each document.

    documents: doc_id, text, host and path. labels: doc_id and good; rows with a null are no labels.
    A site without labels has the rate of its host, or else the average. Without any label, quality is 1/2.
    """
    spark = documents.sparkSession
    labelled = documents.join(labels.filter("good is not null").select("doc_id", "good"), "doc_id")
    weights = fit_classifier(labelled.select("doc_id", "text", "good"))
    rates = site_rates(labelled.select("host", "path", "good"))
    paths = stored(rates.select(F.col("host").alias("h"), F.col("path").alias("p"), "rate"))
    hosts = stored(rates.select(F.col("host").alias("hh"), "host_rate", "average").distinct())
    average = hosts.agg(F.coalesce(F.max("average"), F.lit(0.5))).first()[0]
    logit = lambda p: F.log(p / (1 - p))
    site = F.coalesce("rate", "host_rate", F.lit(average))
    return documents.select("doc_id", "host", "path", evidence(F.col("text"), weights, spark).alias("e")) \
        .join(paths, F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("p")), "left") \
        .join(hosts, F.col("host").eqNullSafe(F.col("hh")), "left") \
        .select("doc_id", site.alias("site_rate"), (
            1 / (1 + F.exp(-(F.col("e") + logit(site) - logit(F.lit(average)))))).alias("quality")) \
        .select("*", (F.col("quality") >= 0.5).alias("kept"))
