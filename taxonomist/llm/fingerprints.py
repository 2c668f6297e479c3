"""Document fingerprints by one-permutation MinHash, with SQL functions only.

Each run of five words is hashed once. The hash's top bits choose one of BINS bins and
each bin keeps its smallest hash. An empty bin takes the value of a filled bin that it
draws in its own fixed pseudo-random order, so texts that fill the same bins draw alike. The fingerprint packs the lowest eight bits of every bin; unrelated texts agree in
1 of 256 bins by chance, which `likeness` corrects.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BIN_BITS = 7
BINS = 1 << BIN_BITS
TRIES = 4
SHINGLE_WORDS = 5
WORD_BREAKS = " \t\n\u000b\f\r"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _bin(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - BIN_BITS)


def _first_of_bins(hashes: Column) -> Column:
    """The smallest hash of each filled bin; sorted hashes have a bin's hashes together."""
    return _let(F.sort_array(hashes), lambda ranked: F.filter(
        ranked, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(ranked, i - 1)))))


def _pack(filled: Column) -> Column:
    """Two hexadecimal digits for each bin.

    An empty bin takes the value of the first filled bin in its own sequence of TRIES bins. If all of
    those are empty, it takes that of the filled bin with the least hash of both numbers.
    """

    def digits(bins: Column) -> Column:
        def held(number: Column) -> Column:
            return _let(F.array_position(bins, number.cast("long")), lambda at: F.when(
                at > 0, F.get(filled, (at - 1).cast("int")).bitwiseAND(F.lit(255))))

        def drawn(number: Column) -> Column:
            return F.array_min(F.transform(filled, lambda x: F.shiftleft(
                F.hash(number, _bin(x)).cast("long"), 8).bitwiseOR(x.bitwiseAND(F.lit(255))))
            ).bitwiseAND(F.lit(255))

        def value(number: Column) -> Column:
            tries = (held(F.pmod(F.hash(number, F.lit(i)), F.lit(BINS))) for i in range(TRIES))
            return F.coalesce(held(number), *tries, drawn(number))

        return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda number: F.substring(
            F.hex(value(number) + 256), F.lit(2), F.lit(2))), "")

    return _let(F.transform(filled, lambda x: _bin(x)), digits)


def fingerprint(text: Column) -> Column:
    """Fingerprint string of a text, equal for equal texts.

    A text of fewer than five words is one run of all its words. A null text, or one without
    a word, has the empty fingerprint.
    """
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WORD_BREAKS))
    words = F.split(trimmed, r"[\x20\x09-\x0D]+")
    hashes = _let(words, lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - (SHINGLE_WORDS - 1), F.lit(1))),
        lambda i: F.xxhash64(*(F.get(w, i + (j - 1)) for j in range(SHINGLE_WORDS)))))
    return F.when(trimmed == "", "").otherwise(_let(_first_of_bins(hashes), _pack))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of five-word runs that two texts have in common, 0 to 1.

    Two empty fingerprints are alike; an empty and another one are not.
    """
    equal = F.size(F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: F.substring(
        one, i * 2 + 1, F.lit(2)) == F.substring(other, i * 2 + 1, F.lit(2))))
    chance = 1 / 256
    return F.when((one == "") | (other == ""), (one == other).cast("double")).otherwise(
        F.greatest((equal / BINS - chance) / (1 - chance), F.lit(0.0)))
