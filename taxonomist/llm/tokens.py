"""Token ids of texts, encoded with the tokenizers library."""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from taxonomist.llm.textarrays import blocks, hash_spans, is_break, text_bytes

REMEMBERED = 150_000
PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")

# How byte-level vocabularies write a byte: printable ones as they are, all others as the
# characters from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing their ids.

    No token of the supported vocabularies spans the start of white space, or the place between a letter and
    a common punctuation mark. White space after a character like the no-break space is not a start, since both
    belong together; the test for it also matches typographic quotes, which does no harm.
    """
    gap = is_break(data)
    before = np.concatenate([[0, 0, 0], data])
    third, second, last = before[:-3], before[1:-2], before[2:-1]
    wide = ((second == 0xC2) & ((last == 0x85) | (last == 0xA0))
            | (third == 0xE2) & ((second == 0x80) | (second == 0x81))
            | (third == 0xE1) & (second == 0x9A) | (third == 0xE3) & (second == 0x80))
    first = gap & ~wide
    first[1:] &= ~gap[:-1]
    letter = (last | 32 >= 97) & (last | 32 <= 122)
    first |= letter & np.isin(data, np.frombuffer(b".,!?:;", np.uint8))
    first[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    return np.flatnonzero(first)


class Encoder:
    """Encodes texts piece by piece and remembers the ids of the pieces it met lately."""

    def __init__(self, specification: str):
        self.specification = specification
        self.tokenizer, self.recent, self.older = None, {}, {}

    def __reduce__(self):
        return Encoder, (self.specification,)

    def _start(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(self.specification)
        self.folds = '"Lowercase"' in self.specification

    def _learn(self, pieces: dict[int, bytes]) -> None:
        """Remember the ids of new pieces. A plain word needs no splitting: it goes straight to the model."""
        if self.tokenizer is None:
            self._start()
        tokenize, keys, texts = self.tokenizer.model.tokenize, [], []
        for key, piece in pieces.items():
            text = piece.decode()
            if PLAIN_WORD.fullmatch(text, text.startswith(" ")):
                word = text.lstrip(" ").lower() if self.folds else text
                word = word.replace(" ", chr(BYTE_LETTERS[32])) if text.isascii() else (
                    word.encode().decode("latin-1").translate(BYTE_LETTERS))
                self.recent[key] = array("I", [t.id for t in tokenize(word)]).tobytes()
            else:
                keys.append(key)
                texts.append(text)
        for key, found in zip(keys, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            self.recent[key] = array("I", found.ids).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's number of ids, and the ids of all texts."""
        data, bounds = text_bytes(texts)
        starts = piece_starts(data, bounds)
        keys, first, which = np.unique(hash_spans(data, np.ones(len(data), bool), starts),
                                       return_index=True, return_inverse=True)
        if len(self.recent) > REMEMBERED:
            self.recent, self.older = {}, self.recent
        ends, new = np.append(starts[1:], len(data)), {}
        keys = keys.tolist()
        for i, key in enumerate(keys):
            if key not in self.recent:
                if key in self.older:
                    self.recent[key] = self.older[key]
                else:
                    new[key] = data[starts[first[i]]:ends[first[i]]].tobytes()
        self._learn(new)
        ids = [self.recent[key] for key in keys]
        size = np.array([len(x) // 4 for x in ids], np.int64)
        at = (np.cumsum(size) - size)[which] if len(ids) else np.zeros(0, np.int64)
        size = size[which] if len(ids) else at
        done = np.cumsum(size)
        chosen = np.arange(done[-1] if len(done) else 0) + np.repeat(at - (done - size), size)
        before = np.concatenate([[0], done])[np.searchsorted(starts, bounds)]
        return np.diff(before), np.frombuffer(b"".join(ids), np.int32)[chosen]


def token_ids(text: Column, tokenizer_file: str, end_id: int, spark: SparkSession) -> Column:
    """Array of a text's ids and `end_id`; a null text is empty.

    tokenizer_file: a word-level or byte-level BPE vocabulary in the library's JSON format. The
    driver reads it and sends it to the workers, each of which keeps one encoder.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(Encoder(file.read()))

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        counts, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        for part in blocks(texts):
            count, found = shared.value.encode(part)
            counts.append(count + 1)
            ids.append(np.insert(found, np.cumsum(count), end_id).astype(np.int32))
        return pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)),
            pa.array(np.concatenate(ids)))

    return encoded(text)
