"""Helpers shared by the corpus operators: readers, hashes and membership filters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.stages import cut_lineage, scratch_tables

#: A membership filter has at least KEY_BITS bits for each key, within these bounds: 8 MB to 128 MB, enough for 67 million keys.
KEY_BITS, LEAST_BITS, MOST_BITS = 16, 1 << 26, 1 << 30
_PART_WORDS = 1 << 14


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs``, stored with a distinct long ``_row`` for each row, whatever ids the rows have or share."""
    return cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")


def utf8(text) -> Column:
    """The text's UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def small_batches(batches: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The same rows in smaller tables, so that what is made of long texts is handed on before the next ones are read."""
    for b in batches:
        for at in range(0, len(b), rows):
            yield b.iloc[at : at + rows]


class Hashes:
    """Hashes of all substrings of a byte string at once.

    The hash of a substring is a polynomial over its bytes (modulo 2**64), taken
    as the difference of two prefix values and shifted to position 0.  Equal
    substrings have equal hashes wherever they stand.  Instead of bytes (uint8) the
    string can hold hashes (uint64), such as those of words.
    """

    _base = 0x9E3779B97F4A7C15
    _inverse = pow(_base, -1, 1 << 64)
    _up = np.ones(1, np.uint64)
    _down = np.ones(1, np.uint64)
    _code = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)

    def __init__(self, data: np.ndarray):
        n = len(data)
        if len(Hashes._up) <= n:
            size = max(2 * n, 1 << 16)
            Hashes._up = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, self._base, np.uint64)])
            Hashes._down = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, self._inverse, np.uint64)])
        self.prefix = np.zeros(n + 1, np.uint64)
        codes = self._code[data] if data.dtype == np.uint8 else data
        np.cumsum(codes * self._up[:n], out=self.prefix[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.prefix[end] - self.prefix[start]) * self._down[start])

    def windows(self, length: int) -> np.ndarray:
        """The hash of the substring of this length at every position where one starts."""
        n = max(0, len(self.prefix) - length)
        return mix((self.prefix[length:] - self.prefix[:n]) * self._down[:n])


#: Bytes with A-Z in lower case, and those that are no white space.
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
NOT_SPACE = np.array([c != 32 and not 9 <= c <= 13 for c in range(256)])
#: Bytes of ASCII letters and digits and of all other scripts.
LETTERS = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])


def word_edges(data: np.ndarray, part_of_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text (uint8) start and end."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = part_of_word[data]
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def word_ids(text: bytes, part_of_word: np.ndarray = NOT_SPACE) -> np.ndarray:
    """64-bit ids of the text's words in order, A-Z lower-cased, the same in every process."""
    data = LOWER[np.frombuffer(text, np.uint8)]
    return Hashes(data).of(*word_edges(data, part_of_word))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that every bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def membership_filter(keys: DataFrame, key: str) -> np.ndarray:
    """A bit table in which the bit of every (well mixed) 64-bit key is set, sized by the number of distinct keys.

    The executors fold the keys into parts of the table, so what reaches the driver
    is at most MOST_BITS.  A key that is not in the table may pass by chance, up to that
    bound at most one in KEY_BITS; callers settle such cases by an exact join afterwards.
    """
    bit = F.pmod(F.col(key), F.lit(MOST_BITS))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("bit", F.lit(64)).cast("int"))
    words = keys.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(mask).alias("bits"))

    def join_words(group: pd.DataFrame) -> pd.DataFrame:
        part = np.zeros(_PART_WORDS, np.int64)
        np.bitwise_or.at(part, group["word"].to_numpy() % _PART_WORDS, group["bits"].to_numpy())
        return pd.DataFrame({"part": group["part"].iloc[:1], "bits": [part.tobytes()]})

    with scratch_tables(keys.sparkSession, "filter") as store:
        words = store(words)
        n_keys = words.agg(F.sum(F.bit_count("bits"))).first()[0] or 0
        size = min(MOST_BITS, max(LEAST_BITS, 1 << (KEY_BITS * n_keys).bit_length()))
        table = np.zeros((size // 64 // _PART_WORDS, _PART_WORDS), np.uint64)
        part = F.floor(F.pmod("word", F.lit(size // 64)) / _PART_WORDS).cast("int")
        for row in words.withColumn("part", part).groupBy("part").applyInPandas(join_words, "part int, bits binary").collect():
            table[row["part"]] = np.frombuffer(row["bits"], np.uint64)
    return table.ravel()


def may_contain(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the keys (uint64) have their bit set in a ``membership_filter``."""
    bit = keys & np.uint64(64 * len(table) - 1)
    return (table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) != 0
