"""Exact removal of long repeated strings, induced from a sample of suffixes.

Sorting every suffix of a corpus takes many times its size.  As in induced
suffix sorting, only sampled suffixes are compared first, and what they show
decides most of the suffixes between them:

1. A position is sampled by the content after it, so equal strings are sampled
   alike.  Suffixes are compared on their first ``length`` bytes, as hashes.
2. Where the windows of two sampled suffixes not more than ``length`` apart are
   repeated, all bytes between are covered, whatever the suffixes between.
3. Only around the ends of repeats the next, denser sample is compared, down to
   single bytes.

The same search runs on a text's words instead of its bytes, where a passage is
long by its number of words.

Spark's external sort and hash aggregation hold the suffix tuples, so their
number is not bound by memory, and a string repeated in very many documents is
counted before it is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.stages import cut_lineage, scratch_tables
from .common import Hashes, may_contain, membership_filter, mix, read, utf8, word_edges

LENGTH = 400
#: Passages of more than 50 words are long, however few bytes they have.
WORDS = 51
#: Each sampled suffix stands for at most WIDTH positions up to it (fewer for short strings); the next sample takes every STEP-th of them.
WIDTH, STEP, GRAM = 128, 8, 16
_PLACE = np.uint64((1 << 31) - 1)
_ROWS = "id long, at int, window long, whole boolean, cell long"


def text_bytes(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8)


def text_words(text: bytes) -> np.ndarray:
    """Hashes of the text's words (runs without white space) as they are written."""
    data = text_bytes(text)
    return Hashes(data).of(*word_edges(data))


class Suffixes:
    """A text's cells: runs of suffixes whose next ``width`` grams have the same least one.

    The text is given as its bytes or words; positions and lengths count these.

    last: the last position of each cell (the sampled suffix); before: the last
    position of the cell before it; key: a hash of the bytes that the windows of
    all suffixes of the cell share.
    """

    def __init__(self, text: np.ndarray, length: int):
        self.hashes = Hashes(text)
        self.length, self.windows = length, len(text) - length + 1
        least = self.hashes.windows(GRAM)
        least = (least & ~_PLACE) | np.arange(len(least), dtype=np.uint64)
        # A window must hold all grams that decide where its cell ends.
        width = min(WIDTH, 1 << ((length - GRAM) // 2).bit_length() - 1)
        reach = 1
        while reach < width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        last = np.flatnonzero(np.diff(least & _PLACE))
        before = np.r_[-1, last[:-1]]
        starts = before + 1 < self.windows
        self.last, self.before = last[starts], before[starts]
        self.key = self.hashes.of(self.last, self.last + length - width)

    def rows(self, at: np.ndarray, cell: np.ndarray) -> dict[str, np.ndarray]:
        """Suffix tuples; where no whole window starts, the cell's key stands in for its hash."""
        whole = at < self.windows
        window = cell.copy()
        window[whole] = self.hashes.of(at[whole], at[whole] + self.length)
        return {"at": at, "window": window.view(np.int64), "whole": whole, "cell": cell.view(np.int64)}

    def steps(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every STEP-th position of the wanted cells, counted from the last; its cell; a key of what the windows before it share."""
        count = (self.last[wanted] - self.before[wanted] - 1) // STEP + 1
        cell = np.repeat(np.flatnonzero(wanted), count)
        at = self.last[cell] - (np.arange(len(cell)) - np.repeat(np.cumsum(count) - count, count)) * STEP
        near = at < self.windows + STEP - 1
        at, cell = at[near], cell[near]
        return at, cell, self.hashes.of(at, at + self.length - STEP)


def _each_text(docs: DataFrame, length: int, units: Callable[[bytes], np.ndarray], rows_of, schema: str) -> DataFrame:
    """Apply ``rows_of`` (Suffixes to columns) to every text that is long enough."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            parts, counts, ids = [], [], []

            def table() -> pd.DataFrame:
                columns = {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}
                return pd.DataFrame({"id": np.repeat(ids, counts)} | columns)

            for one, text in zip(b["id"], b["text"]):
                data = units(text)
                if len(data) < length:
                    continue
                parts.append(rows_of(Suffixes(data, length)))
                counts.append(len(parts[-1]["cell"]))
                ids.append(one)
                if sum(counts[-100:]) > 200_000:
                    yield table()
                    parts, counts, ids = [], [], []
            if parts:
                yield table()

    return docs.where(F.octet_length("text") >= length).mapInPandas(run, schema)


def _compare(rows: DataFrame, everywhere: DataFrame) -> DataFrame:
    """Add ``again``: whether the row's window starts more than once in ``everywhere``."""
    repeated = everywhere.where("whole").groupBy("window").agg(F.count("id").alias("n")).where("n > 1").select("window", F.lit(True).alias("again"))
    again = F.col("whole") & F.col("again").isNotNull()
    return rows.join(repeated, "window", "left").withColumn("again", again).drop("window", "whole")


def _repeated_cells(rows: DataFrame) -> DataFrame:
    return rows.groupBy("cell").agg(F.count("cell").alias("n")).where("n > 1")


def _open_stretches(rows: DataFrame, length: int) -> DataFrame:
    """The rows (id, at, cell) before which suffixes are still to be compared.

    A stretch between two rows is settled if repeated windows on both sides of it
    start at most ``length`` bytes apart.
    """
    place = F.when(F.col("again"), F.col("at"))
    up, down = Window.partitionBy("id").orderBy("at"), Window.partitionBy("id").orderBy(F.desc("at"))
    low = F.last(place, ignorenulls=True).over(up.rangeBetween(Window.unboundedPreceding, -1))
    high = F.last(place, ignorenulls=True).over(down.rangeBetween(Window.unboundedPreceding, 0))
    sided = rows.select("id", "at", "cell", low.alias("low"), high.alias("high"))
    return sided.where(f"cell IS NOT NULL AND NOT coalesce(high - low <= {length}, false)").select("id", "at", "cell")


def repeated_starts(docs: DataFrame, length: int = LENGTH, units: Callable[[bytes], np.ndarray] = text_bytes) -> DataFrame:
    """Positions (id, at) whose windows of ``length`` bytes occur more than once and together cover all repeated bytes.

    ``docs`` holds id (long, distinct) and text (binary, not null).  With
    ``text_words`` as ``units``, positions and ``length`` count words.
    """
    if length < 2 * STEP + GRAM:
        raise ValueError(f"strings must have at least {2 * STEP + GRAM} bytes or words")
    with scratch_tables(docs.sparkSession, "suffixes") as store:
        return cut_lineage(_search(docs, length, units, store), "starts")


def _search(docs: DataFrame, length: int, units: Callable[[bytes], np.ndarray], store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``repeated_starts``, with all stage tables written by ``store``."""
    share = docs.sparkSession.sparkContext.broadcast

    def suffixes(rows_of) -> DataFrame:
        return store(_each_text(docs, length, units, rows_of, _ROWS))

    keys = _each_text(docs, length, units, lambda s: {"cell": s.key.view(np.int64)}, "id long, cell long")
    shared = share(membership_filter(_repeated_cells(keys), "cell"))

    def sampled(s: Suffixes) -> dict:
        own = may_contain(shared.value, s.key)
        return s.rows(s.last[own], s.key[own])

    samples = suffixes(sampled)
    first = store(_compare(samples, samples))
    open_cells = share(membership_filter(_open_stretches(first, length), "cell"))

    def stepped(s: Suffixes) -> dict:
        at, _, key = s.steps(may_contain(open_cells.value, s.key) & may_contain(shared.value, s.key))
        return s.rows(at, key)

    steps = suffixes(stepped)
    second = store(_compare(steps, steps))
    known = first.where("again").withColumn("cell", F.lit(None).cast("long")).unionByName(second)
    stretches = store(_open_stretches(known, length))
    open_steps = share(membership_filter(stretches, "cell"))
    shared_steps = share(membership_filter(_repeated_cells(steps), "cell"))

    def between(s: Suffixes) -> dict:
        at, cell, key = s.steps(may_contain(open_cells.value, s.key) & may_contain(shared.value, s.key))
        own = may_contain(open_steps.value, key) & may_contain(shared_steps.value, key)
        step = np.repeat(at[own], STEP - 1)
        at = step - np.tile(np.arange(1, STEP), own.sum())
        inside = at > np.repeat(s.before[cell[own]], STEP - 1)
        return s.rows(at[inside], step[inside].astype(np.uint64))

    # Texts whose own stretch is settled only show that the others' windows are repeated.
    everywhere = suffixes(between)
    own = everywhere.join(stretches.select("id", F.col("at").cast("long").alias("cell")).distinct(), ["id", "cell"], "left_semi")
    third = _compare(own, everywhere)
    return first.unionByName(second).unionByName(third).where("again").select("id", "at")


def covered_runs(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Maximal runs (from, to) covered by windows at the given starts."""
    starts = np.unique(starts)
    first = np.r_[True, np.diff(starts) > length]
    return list(zip(starts[first].tolist(), (starts[np.r_[first[1:], True]] + length).tolist()))


def _joined(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The runs in order, those that touch as one."""
    out = []
    for a, z in sorted(runs):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(z, out[-1][1]))
        else:
            out.append((a, z))
    return out


def cut_repeats(
    docs: DataFrame, text: str = "text", length: int = LENGTH, whole_characters: bool = False, words: int | None = None
) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts anywhere else, in the same text or another.

    All occurrences are cut, judged on the input; strings never cross texts.  Adds
    kept (binary: the remaining bytes) and spans (array of from and to: the
    maximal runs cut) to every row; columns of these names are replaced, all
    others stay.  With ``whole_characters`` a character cut in part stays, so that
    kept is valid text.  With ``words``, passages of that many words that occur more
    than once are cut too, with the white space after them, however few bytes they
    have; other white space between the same words makes no difference.  Null counts as an empty text, and repeated rows are
    repeats of each other.  ``docs`` is read repeatedly: pass a stored table.
    """
    docs = docs.drop("kept", "spans", "_row", "_starts", "_words", "_cut")
    # Equal rows share this id; their positions are equal too.
    docs = docs.withColumn("_row", F.xxhash64(*[c for c, kind in docs.dtypes if not kind.startswith("map")]))
    plain = docs.select(F.col("_row").alias("id"), utf8(text).alias("text"))
    none = F.lit(None).cast("int")
    found = repeated_starts(plain, length).select("id", "at", none.alias("word"))
    if words:
        found = found.union(repeated_starts(plain, words, text_words).select("id", none, "at"))
    starts = found.groupBy(F.col("id").alias("_row")).agg(F.collect_list("at").alias("_starts"), F.collect_list("word").alias("_words"))

    @F.pandas_udf("kept binary, spans array<struct<from:int,to:int>>")
    def cut(texts: pd.Series, starts: pd.Series, word_starts: pd.Series) -> pd.DataFrame:
        rows = []
        for data, at, words_at in zip(texts, starts, word_starts):
            if data is None:
                rows.append((None, None))
                continue
            runs = covered_runs(np.asarray(at, np.int64), length) if at is not None and len(at) else []
            if whole_characters:
                inner = lambda i: i < len(data) and data[i] & 0xC0 == 0x80
                runs = [(next(i for i in range(a, a + 5) if not inner(i)), next(i for i in range(z, z - 5, -1) if not inner(i))) for a, z in runs]
            if words_at is not None and len(words_at):
                begin = np.r_[word_edges(text_bytes(data))[0], len(data)].tolist()
                runs = _joined(runs + [(begin[a], begin[z]) for a, z in covered_runs(np.asarray(words_at, np.int64), words)])
            edges = [0, *[e for run in runs for e in run], len(data)]
            rows.append((b"".join(data[a:z] for a, z in zip(edges[::2], edges[1::2])), [{"from": a, "to": z} for a, z in runs]))
        return pd.DataFrame(rows, columns=["kept", "spans"])

    # Only texts with repeats are sent to be cut.
    repeats, none = F.col("_starts").isNotNull(), F.array().cast("array<struct<from:int,to:int>>")
    joined = docs.join(starts, "_row", "left").withColumn("_cut", cut(F.when(repeats, utf8(text)), "_starts", "_words"))
    kept, spans = F.when(repeats, F.col("_cut.kept")).otherwise(utf8(text)), F.when(repeats, F.col("_cut.spans")).otherwise(none)
    return joined.select(*[c for c in docs.columns if c != "_row"], kept.alias("kept"), spans.alias("spans"))


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without its repeated strings of 400 bytes, as a digest."""
    cut = cut_repeats(read(spark, base_dir, "documents").select("doc_id", "text"))
    n_bytes = F.octet_length(utf8("text")).cast("long")
    return cut.select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def drop_repeats(docs: DataFrame) -> DataFrame:
    """The documents without their repeated passages; a document that consists of nothing else is dropped.

    Passages count from WORDS words or LENGTH bytes, which text without spaces reaches first.
    """
    cut = cut_repeats(docs, whole_characters=True, words=WORDS)
    left = F.when(F.size("spans") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    return (
        cut.withColumn("text", left).where((F.size("spans") == 0) | F.col("text").rlike(r"\S"))
        .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)
    )
