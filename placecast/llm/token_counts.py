"""Token counts without a shuffle: frequent pre-tokens from a broadcast table, the rest from worker caches.

A subword tokenizer whose pieces never continue across the start of a word can
be applied to each pre-token (a run of spaces and the word after it) alone, so
a text's token count is the sum of its pre-tokens' lengths.  The word-start
pieces of the vocabulary are the most frequent pre-tokens by construction;
their lengths go to the executors as one compact table.  Any other pre-token is
encoded once by the worker that meets it and then kept in that worker's cache.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read

SPACE = "▁"
RUNS = re.compile(" +[^ ]*")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PretokenLengths(dict):
    """Token count by pre-token, written without its first space."""

    def __init__(self, frequent: dict[str, int], encode, limit: int = 1_000_000):
        super().__init__(frequent)
        self.frequent, self.encode, self.limit = frequent, encode, limit

    def __missing__(self, word: str) -> int:
        n = len(self.encode(word))
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.clear()
                self.update(self.frequent)
            self[word] = n
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        words = text.split(" ")
        if "" in words:  # runs of spaces belong to the word after them
            words = [run[1:] for run in RUNS.findall(" " + text)]
        return sum(map(self.__getitem__, words))


def frequent_lengths(model: bytes) -> dict[str, int]:
    """Lengths of the vocabulary's word-start pieces; raises if words can't be encoded one by one."""
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    pieces = [p.piece for p in spec.pieces if p.type == 1]
    if (
        any(SPACE in p.lstrip(SPACE) for p in pieces)
        or any(p.type == 4 for p in spec.pieces)
        or spec.normalizer_spec.name != "identity"
        or spec.normalizer_spec.remove_extra_whitespaces
        or not spec.normalizer_spec.add_dummy_prefix
    ):
        raise ValueError("this tokenizer's pieces depend on more than one word")
    words = [p[1:] for p in pieces if p[0] == SPACE and SPACE not in p[1:] and len(p) > 1]
    lengths = sentencepiece.SentencePieceProcessor(model_proto=model).encode(words)
    return dict(zip(words, map(len, lengths))) | {"": 1}


def with_token_count(df: DataFrame, text: str, tokenizer_path: str, out: str = "n_tokens") -> DataFrame:
    """Add ``out``: the number of tokens of ``text`` under a SentencePiece model (null and empty texts: 0).

    Equal to encoding the whole text without begin, end or other added tokens.
    The model travels with the job, so only the driver reads ``tokenizer_path``.
    All rows and all other columns stay as they are.
    """
    with open(tokenizer_path, "rb") as f:
        model = f.read()
    shared = df.sparkSession.sparkContext.broadcast((model, frequent_lengths(model)))

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import sentencepiece

        model, frequent = shared.value
        lengths = PretokenLengths(frequent, sentencepiece.SentencePieceProcessor(model_proto=model).encode)
        for batch in texts:
            yield pd.Series([lengths.count(t) for t in batch], dtype="int64")

    return df.withColumn(out, count(F.col(text)))


def document_token_counts(
    spark: SparkSession, base_dir: str, tokenizer_path: str | None = None, limit: int = 4096
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    counted = with_token_count(docs, "text", tokenizer_path or default_tokenizer())
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
