"""Token counts with a stored cache keyed by content and tokenizer.

Counting tokens is repeated whenever a corpus is filtered or re-mixed, mostly
on texts that were counted before.  Every text is reduced to a digest; counts
already stored under that digest and the digest of the tokenizer file are
joined, each distinct text without one is encoded once, and its count is
appended to the store.

Defined results: a null text counts as an empty one (0 tokens); null ids and
repeated rows each keep their row; an empty table gives an empty result.
Only the columns named are read, so other columns may have any name.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.batches import BYTES, LONG, TEXT, batch
from panelkit.session import ship_package

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"
MAX_CACHED = 600_000

# A space next to other white space, where a byte-level splitter may not be cut.
_SPACES_MEET = re.compile(r"\s | \s")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


class _Counts(dict):
    """Token count of a chunk with ``lead`` before it, asked of the tokenizer once."""

    def __init__(self, tokenizer, lead: str):
        super().__init__()
        self._encode, self._lead = tokenizer.encode, lead

    def __missing__(self, chunk: str) -> int:
        n = len(self._encode(self._lead + chunk, add_special_tokens=False).ids)
        self[chunk] = n
        return n


class TextCounter:
    """Counts the tokens of whole texts as the tokenizer does.

    Byte-level splitting attaches a lone space to the word after it, so a text
    cut before its lone spaces has the tokens of its chunks; most chunks repeat.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._first, self._others = _Counts(tokenizer, ""), _Counts(tokenizer, " ")

    def count(self, text: str) -> int:
        if not text:
            return 0
        for known in (self._first, self._others):
            if len(known) > MAX_CACHED:
                known.clear()
        chunks = _LONE_SPACE.split(text) if _SPACES_MEET.search(text) else text.split(" ")
        return self._first[chunks[0]] + sum(map(self._others.__getitem__, chunks[1:]))


@lru_cache(maxsize=1)
def _counter(definition: str) -> TextCounter:
    return TextCounter(definition)


def read_cache(spark: SparkSession, cache_path: str, tokenizer: str) -> DataFrame:
    """One stored count per digest for a tokenizer; concurrent runs may have stored one twice."""
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == tokenizer)
    return stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, definition: str, cache_path: str,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` of every row, with new counts appended to the cache.

    ``definition`` is the text of a byte-level tokenizer's JSON file.  ``cache_path`` is a
    Parquet folder on shared storage; it is created on first use.  A run that is stopped
    while encoding leaves the cache as it was.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer = hashlib.sha256(definition.encode()).hexdigest()
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    content = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.unhex(F.sha2(content, 256)).alias("digest"), content.alias("text"))
    misses = (texts.join(read_cache(spark, cache_path, tokenizer), "digest", "left_anti")
              .groupBy("digest").agg(F.first("text").alias("text")))

    def encode(batches):
        counter = _counter(definition)
        for texts in batches:
            yield batch(digest=(BYTES, texts["digest"]), tokenizer=(TEXT, [tokenizer] * len(texts)),
                        n_tokens=(LONG, [counter.count(t) for t in texts["text"].to_pylist()]))

    misses.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.unhex(F.sha2(content, 256)).alias("digest"),
                       F.octet_length(content).cast("long").alias("n_bytes"))
    return (rows.join(read_cache(spark, cache_path, tokenizer), "digest")
            .select("doc_id", "n_bytes", "n_tokens"))
