"""The operators of this subpackage over the ``documents`` and ``embeddings`` tables.

Each function takes ``(spark, data_dir)`` and applies one operator to every row
of its table.  Tokenizer files are read from the folder ``tokenizer_dir``,
which defaults to the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import (
    language_id,
    lattice_lm,
    licences,
    link_trust,
    minhash,
    neighbour_graph,
    norm_buckets,
    packing,
    passages,
    permutation_index,
    token_cache,
    transducer,
    whitening,
)
from panelkit.plans.tables import publish
from panelkit.session import run_dir

MAX_TOKENS = 1024

# Host and path of each rule, and what it decides.
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block")]

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, a file or a folder of part files, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _definition(name: str, tokenizer_dir: str | None) -> str:
    """The text of a tokenizer file, a few megabytes; tasks get it with their function."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                 cache_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 1,024-token context.

    Without ``cache_path`` the run starts a cache of its own.
    """
    counts = token_cache.count_tokens(read_table(spark, data_dir, "documents"),
                                      _definition("byte_bpe_50k.json", tokenizer_dir),
                                      cache_path or run_dir(spark, "token-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to."""
    encoded = transducer.encode_and_decode(read_table(spark, data_dir, "documents"),
                                           _definition("word_bpe_49k.json", tokenizer_dir))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document piece in training sequences of 2,048 tokens."""
    encoded = packing.encode_pieces(read_table(spark, data_dir, "documents"),
                                    _definition("word_bpe_49k.json", tokenizer_dir))
    pieces = publish(encoded, run_dir(spark, "pieces"))
    # only a digest of the ids goes through the shuffles; the written pieces keep the ids themselves
    light = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.assign_sequences(light).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 % or more; one of each is kept."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"), run_dir(spark, "near-documents"),
                                   words=3, percent=85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 35-word windows that also start elsewhere."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = passages.remove_repeated_passages(docs, window=35)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return cleaned.select("doc_id", "passages.n_words", "passages.n_removed", F.sha2(words, 256).alias("kept_sha256"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.train(*language_id.labelled_sample(docs, ~held_out))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence that every document is, if any, and those its lines name."""
    return licences.find_licences(read_table(spark, data_dir, "documents"), licences.known_licences(spark))


def text_scores(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Log10 probability of every document under a subword model learned from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scores, n_tokens = lattice_lm.score_texts(
        read_table(spark, data_dir, "documents"), ~held_out, _definition("word_bpe_49k.json", tokenizer_dir),
        run_dir(spark, "text-scores"))
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known",
                         F.lit(n_tokens).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    return permutation_index.search(read_table(spark, data_dir, "embeddings"), F.col("id") % 50 == 0)


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of vectors whose cosine is 0.9 or more; one of each group is kept."""
    return neighbour_graph.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), run_dir(spark, "near-vectors"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page may be used: by the URL rules, or else by the links between hosts."""
    return link_trust.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES, run_dir(spark, "url-verdicts"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 32 whitened components of every vector, one row each, with how good the whitening is."""
    rows, fit = whitening.whiten(read_table(spark, data_dir, "embeddings"), run_dir(spark, "whitened-vectors"))
    explained = F.array(*map(F.lit, fit["explained"])).cast("array<double>")
    return rows.select(F.col("id").alias("vec_id"), "deviation", F.posexplode("whitened").alias("_at", "whitened")).select(
        "vec_id", (F.col("_at") + 1).alias("component"), F.lit(fit["n"]).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("_at")).alias("explained"), F.lit(fit["identity_error"]).cast("double").alias("identity_error"))


def lexical_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match every benchmark item best."""
    return norm_buckets.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"),
                                       run_dir(spark, "lexical-ranks"))
