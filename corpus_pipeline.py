"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but
the last return the columns of ``documents``.  :func:`run` applies them in
order and writes every result before the next stage reads it, so a stopped
run loses one stage at most.

1. Documents without letters or in no language that the labelled ones show are dropped.
2. Of every group of near-duplicates one document stays.
3. Passages of 50 words or more that occur more than once are cut out.
4. The rest is tokenized and packed into sequences of 2,048 tokens.

The first stage drops null and empty texts; the others keep them, as they are no copy of anything
and hold no passage.  Ids name documents: rows that repeat an id stay or go together.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import language_id, minhash, packing, passages
from panelkit.llm.queries import read_table
from panelkit.plans.tables import publish
from panelkit.session import run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language the classifier rejects."""
    model = language_id.train(*language_id.labelled_sample(docs, F.lit(True)))
    return language_id.accepted(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree to 80 % or more."""
    groups = minhash.near_duplicates(docs, run_dir(spark, "pipeline-near"), words=5, percent=80)
    dropped = groups.where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages of 50 words or more that occur more than once."""
    cleaned = passages.remove_repeated_passages(docs, window=50)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document piece, with its sequence and place there."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = packing.encode_pieces(docs, file.read())
    return packing.assign_sequences(publish(pieces, run_dir(spark, "pipeline-pieces")))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-passage removal", cut_repeated_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    out, docs = run_dir(spark, "pipeline"), read_table(spark, data_dir, "documents")
    for step, (_, stage) in enumerate(STAGES):
        docs = publish(stage(spark, docs, data_dir), f"{out}/{step}")
    return docs
