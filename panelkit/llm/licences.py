"""Licence texts and notices found by canonical digests.

Two copies of a licence differ in case, punctuation, line breaks, copyright
lines and a few spellings.  A text is reduced to a form without these and then
to a digest; one hash join with the digests of known texts finds every copy.
Long licences have copyright lines of their own, which run into other sentences when
a copy is wrapped anew, so an entire text is also looked up with all its words.
Many copies start with a title of their own, so a text is looked up without its first line, too.
The same is done with every line, as many documents carry only a one-line
notice.  All steps are Spark SQL functions.

Defined results: a null or empty text has no licence and no notices; rows that
repeat an id each keep their row and share what is found; a row with a null id has no
finding; an empty table gives an empty result.  Only
the columns named are read.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that count as the same, in canonical text: words in lower case between single spaces.
SAME_SPELLING = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sub license": "sublicense",
    "non commercial": "noncommercial", "non infringement": "noninfringement",
    "copyright holder": "copyright owner", "copyright holders": "copyright owners",
    "per cent": "percent", "https": "http", "organisation": "organization", "favour": "favor",
    "acknowledgement": "acknowledgment", "wilful": "willful",
}

END_OF_TERMS = "END OF TERMS AND CONDITIONS"

MAX_BROADCAST = 100_000  # digests of known texts, some 10 MB; a longer list is joined by a shuffle

_COPYRIGHT_LINE = r"(?im)^[^\p{L}\p{N}\n]*(?:copyright\s+(?:\(c\)|©|\d)|\(c\)\s|©|all rights reserved)[^\n]*$"


def without_copyright_lines(text: Column) -> Column:
    return F.regexp_replace(text, _COPYRIGHT_LINE, " ")


def without_title(text: Column) -> Column:
    """A text without copyright lines and without its title: a short first line above terms, not above a mere notice."""
    return F.regexp_replace(without_copyright_lines(text), r"\A\s*[^\n]{1,80}\n(?=[\s\S]{400})", "")


def canonical(text: Column) -> Column:
    """A text without case, punctuation, line breaks and differences in spelling."""
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    same = reduce(lambda t, pair: F.replace(t, F.lit(f" {pair[0]} "), F.lit(f" {pair[1]} ")),
                  SAME_SPELLING.items(), words)
    return F.trim(same)


def known_licences(spark: SparkSession) -> DataFrame:
    """``(licence, text)`` of the texts and notices in this package's ``licence_texts`` folder.

    A file holds one licence; its variants are separated by lines of ``---``.  Many copies leave out
    the appendix on how to apply the licence, so a text that has one is also listed without it.
    """
    rows = []
    for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        for text in path.read_text(encoding="utf-8").split("\n---\n"):
            terms, end, appendix = text.partition(END_OF_TERMS)
            rows += [(path.stem, text.strip())] + [(path.stem, x.strip()) for x in (terms, terms + end) if appendix.strip()]
    return spark.createDataFrame(rows, "licence string, text string")


def find_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, licence, notices)``: what the entire text is, and the licences named by whole lines.

    ``known(licence, text)`` lists the texts to find.  Of several licences with equal
    canonical texts the first by name counts.
    """
    forms = F.array(F.col("text"), without_copyright_lines(F.col("text")))
    digests = (known.select("licence", F.explode(forms).alias("form"))
               .select("licence", canonical(F.col("form")).alias("canonical")).where("canonical <> ''")
               .groupBy(F.sha2("canonical", 256).alias("digest")).agg(F.min("licence").alias("licence")))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    # the whole text comes first, as it is, without its copyright lines and without its title; then its lines
    parts = docs.select(F.col(id_col).alias("doc_id"),
                        F.posexplode(F.concat(F.array(text, text, text), F.split(text, "\n"))).alias("place", "part"))
    # never null, so that the join needs no filter that would work out every digest twice
    form = (F.when(F.col("place") == 0, F.col("part")).when(F.col("place") == 2, without_title(F.col("part")))
            .otherwise(without_copyright_lines(F.col("part"))))
    digest = F.coalesce(F.sha2(canonical(form), 256), F.lit("")).alias("digest")
    small = digests.limit(MAX_BROADCAST + 1).count() <= MAX_BROADCAST
    found = (parts.select("doc_id", "place", digest)
             .join(F.broadcast(digests) if small else digests, "digest").groupBy("doc_id")
             .agg(F.min(F.when(F.col("place") < 3, F.col("licence"))).alias("licence"),
                  F.sort_array(F.collect_set(F.when(F.col("place") > 2, F.col("licence")))).alias("notices")))
    return (docs.select(F.col(id_col).alias("doc_id")).join(found, "doc_id", "left")
            .withColumn("notices", F.coalesce("notices", F.array().cast("array<string>"))))
