"""Language identification with averaged subword embeddings.

Every word stands for the hashed character groups it contains.  A text is the
mean of their embeddings, and a linear softmax turns it into languages.  Both
layers are trained by stochastic gradient descent on a bounded sample of
labelled documents.  Probabilities are calibrated on a part of the sample that
training leaves out, and a text whose best language stays under a threshold set
there is rejected.

Prediction reads whole texts.  As the model is linear after the mean, each
distinct word needs its share of the scores only once.

Defined results: a null text, or one without any letter, is ``und`` with score 0 and
rejected.  If no document has a label, every text is ``und``, and :func:`accepted` drops only
texts that are null or have no letter.  Null ids and repeated
rows each keep their row.  Only the columns named are read.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.batches import DOUBLE, FLAG, LONG, TEXT, batch, in_parts
from panelkit.session import ship_package

UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 600
HASHED, SIZE = 1 << 15, 16
GROUPS = (2, 3, 4)       # characters in a subword
EPOCHS, RATE, SNIPPET = 6, 0.5, 12
SAMPLE_CHARS = 4_000     # of one sampled text, which matters for texts without spaces
MAX_CACHED = 200_000

_LETTER = regex.compile(r"\p{L}")   # Python's own \w counts signs such as a half, too


def subwords(word: str) -> list[int]:
    """Hashed character groups of a word with its ends marked, and the whole word."""
    marked = f"<{word}>"
    found = [marked[i:i + n] for n in GROUPS for i in range(len(marked) - n + 1)]
    return [crc32(x.encode("utf-8", "replace")) % HASHED for x in (*found, marked)]


@dataclass
class LanguageModel:
    """``scores`` holds every subword's part of the logits; ``least`` is the rejection threshold.

    With more languages than the embeddings have numbers, ``scores`` holds the embeddings and ``softmax`` the rest.
    """

    languages: list[str]
    scores: np.ndarray
    sharpness: float = 1.0
    least: float = 0.5
    softmax: np.ndarray | None = None

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        scaled = self.sharpness * (logits - logits.max(axis=-1, keepdims=True))
        e = np.exp(scaled)
        return e / e.sum(axis=-1, keepdims=True)


class WordScores(dict):
    """Word -> row of its summed subword scores; the last column counts its subwords."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self._scores, self._softmax = model.scores, model.softmax
        self._rows = np.zeros((1024, model.scores.shape[1] + 1))

    def __missing__(self, word: str) -> int:
        at, ids = len(self), subwords(word)
        if at == len(self._rows):
            self._rows = np.concatenate([self._rows, np.zeros_like(self._rows)])
        self._rows[at, :-1] = self._scores[ids].sum(axis=0)
        self._rows[at, -1] = len(ids)
        self[word] = at
        return at

    def logits(self, words: list[str]) -> np.ndarray:
        if len(self) > MAX_CACHED:
            self.clear()
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        total = self._rows[at].sum(axis=0)
        mean = total[:-1] / total[-1]
        return mean if self._softmax is None else mean @ self._softmax


def train(texts: list[str], labels: list[str], seed: int = 7) -> LanguageModel | None:
    """Fit the embeddings, the softmax and the calibration; None without any labelled text."""
    random = np.random.default_rng(seed)
    examples = [(t.lower().split(), label) for t, label in zip(texts, labels, strict=True) if _LETTER.search(t)]
    if not examples:
        return None
    languages = sorted({label for _, label in examples})
    place = {label: i for i, label in enumerate(languages)}
    first = {label: i for i, (_, label) in reversed(list(enumerate(examples)))}  # always learned
    held = [i % 5 == 0 and len(examples) >= 50 and first[label] != i for i, (_, label) in enumerate(examples)]
    embeddings = random.normal(0, 1 / SIZE, (HASHED, SIZE))
    softmax = np.zeros((SIZE, len(languages)))
    known: dict[str, list[int]] = {}

    def ids_of(words: list[str]) -> np.ndarray:
        for w in words:
            if w not in known:
                known[w] = subwords(w)
        return np.array([i for w in words for i in known[w]])

    steps = [i for i, h in enumerate(held) if not h]
    for epoch in range(EPOCHS):
        for n, i in enumerate(random.permutation(steps)):
            words, label = examples[i]
            at = int(random.integers(0, max(1, len(words) - SNIPPET)))  # a snippet, so that short texts count too
            ids = ids_of(words[at:at + SNIPPET])
            rate = RATE * (1 - (epoch + n / len(steps)) / EPOCHS)
            mean = embeddings[ids].mean(axis=0)
            logits = mean @ softmax
            p = np.exp(logits - logits.max())
            p /= p.sum()
            p[place[label]] -= 1
            back = softmax @ p
            softmax -= rate * np.outer(mean, p)
            np.subtract.at(embeddings, ids, rate * back / len(ids) * SIZE)
    model = LanguageModel(languages, embeddings @ softmax) if len(languages) <= SIZE \
        else LanguageModel(languages, embeddings, softmax=softmax)
    _calibrate(model, [e for e, h in zip(examples, held, strict=True) if h])
    return model


def _calibrate(model: LanguageModel, examples: list[tuple[list[str], str]]) -> None:
    """Scale the logits to the least log loss; reject below what all but one in 1,000 right answers reach."""
    if not examples:
        return
    words = WordScores(model)
    logits = np.array([words.logits(w) for w, _ in examples])
    truth = np.array([model.languages.index(label) for _, label in examples])

    def loss(sharpness: float) -> float:
        model.sharpness = sharpness
        return -np.log(model.probabilities(logits)[np.arange(len(truth)), truth] + 1e-12).mean()

    model.sharpness = min((2.0 ** k for k in range(-3, 6)), key=loss)
    p = model.probabilities(logits)
    right = p.max(axis=1)[p.argmax(axis=1) == truth]
    if len(right):
        model.least = float(min(0.5, np.quantile(right, 0.001)))


def labelled_sample(docs: DataFrame, may_learn: Column, per_language: int = SAMPLE_PER_LANGUAGE,
                    id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang") -> tuple[list, list]:
    """Up to ``per_language`` texts of each language, chosen by a hash of their id, and their labels.

    Of a long text only as many snippets as training takes come to the driver, from places all over the text.
    """
    labelled = docs.where(may_learn & F.col(label_col).isNotNull() & F.col(text_col).isNotNull()) \
        .select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label"))
    shares = labelled.groupBy("label").agg((2.0 * per_language / F.count("*")).alias("share"))
    # thinned before they are ranked, so that no language's documents meet in one task
    chance = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "text")
    chosen = (labelled.join(F.broadcast(shares), "label").where(chance < F.col("share"))
              .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= per_language)
              .withColumn("words", F.split("text", r"\s+")))
    starts = F.transform(F.sequence(F.lit(1), F.lit(EPOCHS)),
                         lambda n: 1 + F.pmod(F.xxhash64("id", n), F.size("words") - SNIPPET).cast("int"))
    snippets = F.array_join(F.flatten(F.transform(starts, lambda at: F.slice("words", at, SNIPPET))), " ")
    text = F.when(F.size("words") > EPOCHS * SNIPPET, snippets).otherwise(F.col("text"))
    rows = (chosen.select("id", F.substring(text, 1, SAMPLE_CHARS).alias("text"), "label")
            .orderBy(F.xxhash64("id"), "text").collect())
    return [r["text"] for r in rows], [r["label"] for r in rows]


def _predictor(model: LanguageModel | None):
    """A function from texts to ``(language, score, rejected)``."""
    words = model and WordScores(model)

    def predict(text: str | None) -> tuple[str, float, bool]:
        if model is None or text is None or not _LETTER.search(text):
            return UNKNOWN, 0.0, True
        p = model.probabilities(words.logits(text.lower().split()))
        return model.languages[p.argmax()], float(p.max()), bool(p.max() < model.least)

    return predict


def identify_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score, rejected)`` of every row, from the whole text alone."""
    ship_package(docs.sparkSession)

    def identify(batches):
        predict = _predictor(model)
        for rows in in_parts(batches):
            names, scores, rejected = zip(*map(predict, rows["text"].to_pylist()), strict=True) if len(rows) else ((),) * 3
            yield batch(doc_id=(LONG, rows["id"]), lang_pred=(TEXT, names), score=(DOUBLE, scores),
                        rejected=(FLAG, rejected))

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(identify, "doc_id long, lang_pred string, score double, rejected boolean")


def accepted(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose language is not rejected.

    Without a model every text with a letter is kept.
    """
    ship_package(docs.sparkSession)
    at = docs.columns.index(text_col)

    def keep(batches):
        predict = _predictor(model)

        def keeps(text: str | None) -> bool:
            return bool(text and _LETTER.search(text)) if model is None else not predict(text)[2]

        for rows in in_parts(batches):
            yield rows.filter(pa.array(list(map(keeps, rows.column(at).to_pylist())), FLAG))

    return docs.mapInArrow(keep, docs.schema)
