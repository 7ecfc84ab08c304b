"""Language identification by multinomial logistic regression on character n-grams.

A text is a vector of hashed one- to three-character n-grams weighted by TF-IDF. The weights are
learned with follow-the-regularised-leader and an elastic-net penalty, which keeps only n-grams
that matter; a temperature fitted on examples set aside turns scores into probabilities.

N-grams are counted over all training texts in tasks. The regression itself is fitted on a
sample of at most EXAMPLES_PER_LANGUAGE texts per language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editflow.sources.tables import read_table

BUCKETS = 4096
EXAMPLES_PER_LANGUAGE = 400
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the hashed one- to three-character n-grams of the lower-cased text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    counts, grams = np.zeros(BUCKETS), np.zeros(len(codes), np.uint32)
    for n in range(3):
        if n < len(codes):
            grams = (grams[: len(codes) - n] * np.uint32(31)) + codes[n:] * np.uint32(2654435761)
            counts += np.bincount((grams ^ (grams >> np.uint32(15))) % np.uint32(BUCKETS), minlength=BUCKETS)
    return counts


class LanguageModel:
    """TF-IDF weights, regression weights per language, and a temperature."""

    def __init__(self, languages: list[str], idf: np.ndarray):
        self.languages, self.idf, self.temperature = languages, idf, 1.0
        self.weights = np.zeros((BUCKETS, len(languages)))

    def vector(self, counts: np.ndarray) -> np.ndarray:
        x = counts * self.idf
        return x / max(np.linalg.norm(x), 1e-12)

    def fit(self, vectors: np.ndarray, labels: np.ndarray, passes: int = 5) -> None:
        """Learn from four fifths of the examples and fit the temperature on the rest."""
        held = np.arange(len(labels)) % 5 == 4
        rate, smooth, lasso, ridge = 1.0, 1.0, 0.002, 0.001
        z, squares = np.zeros_like(self.weights), np.zeros_like(self.weights)
        truth = np.eye(len(self.languages))[labels]
        learned = np.flatnonzero(~held)
        for at in range(passes * len(learned)):
            i = learned[at % len(learned)]
            used = np.flatnonzero(vectors[i])
            x = vectors[i, used]
            scores = x @ self.weights[used]
            chances = np.exp(scores - scores.max())
            slope = np.outer(x, chances / chances.sum() - truth[i])
            grown = squares[used] + slope**2
            z[used] += slope - (np.sqrt(grown) - np.sqrt(squares[used])) / rate * self.weights[used]
            squares[used] = grown
            shrunk = np.sign(z[used]) * np.maximum(np.abs(z[used]) - lasso, 0)
            self.weights[used] = -shrunk / ((smooth + np.sqrt(grown)) / rate + ridge)
        if held.any():
            scores = vectors[held] @ self.weights
            losses = []
            for temperature in np.geomspace(0.02, 5, 60):
                scaled = scores / temperature
                scaled -= scaled.max(axis=1, keepdims=True)
                right = (scaled * truth[held]).sum(axis=1)
                losses.append((np.mean(np.log(np.exp(scaled).sum(axis=1)) - right), temperature))
            self.temperature = float(min(losses)[1])

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not text or not LETTER.search(text):
            return UNDETERMINED, 0.0
        scores = self.vector(ngram_counts(text)) @ self.weights / self.temperature
        chances = np.exp(scores - scores.max())
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best] / chances.sum())


def train_language_model(examples: DataFrame) -> LanguageModel:
    """Learn from ``examples`` (``doc_id``, ``text``, ``lang``); rows with nulls are ignored.

    Document frequencies cover all examples. The sample for the regression is drawn by a hash
    of ``doc_id``, so it is the same in every run.
    """
    usable = examples.where("text is not null and lang is not null").select("doc_id", "text", "lang")

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, texts = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                seen += ngram_counts(text) > 0
                texts += 1
        yield pd.DataFrame({"bucket": np.arange(-1, BUCKETS), "n": np.r_[texts, seen]})

    counted = usable.select("text").mapInPandas(frequencies, "bucket int, n long").groupBy("bucket").sum("n").collect()
    totals = dict(map(tuple, counted))
    seen = np.array([totals.get(bucket, 0) for bucket in range(BUCKETS)])
    idf = np.log((1 + totals.get(-1, 0)) / (1 + seen)) + 1

    # First the best of each of 256 parts of a language, so no task meets a whole language.
    chosen = usable.select("doc_id", "lang", F.pmod("doc_id", F.lit(256)).alias("part"))
    for group in (["lang", "part"], ["lang"]):
        by_hash = Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= EXAMPLES_PER_LANGUAGE)
    chosen = chosen.select("doc_id", "place")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["counts"] = [ngram_counts(text).astype("<f4").tobytes() for text in batch["text"]]
            yield batch[["place", "lang", "counts"]]

    sample = (
        usable.join(F.broadcast(chosen), "doc_id").select("place", "lang", "text")
        .mapInPandas(count, "place int, lang string, counts binary").toPandas()
        .sort_values(["place", "lang"])
    )
    languages = sorted(sample["lang"].unique())
    model = LanguageModel(languages, idf)
    if languages:
        vectors = np.array([model.vector(np.frombuffer(counts, "<f4")) for counts in sample["counts"]])
        model.fit(vectors, sample["lang"].map(languages.index).to_numpy())
    return model


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``score``, from ``text`` alone.

    A text that is null or has no letter is ``und`` with score 0, as is every text if the model
    saw no examples.
    """

    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([model.predict(text) for text in batch], columns=["lang_pred", "score"])

    guess = F.pandas_udf(predict, "lang_pred string, score double")
    return docs.withColumn("guess", guess("text")).select("*", "guess.*").drop("guess")


def identify_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every row of ``documents``, learned from those not held out.

    A third of the documents, by a checksum of ``doc_id``, is held out of training.
    """
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang",
        F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)).alias("held_out"),
    )
    model = train_language_model(docs.where("not held_out"))
    return predict_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")
