"""Language identification of whole texts: known words first, then ever shorter character n-grams.

A word seen in training scores by its log frequency in each language. An unseen word backs off to its
longest n-grams that any language knows. A text's language is the one with the highest sum over its words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .batches import keep_texts, segment_sums, slices, split_words
from .samples import bounded_sample, fold

UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")
LONGEST = 4


@dataclass
class LanguageModel:
    """Log frequencies per language of words and of n-grams, each as a row of an array."""

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    grams: dict[str, int]
    gram_scores: np.ndarray


def words_of(docs: DataFrame) -> DataFrame:
    """``lang, item, n``: how often each word of letters, in lower case, occurs in each language."""
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1))
    return docs.select("lang", word.alias("item")).groupBy("lang", "item").agg(F.count(F.lit(1)).alias("n"))


def grams_of(words: DataFrame) -> DataFrame:
    """The same for the n-grams of the words, whose ends are marked with spaces."""
    gram = F.expr(f"""explode(flatten(transform(sequence(1, {LONGEST}), k ->
        transform(sequence(1, greatest(length(marked) - k + 1, 1)), i -> substring(marked, i, k)))))""")
    marked = words.select("lang", "n", F.concat(F.lit(" "), "item", F.lit(" ")).alias("marked"))
    return marked.select("lang", "n", gram.alias("item")).groupBy("lang", "item").agg(F.sum("n").alias("n"))


def log_frequencies(counts: DataFrame, languages: list[str], most: int) -> tuple[dict[str, int], np.ndarray]:
    """Items and their smoothed log frequencies; ``most`` bounds the items kept for each language."""
    ranked = counts.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("n"), "item"))).where(F.col("rank") <= most)
    kept = counts.join(ranked.select("item").distinct(), "item", "left_semi")
    found = kept.toPandas()
    items = {item: i for i, item in enumerate(sorted(found["item"].unique()))}
    table = np.zeros((len(items), len(languages)))
    rows = found["item"].map(items).to_numpy(dtype=np.int64)
    columns = found["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(dtype=np.int64)
    table[rows, columns] = found["n"].to_numpy()
    return items, np.log((table + 0.1) / (table.sum(axis=0) + 0.1 * max(len(items), 1)))


def train(labelled: DataFrame, sample_docs: int = 10_000, most_words: int = 30_000, most_grams: int = 20_000
          ) -> LanguageModel:
    """Fit on about ``sample_docs`` rows of ``doc_id, text, lang``; the bounds keep the model small."""
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    words = words_of(bounded_sample(known, "doc_id", sample_docs)).persist()
    languages = sorted(r[0] for r in words.select("lang").distinct().collect())
    model = LanguageModel(languages, *log_frequencies(words, languages, most_words),
                          *log_frequencies(grams_of(words), languages, most_grams))
    words.unpersist()
    return model


def word_scores(model: LanguageModel, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Per word, the score of each language and whether it has a letter."""
    rows: list[int] = []  # rows of both tables, one above the other
    sizes, shares = [], []
    grams_from = len(model.words)
    known_word, known_gram = model.words.get, model.grams.get
    for word in words:
        used, parts = 0, LETTERS.findall(word.lower())
        for part in parts:
            if (row := known_word(part)) is not None:
                rows.append(row)
                shares.append(1.0)
                used += 1
                continue
            marked = f" {part} "
            for n in range(LONGEST, 0, -1):
                found = [g for i in range(len(marked) - n + 1)
                         if (g := known_gram(marked[i:i + n])) is not None]
                if found:
                    rows.extend(grams_from + g for g in found)
                    shares.extend([1 / len(found)] * len(found))
                    used += len(found)
                    break
        sizes.append((used, bool(parts)))
    counts, letters = (np.array(x) for x in zip(*sizes, strict=True)) if sizes else (np.zeros(0, int),) * 2
    both = np.concatenate([model.word_scores, model.gram_scores])
    scores = both[np.array(rows, dtype=np.int64)] * np.array(shares)[:, None]
    return segment_sums(scores, np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)), letters.astype(bool)


def text_languages(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Language and probability of each text, ``und`` with 0 for those without a letter."""
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    best, sure = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
    if model.languages and len(texts):
        words = split_words(texts)
        scores, letters = word_scores(model, words.distinct.to_pylist())
        totals = np.stack([words.sums(s) for s in scores.T], axis=1)
        has_letter = words.sums(letters.astype(np.int64)) > 0
        odds = np.exp(totals - totals.max(axis=1, keepdims=True))
        best = np.where(has_letter, totals.argmax(axis=1), best)
        sure = np.where(has_letter, 1 / odds.sum(axis=1), 0.0)
    return names[best], sure


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key, lang_pred, score``: the language of every whole text and its probability.

    Texts that are null or hold no letter get ``und`` with score 0, and so do all texts if the model knows
    no language. Equal sums go to the language first in the alphabet. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the limits of train()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text"):
            names, sure = text_languages(shared.value, texts)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(names, pa.string()), pa.array(sure)],
                                             ["key", "lang_pred", "score"])

    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)


def keep_identified(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The documents, with all their columns, whose text is in some language that the model knows."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return keep_texts(docs, lambda texts: text_languages(shared.value, texts)[0] != UNKNOWN, text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    model = train(docs.where(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
