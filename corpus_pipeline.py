"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. All but the last return documents with their
columns; the last returns the packed pieces. Every stage's result is written to the shared folder, so a lost
executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.llm import exact, language, packing, simhash, toxicity
from eventlake.llm.bpe import tokenizer_file
from eventlake.session import new_work_path
from eventlake.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are null or hold no letter, which have no language."""
    return language.keep_identified(docs, language.train(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that the clause grammar, fitted on the labelled documents, takes for toxic."""
    return toxicity.keep_civil(docs, toxicity.train(docs, read_table(spark, data_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of the documents whose texts are equal but for the case of A-Z."""
    return exact.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in a few bits."""
    return simhash.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 1,024 tokens."""
    return packing.pack_documents(docs, tokenizer_file(packing.VOCABULARY))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        path = new_work_path(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, data_dir)
