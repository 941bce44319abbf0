"""Toxicity of whole texts by a weighted finite-state pattern grammar.

A lexicon acceptor turns words into symbols (insult, threat, target, negation, report). Small machines for
each of these are run side by side over a clause's symbols, and their joint final state names the pattern
the clause matches: an insult or a threat, aimed at someone or not, negated or not, reported or not. Clauses
are scored, never single words. The lexicon's arcs for insults and the weight of each pattern are learned
from labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .batches import keep_texts, slices, split_words
from .samples import bounded_sample, fold

INSULT, THREAT, TARGET, NEGATION, REPORT = "insult", "threat", "target", "negation", "report"
#: Words that have a meaning before anything is learned.
SEED_WORDS = {
    INSULT: """idiot idiots moron morons stupid scum loser losers worthless pathetic disgusting imbecile
        idiota estúpido estúpida imbécil imbécile connard dummkopf arschloch abschaum""",
    THREAT: """kill hurt shoot stab strangle murder hang töten umbringen matar matarte tuer""",
    TARGET: """you your yours u he she they him her them his their du dich dir euch ihr tú te usted tu toi
        vous elle ils""",
    NEGATION: """not no never isn aren don doesn nicht kein keine nie nunca pas jamais""",
    REPORT: """said says called calls wrote claims claimed quoted sagte nannte dijo llamó dit appelé""",
}
SYMBOLS = {word: symbol for symbol, words in SEED_WORDS.items() for word in words.split()}

#: Each machine: state -> {symbol: next state}; a machine starts in state 0 and stays where no arc leads on.
#: Negation and report count only if they come before what they qualify, a threat only if someone is named.
MACHINES = {
    "kind": {0: {INSULT: 1, THREAT: 2}, 2: {INSULT: 1, TARGET: 3}, 3: {INSULT: 1}},
    "aimed": {0: {TARGET: 1}},
    "negated": {0: {NEGATION: 1}, 1: {INSULT: 2, THREAT: 2}},
    "reported": {0: {REPORT: 1}, 1: {INSULT: 2, THREAT: 2}},
}
#: How toxic a text with such a clause is taken to be before any is seen: by kind, then what lowers it.
PRIOR = {1: 0.8, 3: 0.7}
LOWERED = 0.5
#: Documents that the prior weighs as much as.
PRIOR_DOCS = 2.0

WORD = re.compile(r"[^\W\d_]+")
CLAUSE_END = re.compile(r"[.!?;:\n]+")
#: Texts that score this much count as toxic.
THRESHOLD = 0.3
#: Lengths of the prefixes that can be arcs.
ARCS = range(3, 9)
END = "$"
#: Different ways to go on that make a prefix an arc of its own.
BRANCHES = 4
#: How much more often, at least, an arc occurs in toxic texts than in others.
ONE_SIDED = 50
#: Text bytes read at a time where every word is handed back to Spark.
WORD_SLICE_BYTES = 1 << 20
PATTERN_SCHEMA = pa.schema([("kind", pa.int32()), *((name, pa.bool_()) for name in ("aimed", "negated", "reported", "first"))])

Pattern = tuple[int, bool, bool, bool]


@dataclass
class ToxicityModel:
    """Prefixes (or whole words, ending in ``$``) that are insults, and the toxic share for each pattern."""

    arcs: frozenset[str] = frozenset()
    shares: dict[Pattern, float] = field(default_factory=dict)
    base: float = 0.01


def features(word: str) -> list[str]:
    """The arcs by which the lexicon can accept a word: its prefixes and the whole of it."""
    return [word[:n] for n in ARCS if n <= len(word)] + [word + END]


def symbol(word: str, arcs: frozenset[str]) -> str | None:
    return SYMBOLS.get(word) or (INSULT if any(f in arcs for f in features(word)) else None)


def clause_pattern(symbols: list[str]) -> Pattern | None:
    """The joint final state of all machines over a clause, or None if it holds no insult or threat."""
    state = dict.fromkeys(MACHINES, 0)
    for s in symbols:
        for name, arcs in MACHINES.items():
            state[name] = arcs.get(state[name], {}).get(s, state[name])
    if state["kind"] not in PRIOR:
        return None
    return state["kind"], state["aimed"] == 1, state["negated"] == 2, state["reported"] == 2


def patterns(text: str, arcs: frozenset[str]) -> Counter[Pattern]:
    """The patterns that a text's clauses match, and how many do."""
    found: Counter[Pattern] = Counter()
    for clause in CLAUSE_END.split(text.lower()):
        if symbols := [s for w in WORD.findall(clause) if (s := symbol(w, arcs))]:
            if pattern := clause_pattern(symbols):
                found[pattern] += 1
    return found


def text_score(found: Counter[Pattern], model: ToxicityModel) -> float:
    """The chance that at least one clause makes the text toxic; a repeated pattern adds less each time."""
    clean = 1 - model.base
    for pattern, n in found.items():
        clean *= (1 - model.shares.get(pattern, prior_share(pattern))) ** (1 + log(n))
    return 1 - clean


def prior_share(pattern: Pattern) -> float:
    kind, aimed, negated, reported = pattern
    return PRIOR[kind] * LOWERED ** (negated + reported + (not aimed) / 2)


def word_places(texts: DataFrame) -> DataFrame:
    """``text, before, word``: the words of each text (``id, text``) with the word before, each pair once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, part in slices(batches, "text", WORD_SLICE_BYTES):
            for key, text in zip(rows.column(0), part, strict=True):
                words = WORD.findall(text.as_py().lower())
                before, after = list(zip(*set(zip(["", *words], words)))) or ((), ())
                yield pa.RecordBatch.from_arrays([pa.repeat(key, len(after)), pa.array(before, pa.string()),
                                                  pa.array(after, pa.string())], ["text", "before", "word"])

    return texts.select("id", "text").mapInArrow(run, "text bigint, before string, word string")


def candidate_arcs(texts: DataFrame, most: int = 20_000) -> dict[str, int]:
    """Arcs of toxic texts and their support: texts with the arc, but no more than the words it follows.

    An insult turns up after many different words. The rare words of a text that was copied many times
    always follow the same one, so copies lend them no support. A prefix is an arc only where words go on
    in different ways: otherwise the longer prefix or the whole word says the same and accepts less else.
    """
    word = F.col("word")
    arcs = [F.when(F.length(word) >= n, F.struct(F.substring(word, 1, n).alias("arc"), F.substring(word, n + 1, 1).alias("next")))
            for n in ARCS]
    whole = F.struct(F.concat(word, F.lit(END)).alias("arc"), F.lit(None).cast("string").alias("next"))
    support = (word_places(texts).select("text", "before", F.explode(F.array(*arcs, whole)).alias("a")).where("a IS NOT NULL")
               .groupBy("a.arc").agg(F.least(F.count_distinct("text"), F.count_distinct("before")).alias("n"),
                                     F.count_distinct("a.next").alias("ways"))
               .where((F.col("n") > 2) & (F.col("arc").endswith(END) | (F.col("ways") >= BRANCHES))))
    return {r["arc"]: r["n"] for r in support.orderBy(F.desc("n"), "arc").limit(most).collect()}


def count_in_clean(texts: DataFrame, arcs: dict[str, int]) -> dict[str, int]:
    """In how many texts each of the given arcs occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for _, part in slices(batches, "text"):
            for text in part.to_pylist():
                counts.update({f for w in set(WORD.findall(text.lower())) for f in features(w) if f in arcs})
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()),
                                          pa.array(counts.values(), pa.int64())], ["arc", "n"])

    found = texts.select("text").mapInArrow(run, "arc string, n bigint").groupBy("arc").agg(F.sum("n"))
    return {arc: n for arc, n in found.collect()}


def choose_arcs(support: dict[str, int], in_clean: dict[str, int], toxic: int, clean: int) -> frozenset[str]:
    """Arcs too one-sided to be chance, given how many candidates there are to choose from."""
    chance = toxic / max(toxic + clean, 1)
    least = 3
    while least < toxic and sum(n >= least for n in support.values()) * chance ** least > 0.5:
        least += 1
    return frozenset(f for f, n in support.items()
                     if n >= least and n / toxic > ONE_SIDED * in_clean.get(f, 0) / max(clean, 1))


def train(docs: DataFrame, labels: DataFrame, most_toxic: int = 2_000, most_clean: int = 8_000) -> ToxicityModel:
    """Fit on about ``most_toxic`` and ``most_clean`` of the labelled documents (``doc_id, toxic``).

    Without labels the grammar works with its seed words and prior weights.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if not totals.get(1) or not totals.get(0):
        return ToxicityModel()
    chosen = (bounded_sample(known.where("toxic = 1"), "doc_id", most_toxic)
              .unionByName(bounded_sample(known.where("toxic = 0"), "doc_id", most_clean)))
    # The sampled labels have a fixed bound, so the documents needn't move to meet them.
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .withColumn("id", F.xxhash64("doc_id", "text")).persist())
    toxic, clean = sample.where("toxic = 1"), sample.where("toxic = 0")
    n_toxic, n_clean = toxic.count(), clean.count()
    support = candidate_arcs(toxic)
    arcs = choose_arcs(support, count_in_clean(clean, support), n_toxic, n_clean)
    in_toxic, n_found = pattern_counts(toxic, arcs)
    in_clean, _ = pattern_counts(clean, arcs)
    sample.unpersist()
    # Each label was sampled at its own rate.
    weigh_toxic, weigh_clean = totals[1] / max(n_toxic, 1), totals[0] / max(n_clean, 1)
    shares = {}
    for p in in_toxic.keys() | in_clean.keys():
        yes, no = in_toxic[p] * weigh_toxic, in_clean[p] * weigh_clean
        shares[p] = (yes + PRIOR_DOCS * prior_share(p)) / (yes + no + PRIOR_DOCS)
    missed = (n_toxic - n_found) * weigh_toxic
    return ToxicityModel(arcs, shares, (missed + 0.01) / (missed + totals[0] + 1))


def slice_patterns(texts: pa.Array, arcs: frozenset[str]) -> dict[int, Counter[Pattern]]:
    """The patterns of those texts in a slice that match any, by position.

    Only texts with a word that opens a pattern are read clause by clause.
    """
    words = split_words(texts)
    opens = np.fromiter((any(symbol(w, arcs) in (INSULT, THREAT) for w in WORD.findall(word.lower()))
                         for word in words.distinct.to_pylist()), np.int64, len(words.distinct))
    found = {int(i): patterns(texts[int(i)].as_py(), arcs) for i in np.flatnonzero(words.sums(opens))}
    return {i: p for i, p in found.items() if p}


def pattern_counts(docs: DataFrame, arcs: frozenset[str]) -> tuple[Counter[Pattern], int]:
    """In how many texts each pattern occurs, and how many texts have any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in slices(batches, "text"):
            rows = [dict(zip(MACHINES, p, strict=True)) | {"first": i == 0}
                    for found in slice_patterns(texts, arcs).values() for i, p in enumerate(found)]
            yield pa.RecordBatch.from_pylist(rows, schema=PATTERN_SCHEMA)

    found = docs.select("text").mapInArrow(run, "kind int, aimed boolean, negated boolean, reported boolean, first boolean")
    counts = found.groupBy(*MACHINES).agg(F.count(F.lit(1)).alias("n"), F.count_if("first").alias("texts")).collect()
    return Counter({tuple(r[:4]): r["n"] for r in counts}), sum(r["texts"] for r in counts)


def text_scores(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    scores = np.full(len(texts), model.base)
    for i, found in slice_patterns(texts, model.arcs).items():
        scores[i] = text_score(found, model)
    return scores


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key, score``: how likely each whole text is toxic, 0 to 1.

    Null and empty texts match nothing and get the model's base score. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(text_scores(model, texts))], ["key", "score"])

    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, score double").withColumnRenamed("key", key)


def keep_civil(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD, text: str = "text") -> DataFrame:
    """The documents, with all their columns, that score below the threshold."""
    return keep_texts(docs, lambda texts: text_scores(model, texts) < threshold, text)


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labelled ones."""
    docs, held_out = read_table(spark, data_dir, "documents"), fold("doc_id", 4) == 2
    model = train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                              (F.col("score") >= threshold).cast("int").alias("predicted"))
