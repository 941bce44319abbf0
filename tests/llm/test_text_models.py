"""Language identification and toxicity: held-out accuracy, and small made-up texts."""

import os

import pytest

from eventlake.llm import language, samples, toxicity


def test_languages_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = [r for r in language.document_languages(spark, folder).collect() if r.held_out]
    assert len(rows) > 100 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.lang_pred == truth[r.doc_id] for r in rows) >= 0.98 * len(rows)


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"),
                                  (4, "and the other", None)], "doc_id long, text string, lang string")
    model = language.train(docs)
    asked = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (3, "12 %%", 0.5), (4, "the THE dog", 0.5),
                                   (5, "undder hundkatze", 0.5), (5, "undder hundkatze", 0.5)],
                                  "doc_id long, text string, score double")
    found = [(r.doc_id, r.lang_pred) for r in language.identify(asked, model).orderBy("doc_id").collect()]
    assert found == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "de"), (5, "de")]
    kept = language.keep_identified(asked, model)
    assert kept.columns == asked.columns and kept.count() == 3
    unlearned = language.train(docs.where("false"))
    assert {r.lang_pred for r in language.identify(asked, unlearned).collect()} == {"und"}


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in toxicity.document_toxicity(spark, folder).collect() if r.held_out and r.doc_id in labels]
    hits = sum(r.predicted and labels[r.doc_id] for r in rows)
    assert hits >= 0.85 * sum(labels[r.doc_id] for r in rows)
    assert hits >= 0.85 * sum(r.predicted for r in rows)


def test_clauses_are_scored_by_what_they_do_with_an_insult():
    model = toxicity.ToxicityModel()

    def score(text):
        return toxicity.text_score(toxicity.patterns(text, model.arcs), model)

    # Made-up sentences: an aimed insult, a negated one, a reported one, a bare threat word, a threat.
    aimed, negated, reported = score("You are an idiot."), score("You are not an idiot."), score("They said you idiot.")
    assert aimed > negated > model.base and aimed > reported > model.base
    assert score("Shoot the film again.") == pytest.approx(model.base) and score("I will shoot you.") > 0.3
    assert score("You are here. The idiot left.") < aimed


def test_scores_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1.0), (2, "", 1.0), (3, "you idiot", 1.0), (3, "you idiot", 1.0)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    assert [r.score > 0.3 for r in toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()] == [
        False, False, True, True]
    kept = toxicity.keep_civil(docs, model)
    assert kept.columns == docs.columns and kept.count() == 2
    assert toxicity.score_toxicity(docs.where("false"), model).count() == 0


def test_samples_of_any_table_have_about_their_size(spark):
    rows = spark.range(5_000).toDF("key")
    assert 900 < samples.bounded_sample(rows, "key", 1_000).count() < 1_100
    assert samples.bounded_sample(rows, "key", 5_000).count() == 5_000
    count = 50_000_000_000
    assert abs(samples.hash_limit(10_000, count) * count / 2 ** 62 - 10_000) < 1
