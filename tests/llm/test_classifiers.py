"""Learned operators by held-out accuracy, and the pipeline's stages by what they keep.

The insults, junk and prose here are made up for the tests.
"""

from __future__ import annotations

import glob

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from txnlake.llm import language_id, quality_classifier, toxicity
from txnlake.workspace import shared_root


@pytest.fixture(scope="module")
def tables(sf001):
    return sf001


def _stored(spark) -> list[str]:
    """Files of the tables that operators have stored so far."""
    return glob.glob(f"{shared_root(spark).removeprefix('file:')}/pinned/*/*.parquet")


def test_disguised_words_are_restored(spark):
    texts = ["the moron met an idiot and a pathetic loser", "he is a stupid clown and a moron", "an idiot is an idiot"] * 50
    column = spark.createDataFrame([(t,) for t in texts], "text string")
    restore = toxicity.Restorer(toxicity.character_model(column))
    assert {"idiot", "moron", "loser"} <= restore.words("what an 1d10t, m.o.r.o.n and l o s e r")
    assert "stupid" in restore.words("so stuuuupid")
    assert restore.words("") == set()
    assert restore.words("plain words, here!") == {"plain", "words", "here"}


def test_words_are_found_anywhere_in_spaced_letters(spark):
    texts = ["the moron met an idiot and a pathetic loser", "you are a stupid clown and he is a moron", "we said that you are a loser"] * 50
    column = spark.createDataFrame([(t,) for t in texts], "text string")
    restore = toxicity.Restorer(toxicity.character_model(column), toxicity.word_model(texts))
    assert "loser" in restore.words("you are a l o s e r")
    assert {"loser", "clown"} <= restore.words("a l 0 s e r. and a c l o w n!")
    sentence = "we said that he is a stupid clown and that you are a pathetic loser " * 5
    assert {"stupid", "clown", "pathetic", "loser"} <= restore.words(" ".join(sentence.replace(" ", "")))
    assert {"stupid", "clown", "loser"} <= restore.words(".".join("youareastupidclownandhesaidthatyouarealoser"))
    assert "loser" in restore.words("lo" + "-" * 60 + "ser")


def test_symbols_at_the_ends_of_words_are_letters_too(spark):
    texts = ["the idiot is a stupid clown", "so stupid an idiot", "what a clown and an ass"] * 50
    restore = toxicity.Restorer(toxicity.character_model(spark.createDataFrame([(t,) for t in texts], "text string")), toxicity.word_model(texts))
    assert {"stupid", "idiot", "clown", "ass"} <= restore.words('what a "$tupid!", !d!o+ (lown. a$$!')
    assert restore.words("(stupid!) idiot!! (so what!)") == {"stupid", "idiot", "so", "what"}


@pytest.mark.parametrize(
    ("job", "label", "least_good", "least_bad"), [(toxicity.toxicity, "toxic", 0.97, 0.5), (quality_classifier.text_quality, "quality", 0.8, 0.9)]
)
def test_labels_of_held_out_documents(spark, tables, job, label, least_good, least_bad):
    got = job(spark, tables)
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    found = got.join(labels, "doc_id").where("held_out").toPandas()
    right = found.predicted == found[label]
    assert right[found[label] == 0].mean() >= least_good
    assert right[found[label] == 1].mean() >= least_bad
    assert got.where("score is null or score < 0 or score > 1").isEmpty()
    assert got.count() == spark.read.parquet(f"{tables}/documents.parquet").count()


def test_languages_of_held_out_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = language_id.language_id(spark, tables).where("held_out").join(docs, "doc_id").toPandas()
    assert (found.lang == found.lang_pred).mean() >= 0.95


def test_odd_texts_get_defined_answers(spark, tables):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 34 = 46 ..."), (None, "the and of"), (5, "x " * 30_000), (5, "x")], "doc_id bigint, text string")
    labelled = spark.createDataFrame([(k, "the and of it was " * 9 if k % 2 else "der und die ist ein " * 9, "en" if k % 2 else "de") for k in range(40)], "doc_id bigint, text string, lang string")
    got = language_id.identify_languages(docs, labelled).collect()
    assert sorted((r.doc_id or 0, r.lang_pred) for r in got if r.doc_id != 5) == [(0, "en"), (1, "und"), (2, "und"), (3, "und")]
    assert language_id.identify_languages(docs, labelled.where(F.lit(False))).where("lang_pred <> 'und'").isEmpty()
    labels = spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    for score in (toxicity.score_toxicity, quality_classifier.score_quality):
        assert [r.score for r in score(docs, labels).collect()] == [0.5] * 6
        assert score(docs.where(F.lit(False)), labels).isEmpty()


def test_blocks_do_not_change_the_chain():
    """Forward-backward in blocks equals one recursion over the whole text."""
    rng = np.random.default_rng(0)
    scores, transitions = rng.normal(size=(300, 3)), rng.normal(size=(3, 3))
    got = language_id.marginals(scores, np.array([0, 0, 200, 201, 300]), transitions)
    for a, b in ((0, 200), (200, 201), (201, 300)):
        emit, step = np.exp(scores[a:b]), np.exp(transitions)
        forward, backward = np.zeros((b - a, 3)), np.ones((b - a, 3))
        state = np.full(3, 1 / 3)
        for t in range(b - a):
            state = (state @ step) * emit[t]
            state /= state.sum()
            forward[t] = state
        for t in range(b - a - 2, -1, -1):
            backward[t] = step @ (emit[t + 1] * backward[t + 1])
            backward[t] /= backward[t].sum()
        expected = forward * backward
        assert np.allclose(got[a:b], expected / expected.sum(1, keepdims=True), atol=1e-6)


def test_pipeline_stages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "exact dedup", "near duplicates", "source mixing", "packing"]
    stages = dict(corpus_pipeline.STAGES)
    unique = stages["exact dedup"](spark, docs, tables)
    assert unique.columns == docs.columns
    assert unique.count() == docs.select("text").distinct().count()
    few = stages["near duplicates"](spark, unique, tables)
    assert 0.8 * unique.count() < few.count() < unique.count()
    clean = stages["toxicity"](spark, docs, tables)
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    lost = docs.join(clean, "doc_id", "anti").join(labels, "doc_id").agg(F.avg("toxic")).first()[0]
    assert lost > 0.9
    mixed = stages["source mixing"](spark, few, tables)
    assert mixed.columns == docs.columns
    assert stages["packing"](spark, mixed, tables).where("piece = 0").count() == mixed.count()


def test_stages_keep_columns_with_clashing_names(spark, tables):
    rows = [(1, None, "a", 1, 2, "x"), (1, "", "a", 3, 4, "y"), (None, "one two", "b", 5, 6, "z"), (2, "one two", None, 7, 8, "u"), (2, "one two", None, 7, 8, "u")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, _row int, copies int, _copies string")
    unique = corpus_pipeline.drop_copies(spark, docs, tables)
    assert unique.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in unique.collect()) == [(1, ""), (2, "one two")]
    for stage in (corpus_pipeline.drop_near_copies, corpus_pipeline.mix):
        got = stage(spark, unique, tables)
        assert got.columns == docs.columns
        assert {tuple(r) for r in got.collect()} <= set(rows)


def test_toxic_rows_take_no_clean_rows_along(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    clean = "the meeting is on monday and all of the notes are in the shared folder"
    toxic = "you are an idiot and a moron, such a stupid pathetic loser and idiot " * 3
    rows = [(None, clean), (None, toxic), (-5, clean), (-5, toxic)]
    added = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_toxic(spark, docs.unionByName(added, allowMissingColumns=True), tables)
    assert kept.columns == docs.columns
    got = kept.where("doc_id is null or doc_id = -5").select("doc_id", "text").collect()
    assert sorted(((r.doc_id or 0), r.text) for r in got) == [(-5, clean), (0, clean)]


def test_every_labelled_text_teaches_what_is_toxic(spark):
    """A rare insult counts among many other labels, and in long texts; the insult is made up."""
    plain = "the meeting is on monday and all of the notes are in the folder "
    rows = [(k, plain + f"item {k % 50}", 0) for k in range(20_000)]
    rows += [(20_000 + k, plain * 400 + "you grumblefink", 1) for k in range(60)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int").repartition(8)
    docs = spark.createDataFrame([(-1, "what a grumblefink"), (-2, "what a meeting")], "doc_id bigint, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table.select("doc_id", "text").unionByName(docs), table).where("doc_id < 0").collect()}
    assert scores[-1] > 0.3 > scores[-2]
    lexicon = toxicity.learn_lexicon(table.select("text", F.col("toxic").alias("label")))
    assert lexicon["grumblefink$"] == pytest.approx(np.log(60.5 / 60) - np.log(0.5 / 20_000) - 60**-0.5)


def test_restored_words_are_stored_small(spark):
    """The copy of all words, nearly as large as the texts, takes the tighter compression."""
    before = set(_stored(spark))
    docs = spark.createDataFrame([(k, f"the meeting {k} is on monday") for k in range(50)], "doc_id bigint, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    assert toxicity.score_toxicity(docs, labels).count() == 50
    copies = [f for f in _stored(spark) if f not in before and {"doc_id", "text"} <= set(pq.read_schema(f).names)]
    assert copies
    assert {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in copies} == {"ZSTD"}


def test_parts_of_words():
    assert toxicity.parts(["an", "idea", "meetings"]) == {"an$", "idea$", "idea", "meetings$", "meet", "meeti", "meetin", "meeting"}


def test_toxic_stage_learns_from_long_and_rare_texts(spark, tmp_path):
    """The pipeline drops what only long labelled texts show to be toxic; the insult is made up."""
    plain = "the meeting is on monday and all of the notes are in the folder "
    rows = [(k, plain + f"item {k % 50}", 0) for k in range(2000)] + [(2000 + k, plain * 400 + "you grumblefink", 1) for k in range(60)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    table.select("doc_id", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    docs = table.select("doc_id", "text").unionByName(spark.createDataFrame([(None, "what a grumblefink"), (None, "what a meeting")], "doc_id bigint, text string"))
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).where("doc_id is null").collect()
    assert [r.text for r in kept] == ["what a meeting"]


def test_rows_of_stored_tables_keep_their_numbers(spark, tmp_path):
    rows = [(k % 3, f"text {k}") for k in range(300)]
    spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5).write.parquet(f"{tmp_path}/docs")
    stored = spark.read.parquet(f"{tmp_path}/docs")
    for docs in (stored, stored.unionByName(stored), stored.withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2))))):
        numbered, row = corpus_pipeline._with_row(docs)
        assert numbered.select(row).distinct().count() == docs.count()
        assert numbered.join(numbered.select(row, F.col("text").alias("again")), row).where("text = again").count() == docs.count()
