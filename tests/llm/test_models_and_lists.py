"""Trained models by held-out accuracy, URL lists by cases with known answers, and the pipeline's stages."""

import datetime as dt
import os

import corpus_pipeline
from tillroll.llm import language_id, toxicity, url_filters
from tillroll.llm.tables import read_table


def test_language_of_held_out_texts(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    found = language_id.language_id(spark, data_dir)
    truth = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    both = found.join(truth, "doc_id")
    judged = both.filter("held_out and lang is not null and text is not null").toPandas()
    assert len(judged) > 100 and (judged.lang == judged.lang_pred).mean() > 0.97
    assert both.filter("text is null and (lang_pred <> 'und' or score <> 0)").count() == 0
    assert both.filter("score < 0 or score > 1").count() == 0


def test_language_without_training_rows(spark):
    rows = spark.createDataFrame([(1, "abc"), (None, None)], "doc_id long, text string")
    model = language_id.train(spark.createDataFrame([], "text string, lang string"))
    assert {tuple(r) for r in language_id.identify(rows, model).collect()} == {(1, "und", 0.0), (None, "und", 0.0)}


def test_severity_grows_with_insults(spark):
    # Made-up insults, marked by an invented word, among invented neutral words.
    plain = [" ".join(f"item{(i * 7 + j) % 40}" for j in range(30)) for i in range(300)]
    mild = [t + " grumlit" for t in plain[:60]]
    harsh = [t + " grumlit" * 12 for t in plain[60:120]]
    labelled = spark.createDataFrame([(t, False) for t in plain] + [(t, True) for t in mild + harsh], "text string, toxic boolean")
    asked = spark.createDataFrame([(1, plain[200]), (2, plain[201] + " Grumlit!"), (3, plain[202] + " grumlit" * 12), (4, None), (5, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in toxicity.grade(asked, toxicity.train(labelled)).collect()}
    assert [found[i].toxic for i in (1, 2, 3, 4, 5)] == [False, True, True, False, False]
    assert found[1].severity < found[2].severity < found[3].severity and found[4].severity == 0
    assert toxicity.grade(asked, toxicity.train(labelled.limit(0))).filter("toxic").count() == 0


def test_captures_are_judged_by_entries_of_their_time(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = spark.createDataFrame(
        [("spam", "Shop.example", True, day(5)), ("spam", "shop.example", False, day(10)), ("spam", "shop.example", True, day(20)),
         ("adult", "a.shop.example", True, day(1)), ("adult", None, True, day(1)), ("spam", "tie.example", True, day(3)), ("spam", "tie.example", False, day(3))],
        "list_name string, domain string, listed boolean, at timestamp")
    asked = [
        (1, "http://shop.example/x", day(4), []), (2, "http://shop.example/x", day(5), ["spam"]), (3, "https://u@A.Shop.example:80?q", day(9), ["adult", "spam"]),
        (4, "http://shop.example", day(10), []), (5, "http://b.shop.example#f", day(25), ["spam"]), (6, "http://othershop.example/", day(25), []),
        (7, None, day(25), []), (8, "not a url", day(25), []), (9, "http://shop.example", None, []), (10, "http://tie.example", day(3), ["spam"]), (2, "http://shop.example/x", day(5), ["spam"]),
    ]
    captures = spark.createDataFrame([a[:3] for a in asked], "page_id long, url string, fetched_at timestamp")
    found = sorted((r.page_id, r.lists, r.blocked) for r in url_filters.judge_captures(captures, entries).collect())
    assert found == sorted((a[0], a[3], bool(a[3])) for a in asked)


def test_stages_keep_columns_and_only_narrow(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    docs = read_table(spark, data_dir, "documents").filter("doc_id % 5 = 0")
    columns, kept = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, data_dir), "stage")
        assert 0 < docs.count() <= kept, name
        kept = docs.count()
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    assert docs.filter("n_tokens = 0").count() == 0
