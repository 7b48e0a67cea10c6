"""The stages of the corpus pipeline on odd tables. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline as pipeline
from clipmart.llm import ngram_join


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice("the of and to in is was for on with as by at from".split()) + rng.choice(["", "x", "ly", "ing"]) for _ in range(n))


def docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, "s", None) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long")


def test_without_labels_every_document_with_letters_stays(spark):
    kept = pipeline.identify_language(spark, docs(spark, [(1, prose(1), None), (2, "12 34", None), (3, None, None), (4, "é", None)]), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4]


def test_documents_without_a_clear_language_go(spark):
    latin = [(i, prose(i), "en") for i in range(40)]
    greek = [(100 + i, prose(i).translate(str.maketrans("abdefghilmnoprstuwxy", "αβδεφγηιλμνοπρστυωχψ")), "el") for i in range(40)]
    kept = {r["doc_id"]: r["lang"] for r in pipeline.identify_language(spark, docs(spark, [*latin, *greek, (900, prose(900), None), (901, "...", "en")]), "").collect()}
    assert kept[900] == "en" and 901 not in kept and len(kept) == 81


def test_one_of_each_group_keeps_different_texts_of_one_id(spark):
    a, b = prose(1), prose(2)
    rows = [(5, a), (5, b), (7, a + " more"), (7, a + " more"), (None, b + " more"), (8, None), (9, ""), (9, ""), (None, prose(3))]
    table = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, kept_id string, key int")
    kept = ngram_join.one_of_each_group(table)
    assert kept.columns == table.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == sorted([(5, a), (5, b), (8, ""), (9, ""), (0, prose(3))])


def test_ids_may_be_texts(spark):
    a = prose(1)
    found = ngram_join.near_duplicates(spark.createDataFrame([("y", a), ("x", a + " more"), ("z", prose(2))], "doc_id string, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {"x": "x", "y": "x", "z": "z"}


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "en")]])
def test_whole_pipeline_on_nearly_empty_tables(spark, scratch, rows):
    docs(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert pipeline.run(spark, scratch).count() == 0


def test_token_ids_decode(spark):
    rows = pipeline.encode_tokens(spark, docs(spark, [(1, "Hello\n wörld 🎬", "en"), (2, None, None)]), "").collect()
    assert {r["doc_id"]: (r["n_tokens"] > 0, len(r["token_ids"]) == 4 * r["n_tokens"], r["decodes"]) for r in rows} == {1: (True, True, True), 2: (False, True, True)}
