"""All stages of the corpus pipeline over a small folder of tables. All texts are made up for these tests."""

import random

import pytest

import corpus_pipeline
from marketflow.llm.repeated_passages import remove_repeated_passages
from marketflow.llm.suffix_repeats import remove_repeated_strings

#: The columns from `rank` on have names that operators use for their own.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank string, row int, sampled boolean, n_removed string, kept_text string"


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(3)
    text = lambda kind, n: " ".join(f"{kind}{rng.randrange(40)}" for _ in range(n))
    passage, phrase = text("good", 60), text("good", 12)
    texts = {i: text("poor" if i % 4 == 3 else "good", 80) for i in range(200)}
    texts[200] = texts[0]                                  # a copy
    texts[201] = texts[1].rsplit(" ", 1)[0] + " good"      # a near copy
    texts[4] += " " + passage
    texts[202] = f"{text('good', 70)} {passage} good1 good2"  # a passage of document 4
    texts[204] = f"{text('good', 40)} {phrase} {text('good', 40)}"  # a phrase of the benchmark
    return texts, passage, phrase


@pytest.fixture(scope="module")
def folder(spark, tables, tmp_path_factory):
    texts, _, phrase = tables
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en" if i % 3 else "de", "web", len(t), "r", i, False, "none", "k") for i, t in texts.items()]
    rows += [(300, None, None, None, None, None, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 4 != 3), 0) for i in range(100)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, phrase), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_take_effect(spark, folder, tables):
    texts, passage, _ = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda frame: {r.doc_id for r in frame.select("doc_id").collect()}

    good = corpus_pipeline.keep_good_texts(spark, docs, folder)
    assert good.columns == docs.columns
    taken = ids(good)
    assert len([i for i in taken if i < 200 and i % 4 == 3]) <= 2 and len([i for i in taken if i < 200 and i % 4 != 3]) >= 145

    single = corpus_pipeline.keep_one_of_near_copies(spark, docs, folder)
    assert single.columns == docs.columns and ids(single) == {*texts, 300} - {200, 201}

    cut = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, single, folder).collect()}
    assert cut[202].text.split() == texts[202].replace(passage, "").split() and cut[202].n_chars == len(cut[202].text)
    assert all(cut[i].text == texts[i] and cut[i].kept_text == "k" and cut[i].row == i for i in texts if i not in (200, 201, 202))

    clean = corpus_pipeline.drop_benchmark_copies(spark, docs, folder)
    assert clean.columns == docs.columns and ids(clean) == {*texts, 300} - {204}


def test_whole_run(spark, folder):
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert not {200, 201, 204} & set(rows) and len(rows) > 140 and all(r.rate >= 0 for r in rows.values())


def test_stages_take_empty_tables(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_strings])
def test_added_columns_have_names_of_their_own(spark, operator):
    docs = spark.createDataFrame([(1, "a b", "x", 5)], "doc_id long, text string, n_removed string, N_words int")
    got = operator(docs)
    assert len({c.lower() for c in got.columns}) == len(got.columns)
    row = got.first()
    assert (row["n_removed"], row["n_removed_"], row["N_words"]) == ("x", 0, 5)
