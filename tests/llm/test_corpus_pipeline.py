"""The pipeline drops what each stage is for and keeps clean documents."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from inboxlens.session import new_run_dir


def test_stages_on_made_up_documents(spark):
    rng = random.Random(2)
    text = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7))) for _ in range(n))
    item, clean = text(30), [text(120) for _ in range(40)]
    rows = list(enumerate(clean))
    rows += [(100, clean[0].upper()), (101, clean[1] + " more"), (102, text(50) + " " + item + " " + text(50)),
             (103, "12 34"), (104, None), (105, "")]
    tables = new_run_dir(spark, "tables")
    spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in rows],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tables}/labels.parquet")

    docs, kept = spark.read.parquet(f"{tables}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, tables)
        if number < 4:
            assert out.columns == docs.columns
        out.write.parquet(f"{tables}/stage{number}")
        docs = spark.read.parquet(f"{tables}/stage{number}")
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    everything = {i for i, _ in rows}
    assert everything - kept[0] == {103, 104, 105}
    assert kept[0] - kept[1] == {0}
    assert kept[1] - kept[2] == {101}
    assert kept[2] - kept[3] == {102}
    assert kept[4] <= kept[3] and docs.filter("taken > 3 * size").count() == 0


def stored(spark, rows, schema):
    path = new_run_dir(spark, "docs")
    spark.createDataFrame(rows, schema).repartition(2).write.parquet(path)
    return spark.read.parquet(path)


def test_documents_without_language_labels_are_kept(spark):
    docs = stored(spark, [(1, "plain words", None), (2, "é", None), (3, "12 34", None), (4, "", None), (5, None, None)],
                  "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_stages_judge_rows_not_ids(spark):
    rng = random.Random(3)
    text = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7))) for _ in range(n))
    item = text(30)
    clean, leak, twin = text(90), f"{text(20)} {item} {text(20)}", text(90)
    rows = [(None, clean, 1), (None, leak, 2), (None, None, 3), (7, twin, 4), (7, twin, 4), (7, twin, 5), (7, text(80), 6),
            (8, twin + " more", 7)]
    docs = stored(spark, [(i, t, "en", "s", n, n) for i, t, n in rows],
                  "doc_id long, text string, lang string, source string, size int, taken_id int")
    tables = new_run_dir(spark, "tables")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    spark.createDataFrame([(7, 1), (None, 0)], "doc_id long, quality int").write.parquet(f"{tables}/labels.parquet")
    places = lambda df: sorted(r.taken_id for r in df.collect())
    assert places(corpus_pipeline.keep_known_languages(spark, docs, tables)) == [1, 2, 4, 4, 5, 6, 7]
    exact = places(corpus_pipeline.drop_exact_copies(spark, docs, tables))
    assert exact in ([1, 2, 3, 4, 6, 7], [1, 2, 3, 5, 6, 7])
    near = places(corpus_pipeline.drop_near_copies(spark, docs, tables))
    assert near in ([1, 2, 3, 4, 6], [1, 2, 3, 5, 6])
    assert places(corpus_pipeline.drop_benchmark_leaks(spark, docs, tables)) == [1, 3, 4, 4, 5, 6, 7]
    mixed = corpus_pipeline.mix_to_weights(spark, docs, tables)
    assert sorted(mixed.columns) == sorted([*docs.columns, "taken"])
    assert places(mixed) == [1, 2, 4, 4, 5, 6, 7] and {r.size for r in mixed.collect()} == {80, 90, 91, 70}


def test_empty_table_passes_through(spark):
    tables = new_run_dir(spark, "tables")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tables}/labels.parquet")
    spark.createDataFrame([], "doc_id long, text string, lang string, source string").write.parquet(f"{tables}/documents.parquet")
    assert corpus_pipeline.run(spark, tables).count() == 0


def test_run_on_test_tables(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert 0 < corpus_pipeline.run(spark, tables).count() <= 200
