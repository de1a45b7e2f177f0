"""The corpus pipeline on small made-up tables: every stage's decisions take effect."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    dice = random.Random(2)
    word = lambda: "".join(dice.choice("aeiou") + dice.choice("bdklmnrst") for _ in range(3))
    text = lambda n: " ".join(word() for _ in range(n))
    item = text(40)
    texts = [text(80) for _ in range(40)]
    texts += [texts[0], texts[1] + " more", f"{text(50)} {item} {text(50)}", None, "12 34"]
    rows = [(k, t, "aa", f"s{k % 2}", len(t or "")) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    gone = [{43, 44}, {40, 41}, {42}]
    for (name, stage), lost in zip(corpus_pipeline.STAGES, gone):
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = stage(spark, spark.read.parquet(f"{tmp_path}/{name}"), str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert before - {r.doc_id for r in docs.select("doc_id").collect()} == lost
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    mixed = corpus_pipeline.weighted_mix(spark, docs, str(tmp_path))
    shards = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.count() == shards.count() > 40
    assert shards.columns == docs.columns + ["shard", "virtual_slot", "map_version"]
    known = {r.doc_id: (r.text, r.source) for r in docs.collect()}
    assert all(known[r.doc_id] == (r.text, r.source) and r.lang == "aa" and 0 <= r.shard < 24 for r in shards.collect())


def test_unlabelled_and_empty_corpora_and_columns_with_clashing_names(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long, copies string, found long, doc int, shard string"
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/some/benchmark.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/none/benchmark.parquet")
    rows = [(k, f"text number {k} of a corpus {k * 7} without labels", None, "s", 9, "c", 5, 6, "mine") for k in range(10)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/some/documents.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/documents.parquet")
    found = corpus_pipeline.run(spark, f"{tmp_path}/some").collect()
    assert {(r.copies, r.found, r.doc) for r in found} == {("c", 5, 6)}
    assert len({r.doc_id for r in found}) == 10 and all(isinstance(r.shard, int) for r in found)
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
