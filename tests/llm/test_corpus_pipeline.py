from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_take_effect(spark, sf0001, tmp_path):
    docs = start = spark.read.parquet(f"{sf0001}/documents.parquet")
    sizes = [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, sf0001).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.dtypes == start.dtypes
            sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and 0.5 * sizes[0] < sizes[-1] < sizes[0]
    assert docs.select("doc_id").distinct().count() == sizes[-1]


def test_odd_tables_pass_through_every_stage(spark, sf0001, tmp_path):
    # Made-up texts: two near copies, a passage of 60 words that two documents share, and texts without words.
    shared = " ".join(f"word{i}" for i in range(60))
    texts = ["alone " * 3 + "stands", f"first {shared} ends", f"{shared} second text goes on", "", None, "x " * 5 + "y", "x " * 5 + "y"]
    docs = spark.createDataFrame([(i, t, f"s{i}", i) for i, t in enumerate(texts)], "doc_id long, text string, n_words string, none int")
    docs = docs.unionByName(docs).withColumn("n_removed", F.lit(1.5)).withColumn("a.b", F.lit("dot")).withColumn("others", F.array("none"))
    apart = corpus_pipeline.drop_near_copies(spark, docs, sf0001)
    assert apart.columns == docs.columns and sorted(r.doc_id for r in apart.collect()) == [0, 1, 2, 3, 5]
    apart.write.parquet(f"{tmp_path}/apart")
    cut = corpus_pipeline.cut_repeated_passages(spark, spark.read.parquet(f"{tmp_path}/apart"), sf0001)
    rows = {r.doc_id: r for r in cut.collect()}
    assert cut.dtypes == docs.dtypes
    assert rows[1].text == texts[1] and rows[2].text.split() == ["second", "text", "goes", "on"]
    assert (rows[2].n_words, rows[2].n_removed, rows[2].none, rows[2]["a.b"], rows[2].others) == ("s2", 1.5, 2, "dot", [2])
    nothing = docs.limit(0)
    for stage in (corpus_pipeline.drop_near_copies, corpus_pipeline.cut_repeated_passages, corpus_pipeline.drop_benchmark_leaks, corpus_pipeline.pack):
        assert stage(spark, nothing, sf0001).count() == 0
