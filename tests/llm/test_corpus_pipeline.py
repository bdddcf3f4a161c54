"""The whole pipeline over a small made-up corpus."""

from texts import DOCUMENTS, PASSAGE, prose

import corpus_pipeline


def test_pipeline(spark, tmp_path):
    clean = [(200 + k, prose(300 + k, 150), "en") for k in range(30)]
    tested = (300, prose(901, 80), "en")
    docs = spark.createDataFrame(DOCUMENTS + clean + [tested], "doc_id long, text string, lang string")
    docs = docs.selectExpr("*", "'web' AS source", "length(text) AS n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, tested[1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        docs = spark.createDataFrame(out.collect(), docs.schema)
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept["quality"]) >= {k for k, *_ in clean} and not set(kept["quality"]) & {8, 9, 10, 11, 40, 41}
    assert sum(PASSAGE in t for t in kept["line_dedup"].values()) == 1
    assert 300 in kept["near_dedup"] and 300 not in kept["decontamination"]
    assert {k: t for k, t, _ in clean}.items() <= kept["decontamination"].items()
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(kept["decontamination"])
