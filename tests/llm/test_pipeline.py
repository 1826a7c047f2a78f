"""The whole pipeline on a small folder of tables."""

import corpus_pipeline


def test_stages_pass_documents_on(spark, odd_docs, no_docs, tmp_path):
    labels = spark.createDataFrame([(20 + i, i % 2) for i in range(40)], "doc_id long, toxic int")
    for name, docs in (("odd", odd_docs), ("empty", no_docs)):
        folder = str(tmp_path / name)
        docs.write.parquet(f"{folder}/documents.parquet")
        labels.write.parquet(f"{folder}/labels.parquet")
        out = docs
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
            before = out.count()
            stage(spark, out, folder).write.parquet(f"{folder}/{number}")
            out = spark.read.parquet(f"{folder}/{number}")
            assert out.columns == docs.columns and out.count() <= before
        pieces = corpus_pipeline.run(spark, folder)
        assert {r.doc_id for r in pieces.select("doc_id").collect()} == {r.doc_id for r in out.collect()}
