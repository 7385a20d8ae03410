"""The pipeline over odd rows: stages keep the columns, and each one's decision takes effect."""

import tempfile

import corpus_pipeline
from rows import ODD, documents, words


def test_stages(spark):
    folder = tempfile.mkdtemp(prefix="corpus-")
    text = words(3, 80)
    documents(spark, [*ODD, text, text + " end", *(words(i, 60) for i in range(9, 60))]).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(9, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.columns == columns
        if name == "near_duplicates":
            ids = {r.doc_id for r in docs.collect()}
            assert 5 in ids and 6 not in ids and len(ids & {8, 9}) == 1
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.count() == docs.count() and tokens.where("not round_trip").isEmpty()
