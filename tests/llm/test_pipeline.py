"""The pipeline on odd rows: what each stage keeps."""

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline


def test_stages_keep_columns_and_documents(spark, odd_documents):
    documents, texts = odd_documents, {r.doc_id: r.text for r in odd_documents.collect()}
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, documents, "")
        if name != "packing":
            assert result.columns == odd_documents.columns
        documents = spark.createDataFrame(result.collect(), result.schema)
        kept[name] = Counter(r.doc_id for r in documents.collect())
    assert not any(len((texts[i] or "").split()) < 20 for i in kept["quality rules"])
    assert set(kept["language"]) == set(kept["quality rules"])  # all have known words
    left = [texts[i] for i in kept["near duplicates"]]
    assert len(left) == len(set(left)) > 40
    assert max(kept["mixing"].values()) <= corpus_pipeline.MAX_EPOCHS
    assert set(kept["packing"]) == set(kept["mixing"])


def test_an_empty_table_runs_through(spark, odd_documents, tmp_path):
    odd_documents.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_passes_few_texts_at_a_time(spark, odd_documents, tmp_path, name, stage):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.num_rows]})

    spark.range(0, 5000, 1, 1).write.parquet(f"{tmp_path}/numbers")
    for setting in ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize"):
        spark.conf.unset(setting)
    stage(spark, odd_documents, "")
    numbers = spark.read.parquet(f"{tmp_path}/numbers")
    assert [r.size for r in numbers.mapInArrow(sizes, "size long").collect()] == [1000] * 5
    assert int(spark.conf.get("spark.sql.parquet.columnarReaderBatchSize")) <= 1000
