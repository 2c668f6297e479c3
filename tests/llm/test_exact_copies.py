"""Streaming deduplication against a dictionary of all texts."""

import re

import pytest
from pyspark.sql import functions as F

from taxonomist.llm import exact_copies
from taxonomist.llm.jobs import document_exact_copies


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    return {doc_id: (min(g)[1], len(g), doc_id == min(g)[1]) for g in groups.values() for _, doc_id in g}


def found(df):
    rows = df.collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows}


def few_digests(body):
    return F.pmod(F.crc32(body.cast("binary")), F.lit(5)).cast("string")


@pytest.mark.parametrize("digest", [exact_copies.sha256, few_digests])
def test_files_that_arrive_later_meet_earlier_copies(spark, odd_documents, odd_rows, tmp_path, digest):
    """Also with digests that many different texts share."""
    documents, state = str(tmp_path / "documents"), str(tmp_path / "state")
    rows = [(r[0], r[1]) for r in odd_rows] + [(5001, " o n e"), (5002, "one"), (5003, None), (5004, "\r\n")]
    for part in (0, 1, 2):
        own = [r for i, r in enumerate(rows) if i % 3 == part]
        spark.createDataFrame(own, "doc_id long, text string").write.mode("append").parquet(documents)
        exact_copies.take_in(spark, documents, state, digest=digest)
        so_far = [r for i, r in enumerate(rows) if i % 3 <= part]
        assert found(exact_copies.copies(spark, documents, state, digest=digest)) == expected(so_far)


def test_job(spark, odd_documents, odd_rows, tmp_path):
    odd_documents.write.parquet(str(tmp_path / "documents.parquet"))
    got = document_exact_copies(spark, str(tmp_path))
    assert found(got) == expected([(r[0], r[1]) for r in odd_rows])


def test_an_empty_table_has_an_empty_result(spark, odd_documents, tmp_path):
    odd_documents.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert document_exact_copies(spark, str(tmp_path)).collect() == []
