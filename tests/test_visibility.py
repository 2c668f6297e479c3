"""Tenant visibility and documents with odd white space, on hand-made rows."""

from taxonomist.functions.jsonfields import is_json_object


def test_json_objects_by_type(spark):
    texts = ['{"a": 1}', '\n\t {"a": 1}', "[1]", '"{"', "{", None, "null"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(is_json_object("t")).collect()] == [True, True] + [False] * 5
