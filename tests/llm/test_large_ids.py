"""Ids beyond the range of floating point beside a null one; the texts are made up for the tests."""

from tillroll.llm import packing, passages

LARGE = 2**60 + 1


def test_large_ids_survive_a_null_beside_them(spark):
    shared = " ".join(f"word{i}" for i in range(80))
    docs = spark.createDataFrame([(LARGE, shared), (None, shared), (3, "short")], "doc_id long, text string").coalesce(1)
    pieces = packing.pack_sequences(docs, packing.default_ranks())
    found = passages.repeated_passages(docs)
    assert dict(pieces.dtypes)["doc_id"] == dict(found.dtypes)["doc_id"] == "bigint"
    assert {r.doc_id for r in pieces.collect()} == {LARGE, None, 3}
    assert sorted(((r.doc_id or 0, r.start, r.end) for r in found.collect())) == [(0, 0, 80), (LARGE, 0, 80)]
