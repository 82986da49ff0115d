"""Reports over trending records and documents, on rows made up for the test."""

import pytest

from rivulet.plans.videos.reports import country_spread, document_items, rising_words


def records(spark, rows):
    return spark.createDataFrame([(f"youtube-trending/{c}_x", v, f"{d}T00:00:00Z", t, "1") for c, v, d, t in rows],
                                 "file_path string, video_id string, trending_date string, title string, view_count string")


def test_items_of_documents_with_mixed_types(spark):
    docs = spark.createDataFrame([
        ("x/CA_1.json", '{"items": [{"id": 7, "n": {"a": "5"}}, {"id": "x", "n": {"a": [1]}}, {}]}'),
        ("x/GB_1.json", "{broken"), ("x/US_1.json", '{"items": 3}'), ("x/FR_1.json", None)], "file_path string, body string")
    fields = {"id": ("$.id", "string"), "a": ("$.n.a", "int")}
    assert [tuple(r) for r in document_items(docs, fields).collect()] == [("CA", "7", 5), ("CA", "x", None), ("CA", None, None)]
    with pytest.raises(Exception, match="INVALID_VARIANT_CAST|MALFORMED"):
        document_items(docs, fields, strict=True).collect()


def test_spread_lists_pairs_that_share_nothing(spark):
    rows = [("CA", "v", "2024-03-01", ""), ("CA", "v", "2024-03-09", ""), ("GB", "v", "2024-03-04", ""), ("GB", "w", "2024-03-04", ""),
            ("US", "z", "2024-03-04", None), ("US", "z", "none", None)]
    got = {(r.country_a, r.country_b): tuple(r)[2:] for r in country_spread(records(spark, rows)).collect()}
    assert got == {("CA", "GB"): (1, 50.0, 1, 0, 0, 3.0), ("CA", "US"): (0, 0.0, 0, 0, 0, None), ("GB", "US"): (0, 0.0, 0, 0, 0, None)}


def test_rising_words_count_a_video_once(spark):
    rows = [("CA", "a", "2024-03-04", "Old news"), ("CA", "b", "2024-03-05", "old"), ("CA", "a", "2024-03-11", "NEW new Old"),
            ("CA", "a", "2024-03-12", "new"), ("CA", "b", "2024-03-17", "́ été"), ("GB", "a", "2024-03-11", "new")]
    got = {(r.country, str(r.week), r.word, r.videos, r.share_percent, r.rise, r.rise_rank) for r in rising_words(records(spark, rows)).collect()}
    assert got == {("CA", "2024-03-11", "new", 1, 50.0, 50.0, 1), ("CA", "2024-03-11", "été", 1, 50.0, 50.0, 1)}
