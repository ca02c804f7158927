"""Archived offer documents: their quality, and pricing from the one in force."""

from __future__ import annotations

from collections import defaultdict

import pytest

from offerlake.operators.archive import document_quality, read_parts
from offerlake.plans import request_reports
from offerlake.sources.tables import read_table
from tests.conftest import table_folder

BOTH = ["frequent_segment", "recency_segment"]


def test_quality_of_odd_documents(spark):
    # Documents made up for this test, with what is to be found in each: readable, missing, extra, frequent, recency.
    cases = [
        ('{"frequent_segment": {"0-4": 7, "": 1}, "recency_segment": {"30-90": "x", "180+": 2}}', True, [], [], [""], ["30-90"]),
        (' {"recency_segment": {}, "note": 1, "a": {}}\n', True, ["frequent_segment"], ["a", "note"], [], []),
        ('{"recency_segment": {"x": 1}, "recency_segment": [], "frequent_segment": null}', True, BOTH, [], [], []),
        ('{"frequent_segment": {"\\ud800": 1}, "recency_segment": {}}', True, [], [], ["?"], []),
        ('{"a": 1} {"a": 1}', False, BOTH, [], [], []),
        ('{"a": NaN}', False, BOTH, [], [], []),
        ("[]", False, BOTH, [], [], []),
        ("", False, BOTH, [], [], []),
        (None, False, BOTH, [], [], []),
    ]
    rows = [(i, "Peru", case[0]) for i, case in enumerate(cases)]
    found = document_quality(spark.createDataFrame(rows, "document_id long, country_code string, document string"))
    assert [tuple(row)[2:] for row in found.orderBy("document_id").collect()] == [case[1:] for case in cases]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd", "sf0.01"])
def test_requests_are_priced_from_the_document_in_force(spark, data_root, folder_name):
    folder = table_folder(data_root, folder_name)
    archived = defaultdict(list)
    for row in read_table(spark, folder, "document_archive").collect():
        archived[row["country_code"]].append((row["written_at"], row["document_id"], row["document"]))
    asked_at = dict(read_table(spark, folder, "customer_requests").select("request_id", "requested_at").collect())

    expected = []
    for row in request_reports.score_requests(spark, folder).collect():
        document_id = amount = None
        status = row["status"]
        if status in ("OK", "NOT_AVAILABLE"):
            past = [x for x in archived[row["country_code"]] if x[0] <= asked_at[row["request_id"]]]
            _, document_id, document = max(past, default=(None, None, None))
            _, *dimensions = read_parts(document) or (None, None, None)
            amount = (dimensions[BOTH.index(row["segment_name"])] or {}).get(row["segment_value"])
            status = "NOT_AVAILABLE" if amount is None else "OK"
        expected.append((row["request_id"], row["country_code"], row["segment_name"], row["segment_value"], document_id, amount, status))
    found = request_reports.score_at_request_time(spark, folder).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert any(row["status"] == "OK" for row in found)
