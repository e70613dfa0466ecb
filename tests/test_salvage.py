"""Records saved from broken uploads, against closing each cut text by hand."""

from __future__ import annotations

import json
import os
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from marquee.plans.landing_jobs import corrupt_file_salvage
from marquee.sources.salvage import complete_objects, salvaged_records

# Deliberately broken texts, made up for the test, and the Ids of the records to save.
BROKEN = [
    ('{"movie": [{"Id": 1}, {"Id": 2, "genres": [{"id": 7}]}, {"Id": 3', [1, 2]),
    ('{"movie": [{"Id": 1}]} {"movie": [{"Id": 2}]}', [2]),
    ('{"movie": [{"Id": 1}]} ] {"movie": [{"Id": 2}]}', []),
    ('[{"Id": 1}, 5, [{"Id": 9}], {"Id": 2}]', [1, 2]),
    ('{"Movie": [{"Id": 1}], "a": {"movie": [{"Id": 2}]}, "movie": [{"Id": 3}], ', [3]),
    ('{"movie": [{"Id": 1} {"Id": 2}]}', [1]),
    ('{"movie": [{"Id": 1}, {"Id": NaN}, {"Id": 2}]}', [1]),
    ('{"movie": [{"Id": 1},]}', [1]),
    ('7 "x" [{"Id": 1}', [1]),
    ('{"movie": [{"Title": "a ] } \\" {", "Id": 1}, {"Title": "', [1]),
    ('{"movie": {"Id": 1}', []),
    ("[" * 100_000, []),
    ("", []), (" \n", []), (None, []), ("{", []), ("[", []), ('{"movie"', []), ('{"movie": [', []),
]


@pytest.mark.parametrize(("text", "ids"), BROKEN, ids=range(len(BROKEN)))
def test_complete_objects(text, ids):
    assert [json.loads(x)["Id"] for x in complete_objects(text)] == ids


def closed_by_hand(text):
    """The records of a cut document: its longest beginning that is whole once its brackets are closed."""
    end = len(text)
    while (end := text.rfind("}", 0, end)) > 0:
        try:
            return json.loads(text[:end + 1] + "]}")["movie"]
        except ValueError:
            continue
    return []


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_salvage_of_uploads(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = Counter()
    for row in pq.read_table(os.path.join(folder, "landing_json.parquet")).to_pylist():
        text = (row["body"] or "").removeprefix("\ufeff").strip(" \t\n\r")
        try:
            first, end = json.JSONDecoder().raw_decode(text)
            rest = text[end:].strip(" \t\n\r")
            records = first if isinstance(first, list) else json.loads(rest)["movie"] if rest else []
        except ValueError:
            records = closed_by_hand(text)
        for pos, record in enumerate([r for r in records or [] if isinstance(r, dict)], 1):
            title = record.get("Title")
            expected[row["file_name"], pos, title if isinstance(title, str) else None] += 1
    found = corrupt_file_salvage(spark, folder).select("file_name", "pos", "Title").collect()
    assert expected
    assert Counter(map(tuple, found)) == expected


def test_nothing_to_salvage(spark, tmp_path):
    columns = "body string, file_name string, landed_at timestamp, pos int"
    uploads = spark.createDataFrame([('{"movie": [{"Id": 1}]}', "a.json", datetime(2026, 1, 2), 0)], columns)
    uploads.write.parquet(f"{tmp_path}/landing_json.parquet")
    assert corrupt_file_salvage(spark, str(tmp_path)).count() == 0
    faulty = spark.createDataFrame([("", "b.json", None, 0), (None, None, None, 0)], columns)
    assert salvaged_records(faulty).count() == salvaged_records(faulty.limit(0)).count() == 0
