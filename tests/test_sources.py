"""Folder readers: multi-line JSON documents and file listings."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marquee.operators.nested import flatten_struct
from marquee.operators.storage import register_table
from marquee.plans.landing_jobs import load_folder_to_bronze
from marquee.plans.pipeline import MovieLake
from marquee.session import scratch_path
from marquee.sources.tables import document_records, list_files, read_json_documents

# Made-up uploads for the test: a good document, one with text in a number
# field, and a truncated file.
GOOD = '{"movie": [{"Id": 1, "RunTime": 90, "genres": [{"id": 2, "name": "Drama"}]}, {"Id": 2}]}'
BAD_FIELD = '{"movie": [{"Id": 3, "RunTime": "long", "Title": "X"}]}'
TRUNCATED = '{"movie": [{"Id": 4, "RunTime": 1'


def write_folder(files: dict[str, str]) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
            handle.write(text)
    return folder


def test_json_documents_with_fixed_schema(spark):
    folder = write_folder({"a.json": GOOD, "b.json": BAD_FIELD, "c.json": TRUNCATED})
    docs = read_json_documents(spark, folder, corrupt_column="_corrupt")
    rows = docs.select("movie", "_corrupt").collect()
    assert len(rows) == 3
    assert sum(r._corrupt is not None for r in rows) >= 1
    records = document_records(docs.withColumn("doc_id", F.monotonically_increasing_id()), ("doc_id",))
    ids = sorted(r.movie.Id for r in records.collect() if r.movie is not None and r.movie.Id is not None)
    assert ids[:2] == [1, 2]


def test_list_files_reports_names_and_sizes(spark):
    folder = write_folder({"a.json": GOOD, "b.json": BAD_FIELD})
    files = {r.file_name: r.length for r in list_files(spark, folder, "*.json").collect()}
    assert files == {"a.json": len(GOOD.encode()), "b.json": len(BAD_FIELD.encode())}


def test_flatten_struct_one_level(spark):
    df = spark.createDataFrame([(1, (2, "x"))], "k int, s struct<a:int,b:string>")
    out = flatten_struct(df, "s", ("k",))
    assert out.columns == ["k", "s", "a", "b"]
    assert out.first().a == 2


def test_folder_of_files_is_loaded_or_quarantined(spark, tmp_path):
    """Made-up uploads: a good file, a truncated one and an empty one, in nested folders."""
    (tmp_path / "a b").mkdir()
    (tmp_path / "a b" / "one.json").write_text('{"movie": [{"Id": 1, "CreatedDate": 1700000000000000}, {"Id": 2}]}')
    (tmp_path / "cut.txt").write_text('{"movie": [{"Id": 3}')
    (tmp_path / "none").write_text("")
    lake = MovieLake(spark, scratch_path(spark, "folder"), None)
    bronze = load_folder_to_bronze(lake, str(tmp_path))
    assert sorted(r.Id for r in bronze.select("movie.Id").collect()) == [1, 2]
    assert bronze.filter("movie.CreatedDate IS NOT NULL").count() == 0  # microseconds are out of range
    reasons = {r.file_name.rsplit("/", 1)[1]: r.reason for r in lake.quarantine.read().collect()}
    assert reasons == {"cut.txt": "malformed"}


def test_registering_never_deletes_a_table_with_its_own_files(spark):
    spark.range(3).write.mode("overwrite").saveAsTable("owns_files")
    with pytest.raises(ValueError, match="owns its data files"):
        register_table(spark, "owns_files", scratch_path(spark, "other"))
    assert spark.table("owns_files").count() == 3
