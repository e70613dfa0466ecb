"""Uploaded-file parsing checked against a plain-Python reading of the same rules."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from marquee.functions.record import RECORD_FIELDS, RECORD_TYPE
from marquee.plans import landing_jobs

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")
SPACE = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
KINDS = {f.name: type(f.dataType).__name__ for f in RECORD_TYPE.fields}


def _no_constants(name):
    raise ValueError(name)


def classify_text(text):
    """Plain-Python reading of a file's state, the reference for the Spark expression."""
    text = text[1:] if text.startswith("\ufeff") else text
    if text.strip(" \t\n\r") == "" or text.isspace():
        return "empty"
    start = len(text) - len(text.lstrip(" \t\n\r"))
    try:
        value, end = json.JSONDecoder(parse_constant=_no_constants).raw_decode(text, start)
    except (ValueError, RecursionError):
        return "malformed"
    if not isinstance(value, dict):
        return "not_object"
    return "trailing_content" if text[end:].strip(" \t\n\r") else "ok"


def first_object(body):
    text = body[1:] if body.startswith("﻿") else body
    stripped = text.lstrip(" \t\n\r")
    if not stripped.strip(" \t\n\r"):
        return None
    try:
        value, _ = json.JSONDecoder(parse_constant=_no_constants).raw_decode(stripped)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and -(1 << 63) <= v < (1 << 63)


def parse_ts(v):
    if is_int(v):
        return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=v)
    if isinstance(v, str):
        if ISO.match(v):
            base, frac_zone = v[:19], v[19:]
            frac = ""
            if frac_zone.startswith("."):
                frac = re.match(r"\.(\d+)", frac_zone).group(1)
                frac_zone = frac_zone[1 + len(frac):]
            zone = "+00:00" if frac_zone == "Z" else frac_zone
            try:
                stamp = dt.datetime.fromisoformat(base + zone)
            except ValueError:
                return None
            micros = int((frac + "000000")[:6]) if frac else 0
            return (stamp.astimezone(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(microseconds=micros))
        if SPACE.match(v):
            try:
                return dt.datetime.fromisoformat(v)
            except ValueError:
                return None
    return None


def fit(kind, v):
    if v is None:
        return None
    if kind == "StringType":
        return v if isinstance(v, str) else None
    if kind == "DoubleType":
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    if kind == "LongType":
        return v if is_int(v) else None
    if kind == "TimestampType":
        return parse_ts(v)
    if isinstance(v, list) and all(
            isinstance(e, dict) and (e.get("id") is None or is_int(e.get("id")))
            and (e.get("name") is None or isinstance(e.get("name"), str)) for e in v):
        return [(e.get("id"), e.get("name")) for e in v]
    return None


def expected_rows(folder):
    table = pq.read_table(os.path.join(folder, "landing_json.parquet")).to_pylist()
    rows = []
    for f in table:
        doc = first_object(f["body"])
        if doc is None or not isinstance(doc.get("movie"), list):
            continue
        for pos, element in enumerate(doc["movie"], start=1):
            element = element if isinstance(element, dict) else {}
            values = [fit(KINDS[name], element.get(name)) for name in RECORD_FIELDS]
            rows.append((f["file_name"], f["landed_at"].replace(tzinfo=None), pos, *values))
    return rows


def normalise(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(tuple(x) for x in value)
    return value


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fixed_schema_scan_matches_python_reading(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = landing_jobs.json_scan_schema(spark, folder).collect()
    left = sorted((tuple(normalise(v) for v in r) for r in got), key=repr)
    right = sorted((tuple(normalise(v) for v in r) for r in expected_rows(folder)), key=repr)
    assert len(left) == len(right)
    assert left == right


# Made-up file texts for the test: empty, truncated, non-object, two
# documents back to back, stray text after a document.
STATE_CASES = [
    ("", "empty"), ("  \n\t", "empty"), ("\ufeff", "empty"),
    ('{"movie": [}', "malformed"), ('{"movie": [1, 2', "malformed"), ("nope", "malformed"),
    ("[1, 2]", "not_object"), ('"text"', "not_object"),
    ('{"movie": []} {"movie": []}', "trailing_content"), ('{"a": 1}\n\n{"b": 2}', "trailing_content"),
    ('{"a": 1} ]', "trailing_content"), ('{"a": 1},{"b": 2}]', "trailing_content"), ('{"a": 1},"s":0}', "trailing_content"), ('{"a": 1},', "trailing_content"), ('{"a": 1}, {"b": 2}', "trailing_content"),
    ('\ufeff{"movie": null}', "ok"), ('  {"movie": [{"Id": "7"}]}  \n', "ok"),
]


def test_corrupt_files_listed_with_reason(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {(r.file_name, r.reason) for r in landing_jobs.corrupt_file_quarantine(spark, folder).collect()}
    table = pq.read_table(os.path.join(folder, "landing_json.parquet")).to_pylist()
    expected = {(f["file_name"], classify_text(f["body"])) for f in table}
    assert got == {e for e in expected if e[1] != "ok"}
    assert "trailing_content" in {reason for _, reason in got}


def test_bad_values_are_exactly_the_unfit_present_values(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = {(r.file_name, r.pos, r.field) for r in landing_jobs.json_bad_values(spark, folder).collect()}
    expected = set()
    for f in pq.read_table(os.path.join(folder, "landing_json.parquet")).to_pylist():
        doc = first_object(f["body"])
        if doc is None or not isinstance(doc.get("movie"), list):
            continue
        for pos, element in enumerate(doc["movie"], start=1):
            if element is None:
                continue
            if not isinstance(element, dict):
                expected.add((f["file_name"], pos, "*"))
                continue
            for name in RECORD_FIELDS:
                if name in element and element[name] is not None and fit(KINDS[name], element[name]) is None:
                    expected.add((f["file_name"], pos, name))
    assert got == expected


def test_schema_drift_counts_keys(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = {r.field: (r.in_schema, r.records, r.files) for r in landing_jobs.schema_drift_report(spark, folder).collect()}
    records, files = {}, {}
    for f in pq.read_table(os.path.join(folder, "landing_json.parquet")).to_pylist():
        doc = first_object(f["body"])
        if doc is None or not isinstance(doc.get("movie"), list):
            continue
        seen = set()
        for element in doc["movie"]:
            if isinstance(element, dict):
                for key in element:
                    records[key] = records.get(key, 0) + 1
                    seen.add(key)
        for key in seen:
            files[key] = files.get(key, 0) + 1
    assert got == {k: (k in RECORD_FIELDS, records[k], files[k]) for k in records}


def test_uploads_load_into_bronze_with_dense_keys(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    bronze = landing_jobs.raw_json_to_bronze(spark, folder)
    keys = sorted(r.surrogateKEY for r in bronze.select("surrogateKEY").collect())
    assert keys == list(range(1, len(expected_rows(folder)) + 1))
    assert {r.status for r in bronze.select("status").distinct().collect()} == {"new"}


def test_inferred_scan_keeps_many_uploads_in_one_file(spark, tmp_path):
    # Uploads made up for the test: line breaks within a document, one cut short, one blank and one missing.
    bodies = [f'{{"movie":\n [{{"Id": {i}}}],\n "n": {i}}}' for i in range(30)] + ['{"n": 7,\n', " ", None]
    rows = [(f"f{i}.json", dt.datetime(2026, 1, 1), body) for i, body in enumerate(bodies)]
    table = spark.createDataFrame(rows, "file_name string, landed_at timestamp, body string")
    table.coalesce(1).write.parquet(str(tmp_path / "landing_json.parquet"))
    found = landing_jobs.json_scan_inferred(spark, str(tmp_path))
    assert len(found.inputFiles()) == 1
    read = {(r["n"], r["movie"][0]["Id"]) for r in found.filter("movie is not null").collect()}
    assert read == {(i, i) for i in range(30)}
    assert found.filter("movie is null").count() == 1
