"""Complete records in uploads that are no single JSON object: cut-off files, bare arrays, several documents in one."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.landing import OK, file_state, typed_record, without_bom

_SPACE = re.compile(r"[ \t\n\r]*")


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


# Numbers stay text: only where a value ends matters here.
_DECODER = json.JSONDecoder(parse_constant=_no_constant, parse_int=str, parse_float=str)


def _skip(text: str, at: int) -> int:
    return _SPACE.match(text, at).end()


def _expect(text: str, at: int, marks: str) -> int:
    """The place after one of the marks; a ValueError where the text breaks off or goes on otherwise."""
    if at >= len(text) or text[at] not in marks:
        raise ValueError(f"expected one of {marks} at {at}")
    return at + 1


def _items(text: str, at: int, close: str) -> Iterator[int]:
    """The start of each entry of the array or object that opens at ``at``; send back where the entry ends.

    The last value is the place after the closing mark, given as a negative number.
    """
    at = _skip(text, at + 1)
    if text[at:at + 1] != close:
        while True:
            at = _skip(text, (yield at))
            after = _expect(text, at, "," + close)
            if text[at] == close:
                break
            at = _skip(text, after)
    yield -(at + 1)


def _array_objects(text: str, at: int, found: list[str]) -> int:
    """Add the complete objects of an array to ``found``; returns where the array ends."""
    entries = _items(text, at, "]")
    start = next(entries)
    while start >= 0:
        _, end = _DECODER.raw_decode(text, start)
        if text[start] == "{":
            found.append(text[start:end])
        start = entries.send(end)
    return -start


def _document_objects(text: str, at: int, found: list[str]) -> int:
    """Add the complete objects of an object's ``movie`` arrays to ``found``; returns where the object ends."""
    entries = _items(text, at, "}")
    start = next(entries)
    while start >= 0:
        _expect(text, start, '"')
        key, end = _DECODER.raw_decode(text, start)
        value = _skip(text, _expect(text, _skip(text, end), ":"))
        if key == "movie" and text[value:value + 1] == "[":
            end = _array_objects(text, value, found)
        else:
            _, end = _DECODER.raw_decode(text, value)
        start = entries.send(end)
    return -start


def complete_objects(text: str | None) -> list[str]:
    """The texts of all complete records up to the first error, without those of a complete first object."""
    found: list[str] = []
    text = text or ""
    at = first = _skip(text, 0)
    try:
        while at < len(text):
            start = at
            if text[at] == "[":
                at = _array_objects(text, at, found)
            elif text[at] == "{":
                at = _document_objects(text, at, found)
                if start == first:
                    found.clear()
            else:
                _, at = _DECODER.raw_decode(text, at)
            at = _skip(text, at)
    except (ValueError, RecursionError):
        pass  # What follows the first error can't be told apart; the records before it are whole.
    return found


def salvaged_records(landing: DataFrame) -> DataFrame:
    """file_name, landed_at, reason, pos and the typed ``movie`` of each complete record in a faulty upload.

    ``pos`` counts a file's salvaged records from 1.  Files without such records, NULL
    and empty texts give no row.  A file that was uploaded twice gives its rows twice.
    """
    @F.pandas_udf("array<string>")
    def objects(texts: pd.Series) -> pd.Series:
        return texts.map(complete_objects)

    faulty = landing.select("file_name", "landed_at", file_state(F.col("body")).alias("reason"),
                            without_bom(F.col("body")).alias("text")).filter(F.col("reason") != OK)
    found = faulty.select("file_name", "landed_at", "reason", F.posexplode(objects("text")).alias("place", "record"))
    return found.select("file_name", "landed_at", "reason", (F.col("place") + 1).cast("int").alias("pos"),
                        typed_record(F.try_parse_json("record")).alias("movie"))
