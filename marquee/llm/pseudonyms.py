"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

Each value is read as a row of digits, every digit with its own radix, and
permuted by a keyed Feistel network: in each round every second digit is shifted
by a keyed hash of the others.  The permutation maps formats onto themselves, so
a card number stays a valid card number and a date a date, and equal values get
equal pseudonyms in all documents.  Everything is built-in Spark expressions.

| Kind | Validated by | What is permuted |
| --- | --- | --- |
| card number | Luhn check | all digits but the check digit, which is computed anew |
| phone number | format | the digits after the country code |
| IPv4 address | octets up to 255 | the four octets |
| date | calendar, years 1800-2199 | the day within these 400 years |
| e-mail address | format | letters and digits before the @ |
| hexadecimal key | 32 to 64 digits | all digits |
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|\d?\d)"
IPV4 = rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)"
PHONE = (r"(?:\+\d{1,3}[ .-]?\(\d{2,4}\)|(?<!\d)\(\d{3}\)|\+\d{1,3}[ .-]\d{2,4}|(?<![\d-])\d{3}(?=-\d{3}-\d{4}))"
         r"[ .-]?\d{3,4}[ .-]?\d{4}(?!\d)|\+\d{8,15}(?!\d)")
DATE = r"(?<!\d)(?:(?:1[89]|2[01])\d\d-\d\d-\d\d|\d\d/\d\d/(?:1[89]|2[01])\d\d)(?!\d)"
CARD = r"(?<!\d)(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4})(?!\d)"
HEX_KEY = r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])"
#: A card number comes last: it has the only numbered group.
ANY_VALUE = f"{EMAIL}|{IPV4}|{PHONE}|{DATE}|{HEX_KEY}|{CARD}"

_DIGITS, _HEX = "0123456789", "0123456789abcdef"
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
# 400 years of the Gregorian calendar have 27 * 5411 days.
_FIRST_DAY, _DAYS = "1800-01-01", (27, 5411)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def permute(digits: Column, key: str, kind: str) -> Column:
    """Permute an array of (value, radix) structs within its radices, by ``key`` and ``kind``."""
    def one_round(state: Column, number: Column) -> Column:
        def moves(i: Column) -> Column:
            return i % 2 == number % 2

        others = F.array_join(F.transform(F.filter(state, lambda x, i: ~moves(i)), lambda x: x["value"]), ",")
        secret = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), F.size(state), number, others), 256)
        return _let(secret, lambda s: F.transform(state, lambda x, i: F.struct(
            F.when(moves(i), F.pmod(x["value"] + F.pmod(F.xxhash64(s, i), F.lit(1 << 32)), x["radix"]))
            .otherwise(x["value"]).cast("long").alias("value"), x["radix"].alias("radix"))))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), digits, one_round)


def _digit(value: Column, radix: int) -> Column:
    return F.struct(value.cast("long").alias("value"), F.lit(radix).cast("long").alias("radix"))


def _characters(value: Column, key: str, kind: str, alphabets: tuple[str, ...]) -> Column:
    """Permute the characters of ``value`` within their alphabets; others stay in place."""
    every = "".join(alphabets)
    outside = f"[^{every}]"

    def digit(c: Column) -> Column:
        found = F.lit(None)
        for alphabet in alphabets:
            found = F.when(F.instr(F.lit(alphabet), c) > 0,
                           _digit(F.instr(F.lit(alphabet), c) - 1, len(alphabet))).otherwise(found)
        return found

    def start(c: Column) -> Column:
        """Where the character's alphabet starts in ``every``."""
        found, at = F.lit(0), 0
        for alphabet in alphabets:
            found = F.when(F.instr(F.lit(alphabet), c) > 0, at).otherwise(found)
            at += len(alphabet)
        return found

    kept = F.split(F.regexp_replace(value, outside, ""), "")
    moved = permute(F.transform(kept, digit), key, kind)
    new = _let(moved, lambda m: F.zip_with(kept, m, lambda c, x: F.substring(
        F.lit(every), (start(c) + x["value"] + 1).cast("int"), F.lit(1))))
    return F.when(F.regexp_replace(value, outside, "") == "", value).otherwise(_let(new, lambda n: F.array_join(
        F.transform(F.split(value, ""), lambda c, i: F.when(c.rlike(outside), c).otherwise(
            F.get(n, F.length(F.regexp_replace(F.substring(value, F.lit(1), i), outside, ""))))), "")))


def _card(value: Column, key: str) -> Column:
    payload = _characters(F.substring(value, F.lit(1), F.length(value) - 1), key, "card", (_DIGITS,))
    plain = F.regexp_replace(value, "[ -]", "")
    checked = _let(payload, lambda p: F.concat(p, F.filter(
        F.split(F.lit(_DIGITS), ""), lambda d: F.call_function("luhn_check", F.concat(F.regexp_replace(p, "[ -]", ""), d)))[0]))
    return F.when(F.call_function("luhn_check", plain), checked).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    code = F.regexp_extract(value, r"^\+\d{1,3}(?=\D)", 0)
    return F.concat(code, _characters(F.substring(value, F.length(code) + 1, F.length(value)), key, "phone", (_DIGITS,)))


def _ipv4(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, "\\."), lambda x: _digit(x, 256))
    return F.array_join(F.transform(permute(octets, key, "ipv4"), lambda x: x["value"].cast("string")), ".")


def _date(value: Column, key: str) -> Column:
    def moved(pattern: str) -> Column:
        day = F.datediff(F.try_to_timestamp(value, F.lit(pattern)).cast("date"), F.lit(_FIRST_DAY).cast("date"))
        high, low = _DAYS
        digits = F.array(_digit(F.floor(day / low), high), _digit(day % low, low))
        new = _let(permute(digits, key, "date"), lambda d: F.date_format(
            F.date_add(F.lit(_FIRST_DAY).cast("date"), (d[0]["value"] * low + d[1]["value"]).cast("int")), pattern))
        return F.when(day.isNotNull(), new).otherwise(value)

    return F.when(value.contains("/"), moved("dd/MM/yyyy")).otherwise(moved("yyyy-MM-dd"))


def _email(value: Column, key: str) -> Column:
    name = F.substring_index(value, "@", 1)
    moved = _characters(name, key, "email", (_DIGITS, _LETTERS, _LETTERS.upper()))
    return F.concat(moved, F.substring(value, F.length(name) + 1, F.length(value)))


def _hex_key(value: Column, key: str) -> Column:
    lower = _characters(F.lower(value), key, "key", (_HEX,))
    return F.when(value == F.lower(value), lower).otherwise(F.upper(lower))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value; a value that fails its validation stays as it is."""
    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    return (F.when(value.contains("@"), _email(value, key)).when(whole(IPV4), _ipv4(value, key))
            .when(whole(DATE), _date(value, key)).when(whole(PHONE), _phone(value, key))
            .when(whole(CARD), _card(value, key)).otherwise(_hex_key(value, key)))


def pseudonymize(text: Column, key: str) -> Column:
    """The text with every validated value replaced; NULL stays NULL."""
    between = F.split(text, ANY_VALUE, -1)
    values = F.transform(F.regexp_extract_all(text, F.lit(ANY_VALUE), F.lit(0)), lambda v: pseudonym(v, key))
    replaced = F.array_join(F.zip_with(between, values, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    # Most texts have neither a digit nor an address, which is quick to see.
    return F.when(text.rlike("[0-9@]"), F.when(text.rlike(ANY_VALUE), replaced).otherwise(text)).otherwise(text)


def pseudonymize_documents(docs: DataFrame, key: str) -> DataFrame:
    """The documents with pseudonyms in ``text``.  All rows and other columns stay as they are."""
    return docs.withColumn("text", pseudonymize(F.col("text"), key))


def pseudonymous_documents(spark: SparkSession, folder: str, key: str = "catalog") -> DataFrame:
    """Every document of the folder with pseudonyms; give your own secret ``key`` for texts you publish."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text")
    return pseudonymize_documents(docs, key)
