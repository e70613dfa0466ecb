"""Pseudonyms keep formats and links; all personal data here is made up for the test."""

import datetime
import re

from marquee.llm.pseudonyms import pseudonymize_documents


def luhn(number):
    digits = [int(d) for d in re.sub(r"\D", "", number)][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def changed(spark, texts, key="k"):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, value string")
    return [r.text for r in pseudonymize_documents(docs, key).orderBy("doc_id").collect()]


def test_formats_stay_and_equal_values_stay_linked(spark):
    values = ["4111 1111 1111 1111", "4012888888881881", "2024-02-29", "31/12/1999", "192.168.10.7", "jo.doe7@mail.example",
              "+49 151 2345 6789", "(555) 123-4567", "0123456789abcdef0123456789abcdef"]
    once = changed(spark, values)
    assert all(a != b for a, b in zip(values, once, strict=True))
    assert [re.sub(r"\d", "0", v) for v in once[:4]] == [re.sub(r"\d", "0", v) for v in values[:4]]
    assert luhn(once[0]) and luhn(once[1])
    datetime.date.fromisoformat(once[2])
    datetime.datetime.strptime(once[3], "%d/%m/%Y")
    assert all(0 <= int(x) <= 255 for x in once[4].split("."))
    assert once[5].endswith("@mail.example") and once[6].startswith("+49 ")
    assert changed(spark, [f"Call {v}, or {v}!" for v in values]) == [f"Call {v}, or {v}!" for v in once]
    assert changed(spark, values, "other key") != once


def test_different_dates_get_different_pseudonyms(spark):
    days = [str(datetime.date(2020, 1, 1) + datetime.timedelta(n)) for n in range(800)]
    assert len(set(changed(spark, days))) == len(days)


def test_other_text_stays(spark):
    texts = [None, "", "4111 1111 1111 1112", "2024-13-45", "version 1.2.3", "300.1.2.3", "a @ b", "x" * 200_000, "1" * 100_000]
    assert changed(spark, texts) == texts
