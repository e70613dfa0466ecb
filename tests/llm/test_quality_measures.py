"""The quality projection against a plain reading of the same measures."""

import random
import re

from pyspark.sql import functions as F

from marquee.llm.quality_rules import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    n_words, repeated = len(words), len(covered)
    return (n_words, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            repeated, n_words < 20 or 100 * repeated > 30 * n_words)


def test_measures_match_plain_reading(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", " ", "a" * 50_000, "one two three four five six seven eight " * 3, "x " * 40]
    for _ in range(150):
        base = [rng.choice(["the", "cat", "#", "über", "😀", "a*b", "\x0b", " "]) + rng.choice([" ", "\n", "  ", "\t"])
                for _ in range(rng.randint(0, 60))]
        texts.append("".join(base + base[:rng.randint(0, 20)]))
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, quality string")
    for row in docs.select("doc_id", quality(F.col("text")).alias("q")).collect():
        q = row.q
        found = (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words, q.base_failed)
        assert found == measures(texts[row.doc_id]), repr(texts[row.doc_id][:80])
        assert not (q.kept and q.base_failed)


def test_rules_reject_junk_and_keep_prose(spark):
    prose = ("The river rises in the hills to the north of the town and runs past the old mill, where it was once used "
             "to turn the wheels that ground the corn of every farm in the valley.")
    docs = spark.createDataFrame([(prose,), ("$$$ *** ### " * 20,), ("qwrt zxcv plmk " + prose.replace(" ", " !!! "),)], "text string")
    assert [r.kept for r in docs.select(quality(F.col("text"))["kept"].alias("kept")).collect()] == [True, False, False]
