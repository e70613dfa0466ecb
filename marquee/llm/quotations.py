"""Link replies to the messages that they quote, and order conversations by reply.

A quoted line starts with ``>``, once for each level of quoting.  Runs of lines of
one level are passages.  Their normalised text is hashed and joined, within the
conversation, to the hashes of what its messages say themselves: their whole own
text, each unquoted run and each line.  The earliest message that says a passage
is its original.  A passage that none says as a whole, such as a few lines of a
longer message, belongs to the message that says most of its lines.  Everything is built-in Spark expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import materialize

_MARKS = "^(?:> ?)+"
MESSAGE = ("conv_id", "turn")


def passages(text: Column) -> Column:
    """Runs of lines of one quote level, in order, as an array of (level, text)."""
    lines = F.transform(F.split(text, "\r?\n", -1), lambda x: F.struct(
        F.length(F.replace(F.regexp_extract(x, _MARKS, 0), F.lit(" "), F.lit(""))).alias("level"),
        F.regexp_replace(x, _MARKS, "").alias("text")))

    def runs(x: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(x) - 1),
                          lambda i: (i == 0) | (F.get(x, i)["level"] != F.get(x, F.greatest(i - 1, F.lit(0)))["level"]))
        return F.transform(F.array(starts), lambda s: F.transform(s, lambda at, k: F.struct(
            F.get(x, at)["level"].alias("level"),
            F.array_join(F.transform(F.slice(x, at + 1, F.coalesce(F.get(s, k + 1), F.size(x)) - at),
                                     lambda line: line["text"]), "\n").alias("text"))))[0]

    return F.transform(F.array(lines), runs)[0]


def passage_hash(text: Column) -> Column:
    """Hash of the text without differences in case and white space; NULL for a blank text."""
    plain = F.btrim(F.regexp_replace(F.lower(text), r"\s+", " "))
    return F.when(plain != "", F.md5(plain))


def quotation_links(parsed: DataFrame) -> DataFrame:
    """conv_id, turn, reply_to: for each quoting message the turn of the message it answers.

    That is the original of its least nested passage, the latest if there are
    several.  ``parsed`` has ``passages`` and ``own`` beside the message's key.
    """
    own = F.filter("passages", lambda p: p["level"] == 0)
    own_lines = F.transform(F.split("own", "\n"), passage_hash)
    said = F.array_distinct(F.concat(
        F.array(passage_hash(F.col("own"))), F.transform(own, lambda p: passage_hash(p["text"])), own_lines))
    # One row for each text of a conversation, however often it is repeated.
    originals = (parsed.select("conv_id", "turn", F.explode(said).alias("hash")).na.drop()
                 .groupBy("conv_id", "hash").agg(F.min("turn").alias("original")))
    quoted = parsed.select("conv_id", "turn", F.posexplode(F.filter("passages", lambda p: p["level"] > 0)).alias("at", "p"))
    lines = F.array_compact(F.array_distinct(F.transform(F.split("p.text", "\n"), passage_hash)))
    quoted = quoted.select("conv_id", "turn", "at", F.col("p.level").alias("level"), passage_hash(F.col("p.text")).alias("hash"),
                           lines.alias("lines")).na.drop(subset=["conv_id", "turn", "hash"])
    known = F.col("original") < F.col("turn")
    traced = materialize(quoted.join(originals, ["conv_id", "hash"], "left").select(
        *MESSAGE, "at", "level", F.when(known, F.col("original")).alias("original"),
        F.when(known, None).otherwise(F.col("lines")).alias("lines")), "passages")
    whole = traced.filter(F.col("original").isNotNull()).select(*MESSAGE, "level", "original")
    sources = parsed.select("conv_id", F.col("turn").alias("original"), F.explode(F.array_distinct(own_lines)).alias("line"))
    parts = (traced.filter(F.size("lines") > 1).drop("original")
             .select(*MESSAGE, "at", "level", F.size("lines").alias("all"), F.explode("lines").alias("line"))
             .join(sources.na.drop().distinct(), ["conv_id", "line"]).filter(known)
             .groupBy(*MESSAGE, "at", "level", "all", "original").agg(F.count(F.lit(1)).alias("found"))
             # Fewer lines can agree by chance, such as a greeting.
             .filter(2 * F.col("found") > F.col("all"))
             .groupBy(*MESSAGE, "at", "level").agg(
                 F.min_by("original", F.struct(-F.col("found"), "original")).alias("original")))
    return (whole.unionByName(parts.select(*MESSAGE, "level", "original"))
            .groupBy(*MESSAGE).agg(F.max(F.struct(-F.col("level"), "original"))["original"].alias("reply_to")))


def thread_starts(links: DataFrame) -> DataFrame:
    """Add ``thread``, the first turn of each chain of replies; every round halves the chains."""
    current = materialize(links.withColumn("thread", F.col("reply_to")), "threads")
    while True:
        above = current.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("above"))
        joined = current.join(above, ["conv_id", "thread"], "left")
        if joined.filter(F.col("above").isNotNull()).limit(1).count() == 0:
            return current
        current = materialize(joined.select("conv_id", "turn", "reply_to", F.coalesce("above", "thread").alias("thread")),
                              "threads")


def link_replies(messages: DataFrame) -> DataFrame:
    """One row per message: conv_id, thread, turn, reply_to, role, text without quotes.

    Sorted by conv_id, thread and turn, every reply follows the message it
    answers.  ``thread`` is the turn that starts the chain of replies, for other
    messages their own turn; ``reply_to`` is NULL without a known original.  A
    NULL text stays NULL.  Repeated rows are kept; messages with a NULL conv_id or
    turn are never linked; other columns are ignored.
    """
    parsed = messages.select("conv_id", "turn", "role", "text", passages(F.col("text")).alias("passages"))
    parsed = materialize(parsed.withColumn("own", F.btrim(F.array_join(F.transform(
        F.filter("passages", lambda p: p["level"] == 0), lambda p: p["text"]), "\n"), F.lit("\n"))), "messages")
    threads = thread_starts(quotation_links(parsed))
    return (parsed.join(threads, list(MESSAGE), "left")
            .select("conv_id", F.coalesce("thread", "turn").alias("thread"), "turn", "reply_to", "role",
                    F.col("own").alias("text")))
