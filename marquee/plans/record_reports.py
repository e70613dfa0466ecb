"""Reports and audits over the records of the landed documents.

Each public job takes a session and the folder of landing tables and returns
a DataFrame.  The DataFrame-level logic lives in functions taking the record
rows (see :func:`marquee.sources.tables.document_records`), so that the same
report can run over any source of records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marquee.functions.record import (
    BUDGET_FLOOR,
    RECORD_FIELDS,
    RECORD_TYPE,
    budget_split as budget_split_label,
    null_as_empty_record,
    passes_both_rules,
    record_columns,
    repaired_budget,
    runtime_split as runtime_split_label,
    utc_date,
)
from marquee.functions.text import is_blank, is_nfc, is_padded
from marquee.operators.dimensions import genre_lookup as build_genre_lookup
from marquee.operators.dimensions import language_lookup as build_language_lookup
from marquee.operators.dimensions import movie_genre_junction as build_junction
from marquee.operators.duplicates import group_counts, with_group_count
from marquee.operators.merge import latest_per_key
from marquee.operators.storage import VersionedTable
from marquee.session import scratch_path, use_utc
from marquee.sources.tables import document_records, read_table


def records_of(spark: SparkSession, sf_dir: str, fields: tuple[str, ...] | None = None) -> DataFrame:
    """All records of all landed documents: doc_id, file_name, landed_at, pos, movie.

    Jobs that use only some record fields name them in ``fields``, so the scan
    reads only those nested columns.
    """
    use_utc(spark)
    return document_records(read_table(spark, sf_dir, "movie_docs"), fields=fields)


def _field(name: str) -> Column:
    return F.col("movie").getField(name)


# --- rule splits -----------------------------------------------------------------

def runtime_split_rows(records: DataFrame) -> DataFrame:
    runtime = _field("RunTime")
    return records.select("doc_id", "pos", runtime.alias("runtime"), runtime_split_label(runtime).alias("split"),
                          F.abs(runtime).alias("repaired_runtime"))


def runtime_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every record once: clean (runtime >= 0), quarantine (< 0) or unclassified (NULL)."""
    return runtime_split_rows(records_of(spark, sf_dir, ("RunTime",)))


def budget_split_rows(records: DataFrame) -> DataFrame:
    budget = _field("Budget")
    return records.select("doc_id", "pos", budget.alias("budget"), budget_split_label(budget).alias("split"),
                          repaired_budget(budget).alias("repaired_budget"))


def budget_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every record once: clean (budget >= 1,000,000), quarantine (below) or unclassified (NULL)."""
    return budget_split_rows(records_of(spark, sf_dir, ("Budget",)))


def quarantine_reasons(records: DataFrame) -> DataFrame:
    """Records failing or not judgeable by a rule, with their sorted reasons."""
    runtime, budget = _field("RunTime"), _field("Budget")
    # Reasons in ascending order, so the array needs no sort.
    candidates = F.array(
        F.when(budget < BUDGET_FLOOR, F.lit("budget_low")),
        F.when(budget.isNull(), F.lit("budget_missing")),
        F.when(runtime.isNull(), F.lit("runtime_missing")),
        F.when(runtime < 0, F.lit("runtime_negative")),
    )
    reasons = F.filter(candidates, lambda r: r.isNotNull())
    return (records.select("doc_id", "pos", _field("Id").alias("Id"), reasons.alias("reasons"))
            .filter(F.size("reasons") > 0))


def quarantine_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every record with a negative or missing runtime, or a low or missing budget, with all reasons."""
    return quarantine_reasons(records_of(spark, sf_dir, ("Id", "RunTime", "Budget")))


def sample_rows(rows: DataFrame, fraction: float, seed: int, identity: list[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of the seed and the row's identity, so it does not
    depend on how the input is partitioned and the same seed repeats it.
    """
    draw = F.xxhash64(F.lit(seed), *[F.col(c) for c in identity])
    uniform = (draw.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53)))
    return rows.filter(uniform < F.lit(fraction))


def quarantine_sample(spark: SparkSession, sf_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible Bernoulli sample of the quarantine report for manual review."""
    return sample_rows(quarantine_report(spark, sf_dir), fraction, seed, ["doc_id", "pos"])


def language_quality(records: DataFrame) -> DataFrame:
    runtime, budget = _field("RunTime"), _field("Budget")
    judged = records.filter(runtime.isNotNull()).select(
        _field("OriginalLanguage").alias("language"), runtime.alias("rt"), budget.alias("b"))
    return judged.groupBy("language").agg(
        F.count(F.lit(1)).alias("movies"),
        F.count_if(F.col("rt") < 0).alias("runtime_repaired"),
        F.count_if(F.col("b") < BUDGET_FLOOR).alias("budget_repaired"),
        F.sum(F.abs("rt")).cast("long").alias("total_runtime"),
        F.sum(repaired_budget(F.col("b"))).cast("long").alias("total_budget"),
    )


def language_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per language: records with a runtime, repairs needed, repaired runtime and budget totals."""
    return language_quality(records_of(spark, sf_dir, ("OriginalLanguage", "RunTime", "Budget")))


# --- whole-record frequencies -------------------------------------------------------

def record_frequency_rows(records: DataFrame) -> DataFrame:
    counts = group_counts(records, null_as_empty_record(F.col("movie")), "copies")
    return counts.select(*[F.col("__key").getField(n).alias(n) for n in RECORD_FIELDS], "copies")


def record_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many times each whole record occurs among all landed records."""
    return record_frequency_rows(records_of(spark, sf_dir))


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole records occurring more than once, with their number of copies."""
    return record_frequency(spark, sf_dir).filter(F.col("copies") > 1)


def unique_records(records: DataFrame) -> DataFrame:
    keyed = records.withColumn("__rec", null_as_empty_record(F.col("movie")))
    counted = with_group_count(keyed, "__rec", "__copies")
    return counted.filter(F.col("__copies") == 1).select("doc_id", "pos", *record_columns("__rec"))


def select_non_duplicated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records whose whole record occurs exactly once; every copy of a repeated record is left out."""
    return unique_records(records_of(spark, sf_dir))


def quality_counts_row(records: DataFrame) -> DataFrame:
    runtime, budget = _field("RunTime"), _field("Budget")
    rules = records.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(runtime >= 0).alias("runtime_clean"),
        F.count_if(runtime < 0).alias("runtime_quarantined"),
        F.count_if(runtime.isNull()).alias("runtime_null"),
        F.count_if(budget >= BUDGET_FLOOR).alias("budget_clean"),
        F.count_if(budget < BUDGET_FLOOR).alias("budget_low"),
        F.count_if(budget.isNull()).alias("budget_null"),
        F.count_if(passes_both_rules(runtime, budget)).alias("both_pass"),
    )
    freq = group_counts(records, null_as_empty_record(F.col("movie")), "copies")
    dups = freq.agg(
        F.count_if(F.col("copies") >= 2).alias("duplicate_groups"),
        F.coalesce(F.sum(F.when(F.col("copies") >= 2, F.col("copies"))), F.lit(0)).cast("long").alias("duplicate_rows"),
        F.count_if(F.col("copies") == 1).alias("unique_records"),
    ).first()
    return rules.select("*", *[F.lit(dups[c]).cast("long").alias(c) for c in dups.asDict()])


def quality_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row of rule-split counts and duplicate-set counts over all records."""
    return quality_counts_row(records_of(spark, sf_dir))


def id_conflict_rows(records: DataFrame) -> DataFrame:
    with_id = records.filter(_field("Id").isNotNull())
    per_id = with_id.groupBy(_field("Id").alias("Id")).agg(
        F.count_distinct(F.col("movie")).alias("versions"),
        F.count(F.lit(1)).alias("records"))
    return per_id.filter(F.col("versions") >= 2)


def id_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Movie ids arriving with two or more distinct whole records."""
    return id_conflict_rows(records_of(spark, sf_dir))


def order_only_duplicate_rows(records: DataFrame) -> DataFrame:
    rec = F.col("movie")
    normalized = rec.withField("genres", F.sort_array(rec.getField("genres"), asc=True))
    grouped = records.filter(rec.isNotNull()).groupBy(normalized.alias("norm")).agg(
        F.count_distinct(rec).alias("variants"), F.count(F.lit(1)).alias("records"))
    return grouped.filter(F.col("variants") >= 2).select(
        *[F.col("norm").getField(n).alias(n) for n in RECORD_FIELDS], "variants", "records")


def order_only_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records that differ from another only in the order of their genre elements."""
    return order_only_duplicate_rows(records_of(spark, sf_dir))


# --- documents ----------------------------------------------------------------------

def empty_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landed documents contributing no records: NULL array ('null') or empty array ('empty')."""
    docs = read_table(spark, sf_dir, "movie_docs")
    state = F.when(F.col("movie").isNull(), F.lit("null")).when(F.size("movie") == 0, F.lit("empty"))
    return (docs.select("doc_id", "file_name", "landed_at", state.alias("state"))
            .filter(F.col("state").isNotNull()))


# First date written in a landing path as YYYY/MM/DD or YYYY-MM-DD.
PATH_DATE_PATTERN = r"(\d{4})([/-])(\d{2})\2(\d{2})"


def path_date(file_name: Column) -> Column:
    """The first YYYY/MM/DD or YYYY-MM-DD date in a path; NULL when absent or not a real date."""
    year = F.regexp_extract(file_name, PATH_DATE_PATTERN, 1)
    month = F.regexp_extract(file_name, PATH_DATE_PATTERN, 3)
    day = F.regexp_extract(file_name, PATH_DATE_PATTERN, 4)
    return F.when(year != "", F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-MM-dd"))


def late_document_rows(docs: DataFrame, min_lag_days: int = 2) -> DataFrame:
    dated = docs.select("doc_id", "file_name", path_date(F.col("file_name")).alias("path_date"), "landed_at")
    lag = F.datediff(utc_date(F.col("landed_at")), F.col("path_date"))
    return (dated.filter(F.col("path_date").isNotNull())
            .withColumn("lag_days", lag.cast("int"))
            .filter(F.col("lag_days") >= min_lag_days))


def late_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents landing two or more UTC days after the date in their landing path."""
    use_utc(spark)
    return late_document_rows(read_table(spark, sf_dir, "movie_docs"))


def redelivered_document_rows(docs: DataFrame) -> DataFrame:
    # Only names seen twice can be redeliveries; counting names first keeps the
    # grouping on whole document content to the few repeated names.
    named = with_group_count(docs.select("doc_id", "file_name", "landed_at", "movie"), "file_name", "__names")
    repeated = named.filter(F.col("__names") >= 2).drop("__names")
    groups = repeated.groupBy("file_name", "movie").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.sort_array(F.collect_list("doc_id")).alias("doc_ids"))
    return groups.filter(F.col("deliveries") >= 2).drop("movie")


def redelivered_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents delivered more than once: same file name and identical content."""
    return redelivered_document_rows(read_table(spark, sf_dir, "movie_docs"))


# --- field profiles and text ---------------------------------------------------------

def column_null_profile_rows(records: DataFrame) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("records")]
    for f in RECORD_TYPE.fields:
        col = _field(f.name)
        aggs.append(F.count_if(col.isNull()).alias(f"n_{f.name}"))
        if isinstance(f.dataType, StringType):
            blanks = F.count_if(is_blank(col))
        elif f.name == "genres":
            blanks = F.count_if(F.size(col) == 0)
        else:
            blanks = F.lit(0).cast("long")
        aggs.append(blanks.alias(f"b_{f.name}"))
    totals = records.agg(*aggs)
    pairs = ", ".join(f"'{n}', n_{n}, b_{n}" for n in RECORD_FIELDS)
    return totals.selectExpr("records", f"stack({len(RECORD_FIELDS)}, {pairs}) as (field, nulls, blanks)") \
        .select("field", "records", F.col("nulls").cast("long"), F.col("blanks").cast("long"))


def column_null_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per record field: NULL count and, for text, blank count; empty genre arrays count as blank."""
    return column_null_profile_rows(records_of(spark, sf_dir))


TITLE_MAX_CHARS = 200


def title_issue_rows(records: DataFrame) -> DataFrame:
    title = _field("Title")
    titled = records.filter(title.isNotNull()).select("doc_id", "pos", _field("Id").alias("Id"), title.alias("t"))
    # Issue names in ascending order, so the array needs no sort.
    candidates = F.array(
        F.when(F.length("t") > TITLE_MAX_CHARS, F.lit("long")),
        F.when(~is_nfc(F.col("t")), F.lit("not_nfc")),
        F.when(is_padded(F.col("t")), F.lit("padded")),
    )
    issues = F.filter(candidates, lambda r: r.isNotNull())
    return titled.select("doc_id", "pos", "Id", issues.alias("issues")).filter(F.size("issues") > 0)


def title_text_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records whose title is padded with white space, not in NFC form, or over 200 characters."""
    return title_issue_rows(records_of(spark, sf_dir, ("Id", "Title")))


# --- genres and languages ---------------------------------------------------------

def _stored(lookup: DataFrame) -> DataFrame:
    """Write a lookup as one unpartitioned table, replacing an earlier one, and read it back."""
    table = VersionedTable(lookup.sparkSession, scratch_path(lookup.sparkSession, "lookup"))
    table.replace(lookup)
    return table.read()


def genre_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct (genre id, name) pairs with a non-empty name, from all records."""
    return _stored(build_genre_lookup(records_of(spark, sf_dir, ("genres",))))


def movie_genre_junction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One numbered row per record and genre element, in movie id then genre id order."""
    return _stored(build_junction(records_of(spark, sf_dir, ("Id", "genres"))))


def language_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every distinct OriginalLanguage value, NULL included, numbered in ascending order."""
    return _stored(build_language_lookup(records_of(spark, sf_dir, ("OriginalLanguage",))))


def genre_name_conflict_rows(lookup: DataFrame) -> DataFrame:
    named = lookup.filter(F.col("id").isNotNull()).groupBy(F.col("id").alias("genre_id")).agg(
        F.sort_array(F.collect_set("name")).alias("names"))
    return (named.withColumn("name_count", F.size("names").cast("long"))
            .filter(F.col("name_count") >= 2))


def genre_name_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Genre ids carrying two or more names in the genre lookup."""
    return genre_name_conflict_rows(build_genre_lookup(records_of(spark, sf_dir, ("genres",))))


def junction_orphan_rows(records: DataFrame) -> DataFrame:
    element_ids = records.select(F.explode(_field("genres")).alias("g")).select(F.col("g.id").alias("genre_id"))
    per_id = element_ids.groupBy("genre_id").agg(F.count(F.lit(1)).alias("junction_rows"))
    lookup_ids = build_genre_lookup(records).select(F.col("id")).filter(F.col("id").isNotNull()).distinct()
    return per_id.join(lookup_ids, per_id["genre_id"] == lookup_ids["id"], "left_anti")


def junction_orphans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Junction genre ids without a genre lookup row, with how many junction rows use them."""
    return junction_orphan_rows(records_of(spark, sf_dir, ("genres",)))


def _distinct_genre_ids(records: DataFrame) -> Column:
    ids = F.transform(_field("genres"), lambda g: g.getField("id"))
    return F.array_sort(F.array_distinct(F.filter(ids, lambda i: i.isNotNull())))


def genre_movie_count_rows(records: DataFrame) -> DataFrame:
    listed = records.select(_field("Id").alias("Id"), F.explode(_distinct_genre_ids(records)).alias("genre_id"))
    return listed.groupBy("genre_id").agg(
        F.count_distinct("Id").alias("movies"), F.count(F.lit(1)).alias("records"))


def genre_movie_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per genre id: distinct movies and records listing it."""
    return genre_movie_count_rows(records_of(spark, sf_dir, ("Id", "genres")))


def genre_pair_rows(records: DataFrame) -> DataFrame:
    ids = _distinct_genre_ids(records)
    # All pairs a < b of one record's own (at most a handful of) genre ids.
    pairs = F.flatten(F.transform(
        ids, lambda a, i: F.transform(F.slice(ids, i + 2, F.greatest(F.size(ids), F.lit(1))),
                                      lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")))))
    exploded = records.select(F.explode(pairs).alias("p")).select("p.genre_a", "p.genre_b")
    return exploded.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("records"))


def genre_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many records list each pair of genre ids together."""
    return genre_pair_rows(records_of(spark, sf_dir, ("genres",)))


def genre_language_pivot_rows(records: DataFrame) -> DataFrame:
    listed = records.select(_field("OriginalLanguage").alias("language"),
                            F.explode(_distinct_genre_ids(records)).alias("genre_id"))
    counts = listed.groupBy("language", "genre_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("language").agg(
        F.map_from_entries(F.collect_list(F.struct("genre_id", "n"))).alias("genre_counts"))


def genre_language_pivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per language, a map from genre id to the number of records listing it."""
    return genre_language_pivot_rows(records_of(spark, sf_dir, ("OriginalLanguage", "genres")))


def top_budget_rows(records: DataFrame, top: int = 3) -> DataFrame:
    with_budget = records.filter(_field("Id").isNotNull() & _field("Budget").isNotNull())
    per_movie = with_budget.groupBy(_field("OriginalLanguage").alias("language"), _field("Id").alias("Id")).agg(
        F.max(_field("Budget")).alias("budget"))
    # row_number() <= k lets Spark keep only the top rows per task before the shuffle.
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.col("budget").desc(), F.col("Id").asc()))
    ranked = per_movie.withColumn("budget_rank", rank).filter(F.col("budget_rank") <= top)
    return ranked.select("language", F.col("budget_rank").cast("int"), "Id", "budget")


def top_budget_per_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each language, the three movies with the largest budget."""
    return top_budget_rows(records_of(spark, sf_dir, ("OriginalLanguage", "Id", "Budget")))


# --- versions per movie -----------------------------------------------------------

def current_versions(records: DataFrame) -> DataFrame:
    """Latest record per Id: greatest UpdatedDate (NULL oldest), then landing, doc_id, position."""
    rows = records.filter(_field("Id").isNotNull()).select(
        _field("Id").alias("Id"), "movie", "doc_id", "landed_at", "pos")
    latest = latest_per_key(
        rows, "Id",
        [F.col("movie.UpdatedDate"), F.col("landed_at"), F.col("doc_id"), F.col("pos")],
        ["movie", "doc_id"])
    return latest.select("Id", *[F.col("movie").getField(n).alias(n) for n in RECORD_FIELDS if n != "Id"], "doc_id")
