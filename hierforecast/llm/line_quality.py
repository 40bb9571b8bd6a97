"""Quality rules for documents: repetition inside a text, and lines that a host puts on many of its pages.

Everything here is a DataFrame expression. Lines are compared after lower-casing,
with digits made equal and white space joined. A line that stands in too many
documents of one host is boilerplate and is taken out of its texts; a document
that has little left without it is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hierforecast.llm.graph import salted_join
from hierforecast.llm.stages import Stages
from hierforecast.operators.joins import broadcast_if_small

# A line is boilerplate from this many documents of a host, however many the host has.
MIN_DOCUMENTS = 10
# A document is rejected if fewer words are left, or a smaller share of them.
MIN_WORDS = 10
MIN_KEPT = 0.5
MAX_REPEATED_PERCENT = 20
_RUN = 5

_WORD = r"[^ \t-\r]"
_SPACE = r"[ \t-\r]+"


def text_measures(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of `text` to every row; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    run = lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(_RUN)])
    same = lambda i, j: F.coalesce(F.get("_ordered", i)["h"] == F.get("_ordered", j)["h"], F.lit(False))
    # Each repeated run adds the words up to the next one, five at most.
    covered = F.aggregate("_places", F.struct(F.lit(0).alias("n"), F.lit(-_RUN).alias("at")), lambda total, i: F.struct(
        (total["n"] + F.least(F.lit(_RUN), i - total["at"])).alias("n"), i.alias("at")), lambda total: total["n"])
    return (docs.withColumns({
        "_hashes": F.transform(F.filter(F.split(text, _SPACE), lambda word: word != ""), lambda word: F.xxhash64(word)),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD)),
        "word_chars": F.length(F.regexp_replace(text, _SPACE, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long")})
        .withColumns({
            "n_words": F.size("_hashes").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_runs": F.when(F.size("_hashes") > _RUN, F.transform(F.sequence(F.lit(0), F.size("_hashes") - _RUN), run))})
        # Most texts repeat nothing; the runs of the others are put in order to find where.
        .withColumn("_ordered", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), F.array_sort(
            F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
        .withColumn("_places", F.array_sort(F.transform(F.filter(
            F.transform("_ordered", lambda r, n: F.struct(r["i"].alias("i"), (same(n, n - 1) | same(n, n + 1)).alias("again"))),
            lambda r: r["again"]), lambda r: r["i"])))
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
        .drop("_hashes", "_lines", "_runs", "_ordered", "_places"))


def _normal(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), "[0-9]+", "0"), _SPACE, " "))


def _line_rows(docs: DataFrame) -> DataFrame:
    """The lines of each document: _key, place (a hash of host and line) and the line's number of words."""
    lines = docs.select("_key", "_host", F.explode(F.split("text", "\n")).alias("_line")).withColumn("_line", _normal(F.col("_line"))).where("_line <> ''")
    return lines.select("_key", F.xxhash64("_host", "_line").alias("place"), F.size(F.split("_line", " ")).alias("words"))


def quality_rules(docs: DataFrame, host: str = "source", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Judge every row of `docs` (doc_id, text and the column `host`), one row each.

    Measures are those of `text_measures`. base_failed: fewer than ten words,
    or over a fifth of them in repeated runs of five. n_boilerplate: words in
    lines that stand in at least `min_documents` documents of the same host.
    kept: not base_failed, and without its boilerplate the document still has
    ten words and half of them. text: the text without its boilerplate lines.
    Rows equal in id, host and text count as one document; a null host is a host.
    """
    stages = Stages(docs.sparkSession, "line-quality")
    named = docs.select("doc_id", "text", F.col(host).alias("_host"), F.xxhash64("doc_id", host, "text").alias("_key"))
    seen = stages.keep(_line_rows(named).groupBy("_key", "place").agg(F.sum("words").alias("words")))
    common = seen.groupBy("place").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents).select("place")
    boilerplate = stages.keep(
        salted_join(seen, stages.keep(common), "place", "_key")
        .groupBy("_key").agg(F.sum("words").alias("_words"), F.collect_list("place").alias("_common"))
        # The lines of equal rows have been counted together.
        .join(named.groupBy("_key").count(), "_key").select("_key", "_common", (F.col("_words") / F.col("count")).cast("long").alias("n_boilerplate")))
    left = F.col("n_words") - F.col("n_boilerplate")
    own = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("_common", F.xxhash64("_host", _normal(line))))
    return (text_measures(named).join(broadcast_if_small(boilerplate), "_key", "left").fillna(0, ["n_boilerplate"])
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (left >= MIN_WORDS) & (left >= MIN_KEPT * F.col("n_words")))
            .withColumn("text", F.when(F.col("_common").isNull(), F.col("text")).otherwise(F.array_join(own, "\n")))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_boilerplate", "text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, the measures behind it, and the texts without boilerplate; a document's source is its host."""
    return quality_rules(spark.read.parquet(f"{folder}/documents.parquet"))
