"""Removal of lines that a web site repeats on many of its pages.

A line is boilerplate when the share of the site's pages that hold it exceeds a
ratio; on a small site it must be on most pages.  Exact copies of a page count once, so a page that was crawled many
times isn't mistaken for the site's frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slowship.llm.storage import written
from slowship.sources.tables import table_path

BLANKS = " \t\n\x0b\f\r"
#: A line on more than this share of a site's pages is boilerplate ...
MAX_SHARE = 0.02
#: ... if it is on at least so many of them,
MIN_PAGES = 5
#: or on so many and most of a small site's pages.
FEW_PAGES, FEW_SHARE = 3, 0.75


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(BLANKS)))


def boilerplate_lines(docs: DataFrame, site: str = "source", max_share: float = MAX_SHARE,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """One row per site with boilerplate: site and ``keys``, the hashes of those lines.

    A site has at most (lines of a page / ``max_share``) of them, so the array
    stays small however many pages the site has.
    """
    pages = docs.where(F.col(site).isNotNull() & F.col("text").isNotNull()).select(
        F.col(site).alias("site"), F.xxhash64("text").alias("page"), F.col("text").alias("text"))
    totals = pages.groupBy("site", "page").agg(F.lit(1)).groupBy("site").agg(F.count("*").alias("total"))
    lines = F.array_distinct(F.transform(
        F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != ""), _line_key))
    held = (pages.select("site", "page", F.explode(lines).alias("line"))
            .groupBy("site", "line", "page").agg(F.lit(1))
            .groupBy("site", "line").agg(F.count("*").alias("held")).where(F.col("held") >= min(min_pages, FEW_PAGES)))
    often = (F.col("held") >= min_pages) & (F.col("held") > max_share * F.col("total"))
    return (held.join(totals, "site").where(often | (F.col("held") > FEW_SHARE * F.col("total")))
            .groupBy("site").agg(F.collect_list("line").alias("keys")))


def drop_boilerplate(docs: DataFrame, site: str = "source", max_share: float = MAX_SHARE,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` with every site's boilerplate lines removed from ``text``.

    All rows and columns stay; ``n_chars``, where there is one, follows the new
    text.  A text of boilerplate alone becomes empty.  Null texts and rows
    without a site stay as they are.
    """
    bad = written(boilerplate_lines(docs, site, max_share, min_pages), "site-lines")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(site).alias("site"))
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda x: (F.btrim(x, F.lit(BLANKS)) == "")
                                 | ~F.array_contains("keys", _line_key(x))), "\n")
    text = F.when(F.col("keys").isNull(), F.col("row.text")).otherwise(kept)
    cleaned = rows.join(bad, "site", "left").select("row", text.alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)
           if "n_chars" in docs.columns else None}
    return cleaned.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def drop_boilerplate_job(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table under ``root`` without boilerplate; the sources are the sites."""
    return drop_boilerplate(spark.read.parquet(table_path(root, "documents")))
