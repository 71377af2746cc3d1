"""Boilerplate lines, by how many pages of their site repeat them.

A line that stands on a large share of a site's pages (menus, notices, footers)
says nothing about the single page.  Counts are taken per site, so a line may be
boilerplate on one and content on another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omnicrm.llm.lookups import join_small

#: Tags that end a line, and those whose content is no text.
BLOCK_TAGS = r"(?i)</?(?:address|article|aside|body|br|div|footer|form|h[1-6]|head|header|html|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>"
HIDDEN = r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->"


def page_text(html: Column) -> Column:
    """The text of a web page, a line for each block; character references stay as they are."""
    visible = F.regexp_replace(F.regexp_replace(html, HIDDEN, ""), r"\s+", " ")
    lines = F.split(F.regexp_replace(F.regexp_replace(visible, BLOCK_TAGS, "\n"), r"<[^>]*>", ""), "\n")
    return F.array_join(F.filter(F.transform(lines, F.trim), lambda line: line != ""), "\n")


def page_host(url: Column) -> Column:
    """The lower-case host of an address; null if it has none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def line_key(line: Column) -> Column:
    """What is equal for lines that count as the same: all but spaces around them; null for a blank line."""
    line = F.trim(line)
    return F.when(line != "", F.xxhash64(line))


def boilerplate_lines(pages: DataFrame, *, site: str, text: str, max_ratio: float) -> DataFrame:
    """``site`` and ``boilerplate``, the keys of lines on more than ``max_ratio`` of its pages, and on two at least.

    Pages with the same lines count as one page, so that a much copied text does
    not turn into boilerplate.  A line repeated within a page counts once.  The
    shares of a site's lines add up to its lines per page, so the keys of a site
    stay few however large it is.
    """
    keys = F.array_sort(F.array_distinct(F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), line_key), lambda key: key.isNotNull())))
    lines = pages.where(F.col(site).isNotNull()).select(F.col(site).alias("site"), keys.alias("keys"))
    different = lines.groupBy("site", F.xxhash64("keys").alias("copies")).agg(F.first("keys").alias("keys"))
    # A key of null stands for the page itself.
    counts = different.select("site", F.explode(F.concat("keys", F.array(F.lit(None).cast("long")))).alias("key")).groupBy("site", "key").count()
    totals = counts.where("key is null").select("site", F.col("count").alias("n_pages"))
    often = counts.where("key is not null and count > 1").join(totals, "site").where(F.col("count") > max_ratio * F.col("n_pages"))
    return often.groupBy("site").agg(F.collect_set("key").alias("boilerplate"))


def drop_boilerplate(pages: DataFrame, *, site: str, text: str = "text", max_ratio: float = 0.1) -> DataFrame:
    """Take the lines out of each page's ``text`` that more than ``max_ratio`` of its site's pages hold.

    Pages with the same lines count as one.  Lines on one page only always stay,
    and so do blank lines and the text of pages without a site.  A page made of boilerplate keeps its
    row with an empty text; a null text stays null.  Other columns are unchanged.
    """
    common = boilerplate_lines(pages, site=site, text=text, max_ratio=max_ratio)
    whole = pages.select(F.struct("*").alias("page"), F.col(site).alias("of"))
    joined = join_small(whole, common, "of", "site", "left", values="size(boilerplate)")
    kept = F.filter(F.split(F.col(f"page.`{text}`"), "\n"), lambda line: ~F.coalesce(F.array_contains("boilerplate", line_key(line)), F.lit(False)))
    cleaned = F.when(F.col("boilerplate").isNull(), F.col(f"page.`{text}`")).otherwise(F.array_join(kept, "\n"))
    columns = ((cleaned if name == text else F.col(f"page.`{name}`")).alias(name) for name in pages.columns)
    return joined.select(F.struct(*columns).alias("page")).select("page.*")
