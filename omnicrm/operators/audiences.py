"""Campaign audiences: customers of chosen segments with matching interests."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CATEGORY_COLUMN = "interested_in_categories_12"

# Audience of a premium women's brand: loyal segments interested in women's products.
NEW_BRAND_SEGMENTS = ("champions", "loyal_customers")
NEW_BRAND_CATEGORIES = ("KADIN",)
# Audience of a men's and children's discount: lapsed good customers and new customers.
DISCOUNT_SEGMENTS = ("cant_loose", "hibernating", "new_customers")
DISCOUNT_CATEGORIES = ("ERKEK", "COCUK")

_REGEX_META = set(".^$*+?{}[]\\|()")


def filter_segments(rfm: DataFrame, segments: Sequence[str] = NEW_BRAND_SEGMENTS) -> DataFrame:
    """Rows whose segment equals one of the names exactly."""
    names = list(dict.fromkeys(segments))
    if not names:
        return rfm.where(F.lit(False))
    return rfm.where(F.col("segment").isin(names))


def category_match(text: Column, patterns: Sequence[str]) -> Column:
    """True when the text contains any pattern (case-sensitive regular
    expressions, unanchored); plain patterns use a substring test.  Null text
    never matches."""
    if not patterns:
        return F.lit(False)
    cond = None
    for p in patterns:
        test = text.rlike(p) if set(p) & _REGEX_META else text.contains(p)
        cond = test if cond is None else (cond | test)
    return F.coalesce(cond, F.lit(False))


def filter_categories(df: DataFrame, patterns: Sequence[str] = DISCOUNT_CATEGORIES) -> DataFrame:
    """Rows whose interest text contains any of the patterns."""
    return df.where(category_match(F.col(CATEGORY_COLUMN), patterns))


def customers_in(df: DataFrame, ids: DataFrame, id_column: str = "customer_id") -> DataFrame:
    """Rows whose ``master_id`` equals some id of another table (a semi-join:
    repeated ids never repeat rows; null ids match nothing)."""
    keys = ids.select(F.col(id_column).alias("_id")).where(F.col("_id").isNotNull())
    return df.join(keys, df["master_id"] == keys["_id"], "left_semi")


def audience(snapshot: DataFrame, rfm: DataFrame, segments: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """Distinct ids of customers in the segments with at least one snapshot
    row whose interests match.  The interest filter runs before the join."""
    interested = filter_categories(snapshot.select("master_id", CATEGORY_COLUMN), categories).select("master_id")
    chosen = filter_segments(rfm, segments).select("customer_id")
    return customers_in(interested, chosen).distinct()


def new_brand_audience(snapshot: DataFrame, rfm: DataFrame) -> DataFrame:
    return audience(snapshot, rfm, NEW_BRAND_SEGMENTS, NEW_BRAND_CATEGORIES)


def discount_audience(snapshot: DataFrame, rfm: DataFrame) -> DataFrame:
    return audience(snapshot, rfm, DISCOUNT_SEGMENTS, DISCOUNT_CATEGORIES)


def audience_sizes(snapshot: DataFrame, rfm: DataFrame) -> DataFrame:
    """Customers in each campaign audience; both rows always present."""
    spark = snapshot.sparkSession
    sizes = []
    for name, build in (("new_brand_audience", new_brand_audience), ("discount_audience", discount_audience)):
        sizes.append(build(snapshot, rfm).agg(F.count(F.lit(1)).alias("n_customers")).select(F.lit(name).alias("audience"), "n_customers"))
    return sizes[0].unionByName(sizes[1])
