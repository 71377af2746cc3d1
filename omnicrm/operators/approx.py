"""RFM segmentation with approximate quintile edges, for very large bases.

Every edge comes from ``percentile_approx`` (a mergeable quantile sketch with
rank error at most n / accuracy), all in one aggregation; no exact order
statistic and no global rank is computed.  Frequency is scored by rank with
ties broken by customer id: the cut between tied customers is found by
counting them by the start of their id.  A score can only differ from the exact one for
customers within about n / accuracy positions of an edge.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from omnicrm.operators.quantiles import APPROX_ACCURACY
from omnicrm.operators.rfm import RFM_COLUMNS, assign_segments, score_codes
from omnicrm.storage import durable

_PROBS = [0.2, 0.4, 0.6, 0.8]


def id_cut(tied: DataFrame, wanted: int, tolerance: int) -> str:
    """A text so that about ``wanted`` customers have an id that starts no later in the order.

    Counts the customers by the characters after what all their ids share, keeps
    those in the group that holds the cut, and goes on until it is within ``tolerance``.
    """
    while True:
        low, high, n = tied.agg(F.min("customer_id"), F.max("customer_id"), F.count("customer_id")).first()
        if n <= tolerance or low == high:
            return high
        length = len(os.path.commonprefix([low, high])) + 2
        start = F.substring("customer_id", 1, length)
        for prefix, count in tied.groupBy(start.alias("start")).count().orderBy("start").collect():
            if count > wanted:
                break
            wanted -= count
        if wanted <= tolerance or count - wanted <= tolerance:
            # The cut is an edge of this group: the last id before it, or its own last one.
            before = tied.where(start < F.lit(prefix)) if wanted <= tolerance else tied.where(start <= F.lit(prefix))
            return before.agg(F.max("customer_id")).first()[0] or ""
        tied = tied.where(start == F.lit(prefix))


def approx_rfm_segmentation(metrics: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Scores, codes and segments from approximate edges (see module doc)."""
    metrics = durable(metrics)
    edges = metrics.agg(
        F.percentile_approx(F.col("recency").cast("double"), _PROBS, accuracy).alias("r"),
        F.percentile_approx(F.col("monetary").cast("double"), _PROBS, accuracy).alias("m"),
        F.percentile_approx(F.col("frequency").cast("double"), _PROBS, accuracy).alias("f"),
        F.count("frequency").alias("n"),
    ).first()
    n = edges["n"]
    rec, mon, freq = F.col("recency").cast("double"), F.col("monetary").cast("double"), F.col("frequency").cast("double")

    def bins(value: Column, cuts) -> Column:
        out = F.lit(1)
        for c in cuts or []:
            out = out + (value > F.lit(float(c))).cast("int")
        return out

    # Frequency: cut s sits at position floor(s (n-1) / 5) of the (frequency, id) order.
    fcuts = []
    if n and n > 1:
        fvals = [float(v) for v in edges["f"]]
        below = metrics.agg(*[F.count_if(freq < F.lit(v)).alias(f"b{i}") for i, v in enumerate(fvals)],
                            *[F.count_if(freq == F.lit(v)).alias(f"e{i}") for i, v in enumerate(fvals)]).first()
        for i, v in enumerate(fvals):
            pos = ((i + 1) * (n - 1)) // 5
            offset, ties = pos - below[f"b{i}"], below[f"e{i}"]
            if offset < 0:
                fcuts.append((v, None, "all_above"))
            elif offset >= ties:
                fcuts.append((v, None, "all_below"))
            else:
                tied = metrics.where(freq == F.lit(v)).select("customer_id")
                fcuts.append((v, id_cut(tied, offset + 1, n // (2 * accuracy)), "split"))

    def freq_above(v: float, cut, kind: str) -> Column:
        if kind == "all_above":
            return freq >= F.lit(v)
        if kind == "all_below":
            return freq > F.lit(v)
        return (freq > F.lit(v)) | ((freq == F.lit(v)) & (F.col("customer_id") > F.lit(cut)))

    if n == 1:
        fscore = F.when(freq.isNotNull(), F.lit(1))
    else:
        fscore = F.lit(1)
        for v, cut, kind in fcuts:
            fscore = fscore + freq_above(v, cut, kind).cast("int")
        fscore = F.when(freq.isNotNull(), fscore)
    scored = metrics.select(
        "customer_id", "recency", "frequency", "monetary",
        (F.lit(6) - bins(rec, edges["r"])).cast(T.IntegerType()).alias("recency_score"),
        fscore.cast(T.IntegerType()).alias("frequency_score"),
        bins(mon, edges["m"]).cast(T.IntegerType()).alias("monetary_score"),
    )
    return assign_segments(score_codes(scored)).select(*RFM_COLUMNS)
