"""Sales channels as typed by the source systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five sales channels, in their canonical spelling.
CHANNELS = ("Android", "iOS", "Desktop", "Mobile", "Offline")
OFFLINE = "Offline"


def canonical_channel(text: Column) -> Column:
    """Trim and match case-insensitively to a canonical channel; null when
    null or when the text matches none."""
    key = F.lower(F.trim(text))
    out = F.lit(None).cast("string")
    for name in reversed(CHANNELS):
        out = F.when(key == F.lit(name.lower()), F.lit(name)).otherwise(out)
    return out


def is_online(channel: Column) -> Column:
    """Every canonical channel except Offline is online."""
    return channel != F.lit(OFFLINE)
