"""Column expressions of the click feature table.

Every comparison is exact: case and white space matter unless a rule says otherwise, and a
NULL input gives the flag 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The peak-hour window, inclusive at both ends.
PEAK_START_HOUR = 17
PEAK_END_HOUR = 21

# The seven model inputs, in the order the model is trained and served with.
MODEL_INPUTS = [
    "ad_spend_cpm",
    "historical_user_ctr",
    "is_peak_hour",
    "is_mobile",
    "intent_electronics",
    "intent_automotive",
    "is_shopping_site",
]
LABEL = "is_clicked"

# The ten columns of the feature table, in order.
FEATURE_TABLE_COLUMNS = ["user_id", "event_timestamp", *MODEL_INPUTS, LABEL]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(condition: Column) -> Column:
    """1 when ``condition`` holds, 0 when it is false or NULL."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def missing_to_null(c: Column | str) -> Column:
    """A double column with NaN turned into NULL, so both count as missing."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def peak_hour(hour: Column | str, start: int = PEAK_START_HOUR, end: int = PEAK_END_HOUR) -> Column:
    """1 for hours in ``[start, end]``; other values, NULL and 24 included, give 0."""
    return flag(_col(hour).between(start, end))


def mobile(device_type: Column | str) -> Column:
    """1 when the lower-cased device is exactly ``mobile`` (no trimming)."""
    return flag(F.lower(_col(device_type)) == F.lit("mobile"))


def shopping_site(site_category: Column | str) -> Column:
    """1 when the site category is exactly ``shopping``."""
    return flag(_col(site_category) == F.lit("shopping"))


def intent_electronics(segment: Column | str) -> Column:
    return flag(_col(segment) == F.lit("electronics"))


def intent_automotive(segment: Column | str) -> Column:
    return flag(_col(segment) == F.lit("automotive"))
