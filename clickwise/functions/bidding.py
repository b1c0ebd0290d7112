"""Bid rules and the dashboard's formatting, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bid when the click probability is strictly above this.
BID_THRESHOLD = 0.05
# A bid's price is the publisher floor raised by this factor.
BID_MARKUP = 1.15
# Peak-hour pricing multiplies the CPM by this factor.
PEAK_CPM_FACTOR = 2.5
# The ad text; %s is replaced by the upper-cased category.
AD_TEMPLATE = "<div class=\"ad\">Sponsored offer: %s</div>"
# Result labels of the recent-decisions display.
WON_LABEL = "WON ✅"
PASS_LABEL = "PASS ❌"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bid_decision(proba: Column | str, threshold: float = BID_THRESHOLD) -> Column:
    return _col(proba) > F.lit(threshold)


def render_ad(category: Column | str, template: str = AD_TEMPLATE) -> Column:
    return F.format_string(template, F.upper(_col(category)))


def round_half_even(x: Column, digits: int = 1) -> Column:
    """Round to 10 decimals first (to absorb float noise), then to ``digits`` half-to-even."""
    return F.bround(F.round(x, 10), digits)


def bid_rate(bids: Column | str, total: Column | str) -> Column:
    """Bids as a percentage of decisions (at least one), to one decimal, halves to even."""
    return round_half_even(
        F.lit(100.0) * _col(bids).cast("double") / F.greatest(_col(total), F.lit(1)).cast("double")
    )


def bid_price(floor_price: Column | str, bid: Column | str, markup: float = BID_MARKUP) -> Column:
    return F.when(_col(bid) & _col(floor_price).isNotNull(), _col(floor_price) * F.lit(markup))


def peak_cpm(cpm: Column | str, is_peak: Column | str, factor: float = PEAK_CPM_FACTOR,
             device_premium: Column | None = None) -> Column:
    """CPM times ``factor`` in peak hours, times an optional per-device premium."""
    priced = F.when(_col(is_peak) == 1, _col(cpm) * F.lit(factor)).otherwise(_col(cpm))
    if device_premium is not None:
        priced = priced * F.coalesce(device_premium, F.lit(1.0))
    return priced


def result_label(bid: Column | str) -> Column:
    return F.when(_col(bid), F.lit(WON_LABEL)).otherwise(F.lit(PASS_LABEL))


def percent_label(proba: Column | str) -> Column:
    """Probability as a one-decimal percentage string such as ``14.4%``."""
    return F.format_string("%.1f%%", round_half_even(_col(proba) * F.lit(100.0)))
