"""Intent rules: requester hashing, query classification, capped scores and the dominant
category.

Scores are kept as integer thousandths so that equal scores compare equal: a score starts at
5, gains a per-category step per matching request and is capped at 1000. Because the steps
are positive and the cap absorbs, the score after ``h`` hits is ``min(1000, 5 + step * h)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CATEGORIES = ("electronics", "automotive", "general")

# Query keywords per category, tested as substrings of the lower-cased query in this order.
ELECTRONICS_KEYWORDS = ("phone", "laptop", "macbook")
AUTOMOTIVE_KEYWORDS = ("car", "tesla", "tires")

# Score parameters in thousandths: starting score, cap, and step per hit of each category.
START_SCORE = 5
SCORE_CAP = 1000
STEPS = {"electronics": 200, "automotive": 200, "general": 10}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_identity(email: Column | str) -> Column:
    """Lower-case hex SHA-256 of the e-mail's UTF-8 bytes, exactly as sent."""
    return F.sha2(_col(email), 256)


def _any_contains(text: Column, words: tuple[str, ...]) -> Column:
    cond = None
    for word in words:
        c = text.contains(word)
        cond = c if cond is None else (cond | c)
    return cond


def classify_intent(query: Column | str,
                    electronics: tuple[str, ...] = ELECTRONICS_KEYWORDS,
                    automotive: tuple[str, ...] = AUTOMOTIVE_KEYWORDS) -> Column:
    """Category of a query by substring tests on its lower-cased text; the first rule wins."""
    q = F.lower(_col(query))
    return (
        F.when(_any_contains(q, electronics), F.lit("electronics"))
        .when(_any_contains(q, automotive), F.lit("automotive"))
        .otherwise(F.lit("general"))
    )


def score_milli(hits: Column | str, step: int, start: int = START_SCORE,
                cap: int = SCORE_CAP) -> Column:
    """Capped score in thousandths after ``hits`` matching requests."""
    return F.least(F.lit(cap).cast("long"), F.lit(start) + F.lit(step) * _col(hits))


def milli_to_score(milli: Column) -> Column:
    return milli.cast("double") / F.lit(1000.0)


def dominant_category(electronics_milli: Column, automotive_milli: Column,
                      general_milli: Column) -> Column:
    """The highest-scoring category; ties go to electronics, then automotive."""
    return (
        F.when((electronics_milli >= automotive_milli) & (electronics_milli >= general_milli),
               F.lit("electronics"))
        .when(automotive_milli >= general_milli, F.lit("automotive"))
        .otherwise(F.lit("general"))
    )


def profile_columns(e_hits: Column, a_hits: Column, g_hits: Column,
                    steps: dict[str, int] = STEPS) -> list[Column]:
    """The three scores and the dominant category from three hit counts."""
    em = score_milli(e_hits, steps["electronics"])
    am = score_milli(a_hits, steps["automotive"])
    gm = score_milli(g_hits, steps["general"])
    return [
        milli_to_score(em).alias("electronics"),
        milli_to_score(am).alias("automotive"),
        milli_to_score(gm).alias("general"),
        dominant_category(em, am, gm).alias("dominant_category"),
    ]
