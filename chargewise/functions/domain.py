"""Column expressions for the hospital pricing domain."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a null key inside a surrogate key, so that (a, NULL) and
# (NULL, a) hash differently. Charge ids must equal those already issued, so the
# text is the one the established surrogate-key convention uses.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

# The four rating tiers, in the order the report lists them.
RATING_TIERS = ["High", "Average", "Low", "Not Rated"]

# The star ratings the quality source may publish.
STAR_RATINGS = [1, 2, 3, 4, 5]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rating_tier(rating: Column | str) -> Column:
    """4 or more is High, 3 Average, 2 or less Low, null Not Rated (no range check)."""
    r = _col(rating)
    return (F.when(r >= 4, "High").when(r == 3, "Average").when(r <= 2, "Low")
            .otherwise("Not Rated"))


def drg_prefix(description: Column | str) -> Column:
    """Text before the first space; with no space, all but the last character.

    An empty description, or one that starts with a space, gives ''.
    """
    d = _col(description)
    first_space = F.instr(d, " ")
    return (F.when(d.isNull(), F.lit(None).cast("string"))
            .when(first_space > 0, F.substring_index(d, " ", 1))
            .when(F.length(d) == 0, F.lit(""))
            .otherwise(F.substring(d, F.lit(1), F.length(d) - 1)))


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the fields joined by '-', nulls spelled out."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def ruca_area(ruca_code: Column | str) -> Column:
    """Rural-urban class from the whole-number part of a RUCA code.

    1-3 metro, 4-6 micro, 7-9 small_town, 10 rural, anything else unknown.
    """
    whole = F.substring_index(_col(ruca_code), ".", 1)
    n = whole.try_cast("int")
    valid = whole.rlike("^[0-9]+$")
    return (F.when(valid & n.between(1, 3), "metro")
            .when(valid & n.between(4, 6), "micro")
            .when(valid & n.between(7, 9), "small_town")
            .when(valid & (n == 10), "rural")
            .otherwise("unknown"))


def pct_bucket(pct: Column | str) -> Column:
    """Ten-point histogram bucket of a percentage: '00-10' .. '90-100', '100+'."""
    p = _col(pct)
    low = F.floor(p / 10).cast("int") * 10
    label = F.concat(F.lpad(low.cast("string"), 2, "0"), F.lit("-"), (low + 10).cast("string"))
    return (F.when(p.isNull(), "unknown").when(p < 0, "negative").when(p >= 100, "100+")
            .otherwise(label))
