"""Column expressions used across the jobs.

All are built from native Spark functions so they stay inside whole-stage code generation
and push down where they filter.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

#: Topics 6 and 15 are left out of the attribute classifiers by default.
DEFAULT_ACTIVE_TOPICS = tuple(t for t in range(18) if t not in (6, 15))

_EDGE_BLANKS = r"^[ \t\r\n]+|[ \t\r\n]+$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_categories(c: ColumnOrName) -> Column:
    """Comma-separated labels to a list: parts stripped of blanks, tabs, CR and LF, empty parts
    dropped, order and case kept; null gives an empty list."""
    parts = F.transform(F.split(_col(c), ","), lambda x: F.regexp_replace(x, _EDGE_BLANKS, ""))
    return F.coalesce(F.filter(parts, lambda x: x != ""), F.array().cast("array<string>"))


def is_restaurant(c: ColumnOrName = "categories", label: str = "Restaurants") -> Column:
    """Case-sensitive substring test on the raw categories; null is false."""
    return F.coalesce(_col(c).contains(label), F.lit(False))


def price_level(c: ColumnOrName) -> Column:
    """Integer price when the text is exactly 1 to 4, otherwise null."""
    col = _col(c)
    return F.when(col.isin("1", "2", "3", "4"), col.cast("int"))


def strip_query(url: ColumnOrName) -> Column:
    """Text before the first '?' (the whole text if there is none)."""
    return F.substring_index(_col(url), "?", 1)


def last_segment(url: ColumnOrName) -> Column:
    """The last '/'-segment of a URL without its query."""
    return F.substring_index(strip_query(url), "/", -1)


def after_last(c: ColumnOrName, sep: str) -> Column:
    """Text after the last separator (the whole text if there is none)."""
    return F.substring_index(_col(c), sep, -1)


def clamp_rating(x: ColumnOrName, lo: float = 1.0, hi: float = 5.0) -> Column:
    """Clamp to [lo, hi]; null and NaN stay null, so a missing prediction never becomes a rating."""
    col = _col(x).cast("double")
    return (
        F.when(col.isNull() | F.isnan(col), F.lit(None).cast("double"))
        .when(col < lo, F.lit(lo))
        .when(col > hi, F.lit(hi))
        .otherwise(col)
    )


#: Knots of the rating-to-bad-visit-probability rule: (rating, probability).
BAD_PROBABILITY_KNOTS = [(1.0, 1.0), (2.0, 0.9), (3.0, 0.8), (4.0, 0.2), (5.0, 0.0)]


def bad_probability(r: ColumnOrName) -> Column:
    """Piecewise-linear probability of a bad visit from a rating; flat outside [1, 5]."""
    col = _col(r).cast("double")
    expr = F.when(col.isNull(), F.lit(None).cast("double"))
    expr = expr.when(col <= BAD_PROBABILITY_KNOTS[0][0], F.lit(BAD_PROBABILITY_KNOTS[0][1]))
    for (x0, y0), (x1, y1) in zip(BAD_PROBABILITY_KNOTS, BAD_PROBABILITY_KNOTS[1:]):
        expr = expr.when(col <= x1, F.lit(y0) + (col - x0) * ((y1 - y0) / (x1 - x0)))
    return expr.otherwise(F.lit(BAD_PROBABILITY_KNOTS[-1][1]))


def jaccard(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Size of the set intersection over the size of the union; 0 for two empty sets."""
    sa = F.array_distinct(F.coalesce(_col(a), F.array().cast("array<string>")))
    sb = F.array_distinct(F.coalesce(_col(b), F.array().cast("array<string>")))
    union = F.size(F.array_union(sa, sb))
    return F.when(union == 0, F.lit(0.0)).otherwise(
        F.size(F.array_intersect(sa, sb)) / union
    )


def scaled_gap(a: ColumnOrName, b: ColumnOrName, d: float) -> Column:
    return F.abs(_col(a) - _col(b)) / F.lit(float(d))


def hash_bucket(salt: str, key: ColumnOrName, buckets: int = 1000) -> Column:
    """Repeatable pseudo-random bucket: the first 8 hex digits of md5(salt + ':' + key) as an
    integer, modulo ``buckets``. Unlike ``sample`` it does not depend on partitioning."""
    digest = F.md5(F.concat(F.lit(salt + ":"), _col(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def standard_normal_cdf(z: ColumnOrName) -> Column:
    """Phi(z) through a Chebyshev fit of erfc with fractional error below 1.2e-7."""
    x = _col(z).cast("double") / F.sqrt(F.lit(2.0))
    t = 1.0 / (1.0 + 0.5 * F.abs(x))
    coeffs = [
        -1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
        0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277,
    ]
    poly = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        poly = F.lit(c) + t * poly
    erfc_abs = t * F.exp(-x * x + poly)
    erfc = F.when(x >= 0, erfc_abs).otherwise(2.0 - erfc_abs)
    return 1.0 - 0.5 * erfc


def html_escape(c: ColumnOrName) -> Column:
    """Escape &, <, >, double and single quotes for HTML."""
    col = _col(c)
    for raw, entity in [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")]:
        col = F.replace(col, F.lit(raw), F.lit(entity))
    return col


def html_unescape(c: ColumnOrName) -> Column:
    """Decode the common entities; &amp; last so '&amp;lt;' stays '&lt;'."""
    col = _col(c)
    for entity, raw in [("&#39;", "'"), ("&quot;", '"'), ("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&")]:
        col = F.replace(col, F.lit(entity), F.lit(raw))
    return col


def strip_tags(c: ColumnOrName, replacement: str = " ") -> Column:
    """Replace every tag, from '<' to the next '>', by ``replacement``."""
    return F.regexp_replace(_col(c), "<[^>]*>", replacement)


def topic_labels(topics: ColumnOrName) -> Column:
    """Topic ids as 'cl_t<i>' joined by single spaces; '' when there are none."""
    return F.array_join(F.transform(_col(topics), lambda t: F.concat(F.lit("cl_t"), t.cast("string"))), " ")


def parse_topics(text: ColumnOrName, active: Iterable[int] = DEFAULT_ACTIVE_TOPICS) -> Column:
    """Every run of digits read as a topic id, kept if active, distinct and ascending."""
    active_arr = F.array(*[F.lit(int(t)) for t in active])
    ids = F.transform(
        F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(r"(\d+)"), 1),
        lambda s: s.try_cast("int"),
    )
    kept = F.filter(ids, lambda t: F.array_contains(active_arr, t))
    return F.array_sort(F.array_distinct(kept))


def code_points(c: ColumnOrName) -> Column:
    """Length of a text in Unicode code points."""
    return F.length(_col(c))


def stand_in_topic(text: ColumnOrName, k: int = 18) -> Column:
    """A fixed, model-free topic: text length in code points modulo k; null text has none."""
    return (F.length(_col(text)) % k).cast("int")


def shortest_double_text(c: ColumnOrName) -> Column:
    """A double as text in its shortest round-trip form (Spark's cast to string)."""
    return _col(c).cast("string")
