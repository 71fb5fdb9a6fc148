"""Column-expression helpers shared by the operators (all JVM-side)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from valuelens import constants as K

US_TIME_FORMAT = "M/d/yyyy H:mm"
ISO_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def normalized_customer_id(col: Column) -> Column:
    """Trim blanks, then drop one trailing '.0' (ids exported through floats)."""
    return F.regexp_replace(F.trim(col), r"\.0$", "")


def parsed_invoice_time(col: Column) -> Column:
    """US ``M/d/yyyy H:mm`` first, ISO ``yyyy-MM-dd HH:mm:ss`` second, else null."""
    return F.coalesce(F.try_to_timestamp(col, F.lit(US_TIME_FORMAT)),
                      F.try_to_timestamp(col, F.lit(ISO_TIME_FORMAT)))


def category_of(code: Column) -> Column:
    """First matching stock-code prefix rule, else the default category."""
    expr = None
    for prefix, label in K.CATEGORY_PREFIX_RULES:
        cond = code.startswith(prefix)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(K.DEFAULT_CATEGORY))


def vocab_lookup(col: Column, vocab: dict, default: int) -> Column:
    """Map lookup with a default, as one literal map (no join)."""
    m = F.create_map(*[x for k, v in vocab.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, col), F.lit(default)).cast("int")


def segment_of(value: Column) -> Column:
    """Value segment with strict lower bounds (10000 is high_value)."""
    expr = None
    for name, lower, _ in K.SEGMENTS:
        if lower is None:
            return expr.otherwise(F.lit(name))
        cond = value > F.lit(lower)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def max_cac_of(value: Column) -> Column:
    """Maximum acquisition cost: the segment's share of the 36-month value."""
    expr = None
    for _, lower, share in K.SEGMENTS:
        if lower is None:
            return expr.otherwise(value * F.lit(share))
        cond = value > F.lit(lower)
        expr = F.when(cond, value * F.lit(share)) if expr is None else expr.when(cond, value * F.lit(share))
    return expr


def step_percentile_of(value: Column) -> Column:
    expr = None
    for lower, pct in K.PERCENTILE_STEPS:
        cond = value > F.lit(lower)
        expr = F.when(cond, F.lit(pct)) if expr is None else expr.when(cond, F.lit(pct))
    return expr.otherwise(F.lit(K.PERCENTILE_STEP_FLOOR)).cast("int")


def is_missing(col: Column) -> Column:
    """Null or NaN."""
    return col.isNull() | F.isnan(col)


def finite_or_null(col: Column) -> Column:
    return F.when(is_missing(col) | (F.abs(col) == F.lit(float("inf"))), F.lit(None)).otherwise(col)


def round_half_up(col: Column, digits: int) -> Column:
    """Half-up rounding on the decimal value of a double."""
    return F.round(col.cast("decimal(38,10)"), digits).cast("double")


def months_between_calendar(later: Column, earlier: Column) -> Column:
    """Whole calendar-month offset: 12*(year diff) + (month diff)."""
    return ((F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))).cast("int")


def title_words(col: Column) -> Column:
    """'monetary_avg' -> 'Monetary Avg', 'ltv_12m' -> 'Ltv 12M': a letter after anything but a letter is upper-case."""
    runs = F.regexp_extract_all(F.regexp_replace(col, "_", " "), F.lit(r"(\p{L}+|\P{L}+)"))
    return F.array_join(F.transform(runs, F.initcap), "")


def sum_of(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, cols)
