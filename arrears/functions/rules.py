"""Business rules as column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from arrears import settings as S


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_past_due(due_date, payment_date, as_of: dt.date | Column) -> Column:
    """Days past due as of a date, stopped by the latest dated payment.

    With a payment date: max(payment - due, 0) whatever was paid. Without one:
    as_of - due when due is strictly before as_of, else 0.
    """
    due, paid = _col(due_date), _col(payment_date)
    asof = F.lit(as_of)
    return (
        F.when(paid.isNotNull(), F.greatest(F.datediff(paid, due), F.lit(0)))
        .when(due < asof, F.datediff(asof, due))
        .otherwise(F.lit(0))
        .cast("int")
    )


def installment_status(due_date, payment_date, amount_due, amount_paid, as_of: dt.date | Column) -> Column:
    """PAID / PARTIAL when a payment is dated, else OVERDUE / PENDING by due date."""
    due, paid = _col(due_date), _col(payment_date)
    return (
        F.when(paid.isNotNull(),
               F.when(_col(amount_paid) >= _col(amount_due), F.lit(S.PAID)).otherwise(F.lit(S.PARTIAL)))
        .when(due < F.lit(as_of), F.lit(S.OVERDUE))
        .otherwise(F.lit(S.PENDING))
    )


def whole_vnd(amount) -> Column:
    """Money to whole VND: null as 0, truncated toward zero."""
    return F.coalesce(_col(amount), F.lit(0)).cast("decimal(38,2)").cast("long")


def dpd_bucket(dpd) -> Column:
    d = _col(dpd)
    expr = F.when(d.isNull() | (d <= 0), F.lit(S.ON_TIME_BUCKET))
    for low, bucket, _ in reversed(S.DPD_BUCKETS):
        expr = expr.when(d >= low, F.lit(bucket))
    return expr


def contact_channel(dpd) -> Column:
    d = _col(dpd)
    expr = F.when(d.isNull() | (d <= 0), F.lit(S.NO_CHANNEL))
    for low, _, channel in reversed(S.DPD_BUCKETS):
        expr = expr.when(d >= low, F.lit(channel))
    return expr


def channel_team(channel) -> Column:
    """Collector team of a channel; any other channel (NONE included) has none."""
    c = _col(channel)
    expr = None
    for ch, team in S.CHANNEL_TEAMS:
        expr = F.when(c == ch, F.lit(team)) if expr is None else expr.when(c == ch, F.lit(team))
    return expr.otherwise(F.lit(None).cast("string"))


def amount_band(total_outstanding) -> Column:
    """Balance points; null counts as 0 and the top band starts at 1B."""
    x = F.coalesce(_col(total_outstanding), F.lit(0))
    expr = None
    for limit, points in S.AMOUNT_BANDS:
        expr = F.when(x < limit, F.lit(points)) if expr is None else expr.when(x < limit, F.lit(points))
    return expr.otherwise(F.lit(S.TOP_BAND_POINTS)).cast("int")


def source_points(product_source) -> Column:
    return (F.when(F.upper(_col(product_source)) == S.LOAN_SOURCE, F.lit(S.LOAN_SOURCE_POINTS))
            .otherwise(F.lit(S.OTHER_SOURCE_POINTS)).cast("int"))


def round_half_even(x, places: int) -> Column:
    """Round a double to places decimals: nearest, halves to even on the scaled value."""
    scale = float(10 ** places)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)


def truncated_percent(part, whole) -> Column:
    """(part / whole) * 100 in double precision, truncated to a whole number."""
    return F.floor((_col(part).cast("double") / _col(whole).cast("double")) * F.lit(100.0)).cast("int")
