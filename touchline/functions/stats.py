"""Statistical column expressions evaluated on aggregated rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.numeric import col

_BETA = "org.apache.commons.math3.special.Beta"


def guarded_correlation(x: str | Column, y: str | Column) -> Column:
    """Aggregate: Pearson r with sample moments, NULL when either input is constant.

    ``F.corr`` divides by zero on a constant column under ANSI mode. The
    covariance over the product of standard deviations gives NULL there
    instead; rounding noise is clamped into [-1, 1].
    """
    r = F.try_divide(
        F.covar_samp(col(x), col(y)),
        F.stddev_samp(col(x)) * F.stddev_samp(col(y)),
    )
    # least/greatest skip NULLs, so clamp only a defined r.
    return F.when(r.isNotNull(), F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0)))


def correlation_p_value(r: str | Column, n: str | Column) -> Column:
    """Two-sided Student t test of a correlation with n - 2 degrees of freedom.

    With t = r * sqrt((n - 2) / (1 - r^2)), the two-sided p equals the
    regularised incomplete beta I(1 - r^2; (n - 2) / 2, 1 / 2), which Apache
    Commons Math (shipped with Spark) evaluates on the JVM without underflow.
    NULL when r is NULL or n <= 2.
    """
    rr = col(r).cast("double")
    nn = col(n).cast("double")
    x = F.greatest(F.lit(0.0), F.lit(1.0) - rr * rr)
    p = F.reflect(
        F.lit(_BETA),
        F.lit("regularizedBeta"),
        x,
        (nn - F.lit(2.0)) / F.lit(2.0),
        F.lit(0.5),
    ).cast("double")
    return F.when(rr.isNotNull() & (nn > 2), F.least(F.lit(1.0), p))
