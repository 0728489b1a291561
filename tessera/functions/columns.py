"""Column expressions shared by the operators; all stay inside Spark codegen."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def md5_int(*parts) -> Column:
    """First 8 hex digits of md5 of the parts joined by nothing, as a bigint in [0, 2^32)."""
    text = F.concat(*[col(p).cast("string") if not isinstance(p, Column) else p for p in parts]) \
        if len(parts) > 1 else col(parts[0]).cast("string")
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def seeded_md5_int(seed, key) -> Column:
    """md5 prefix of 'seed|key' as a bigint: a repeatable per-row random number."""
    return F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}|"), col(key).cast("string"))), 1, 8),
                  16, 10).cast("bigint")


def uniform01(seed, key) -> Column:
    """Repeatable uniform in [0, 1) from a key and a seed; independent of partitioning."""
    return seeded_md5_int(seed, key) / F.lit(float(2 ** 32))


def days_between(start, end) -> Column:
    """Fractional days from start to end (seconds / 86400)."""
    return (micros(end) - micros(start)) / F.lit(86400e6)


def micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00 on the clock to a timestamp's own clock time, whatever the session's zone."""
    t = col(ts).cast("timestamp_ntz")
    minutes = F.unix_date(F.to_date(t)).cast("bigint") * 1440 + F.hour(t) * 60 + F.minute(t)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("bigint")


def parse_timestamp(text, fmt: str | None = None, strict: bool = False) -> Column:
    """Text to a timestamp without time zone; null where it does not fit, or an error with ``strict``.

    The clock time in the text is kept, also where the session's zone skips it.
    """
    t = col(text)
    if fmt is None:
        return t.cast("timestamp_ntz") if strict else t.try_cast("timestamp_ntz")
    exact = F.to_timestamp_ntz(t, F.lit(fmt))
    return exact if strict else F.when(F.try_to_timestamp(t, F.lit(fmt)).isNotNull(), exact)


def month_start(ts) -> Column:
    return F.trunc(F.to_date(col(ts)), "month")


def haversine_km(lat1, lon1, lat2, lon2, radius: float = 6371.0) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(col(lon2)) - F.radians(col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def safe_div(a, b) -> Column:
    return F.try_divide(col(a), col(b))


def norm_cdf_col(x) -> Column:
    """Standard normal CDF as a column expression (Abramowitz-Stegun 7.1.26 erf, |err| < 1.5e-7).

    Used only where a pure-expression approximation is enough; exact tails use stat_udfs.
    """
    z = col(x) / F.lit(math.sqrt(2.0))
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.3275911) * F.abs(z))
    poly = t * (F.lit(0.254829592) + t * (F.lit(-0.284496736) + t * (F.lit(1.421413741)
                + t * (F.lit(-1.453152027) + t * F.lit(1.061405429)))))
    erf_abs = F.lit(1.0) - poly * F.exp(-z * z)
    erf = F.when(z >= 0, erf_abs).otherwise(-erf_abs)
    return F.lit(0.5) * (F.lit(1.0) + erf)
