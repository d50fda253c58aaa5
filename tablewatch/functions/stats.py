"""Gated z-scores and alarms over a trailing baseline (count n, mean, sample stddev).

The rules: a z-score needs at least ``min_samples`` earlier values and a non-flat history;
a history is flat when it has enough samples and a stddev at or below ``flat_epsilon``; the
expected range is mean +/- ``band`` stddev from two samples on, not clamped at zero."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MIN_SAMPLES = 10          # earlier observations needed before a z-score is given
FLAT_EPSILON = 1e-12      # stddev at or below this is a flat history
VOLUME_Z = 2.5            # two-sided row-count alarm threshold
NULL_Z = 2.0              # one-sided null-rate alarm threshold
RANGE_BAND = 2.5          # width of the expected range in stddevs
REL_TOL = 1e-9            # relative tolerance of "unchanged" against a flat history
ABS_TOL = 1e-12           # absolute tolerance of the same


def is_flat(n: Column, sd: Column, min_samples: int = MIN_SAMPLES, eps: float = FLAT_EPSILON) -> Column:
    return F.coalesce((n >= min_samples) & (sd <= eps), F.lit(False))


def gated_z(x: Column, n: Column, mean: Column, sd: Column, min_samples: int = MIN_SAMPLES,
            eps: float = FLAT_EPSILON) -> Column:
    return F.when((n >= min_samples) & (sd > eps), (x - mean) / sd)


def range_low(n: Column, mean: Column, sd: Column, band: float = RANGE_BAND) -> Column:
    return F.when(n >= 2, mean - band * sd)


def range_high(n: Column, mean: Column, sd: Column, band: float = RANGE_BAND) -> Column:
    return F.when(n >= 2, mean + band * sd)


def differs(x: Column, mean: Column, rel: float = REL_TOL, abs_tol: float = ABS_TOL) -> Column:
    """Not close: |x - mean| > max(rel * max(|x|, |mean|), abs_tol)."""
    return F.abs(x - mean) > F.greatest(rel * F.greatest(F.abs(x), F.abs(mean)), F.lit(abs_tol))


def two_sided_alarm(x: Column, z: Column, n: Column, mean: Column, sd: Column,
                    threshold: float = VOLUME_Z) -> Column:
    return F.coalesce((F.abs(z) > threshold) | (is_flat(n, sd) & differs(x, mean)), F.lit(False))


def one_sided_alarm(y: Column, z: Column, n: Column, mean: Column, sd: Column,
                    threshold: float = NULL_Z, eps: float = FLAT_EPSILON) -> Column:
    return F.coalesce((z > threshold) | (is_flat(n, sd) & (y > mean + eps)), F.lit(False))


def safe_rate(part: Column, whole: Column) -> Column:
    """part / whole as a double, 0.0 when whole is zero."""
    return F.when(whole == 0, F.lit(0.0)).otherwise(part.cast("double") / whole.cast("double"))
