"""Beta-binomial model of the probability that a known offender reoffends within four weeks.

Each plate has a daily offence probability drawn from a beta prior. The prior is fitted to the
histogram of offence days per plate, using a zero-truncated likelihood because plates that never
offended are unobserved. A plate's risk comes from the posterior given its own offence days.

Fitting needs no separate label period, so any length of history works. The last four weeks of the
ledger are held out.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    lit,
    map_from_arrays,
    size,
    unix_date,
)

from pacewatch.operators.sizing import collect_small
from pacewatch.sources.scratch import checkpoint_reliably

HORIZON_DAYS = 28

# Grid of candidate beta priors, as pseudo-counts of days with (alpha) and without (beta) an offence.
_OFFENCE_PRIOR_GRID = np.geomspace(0.02, 20, 30)[:, None, None]
_NON_OFFENCE_PRIOR_GRID = np.geomspace(0.5, 20_000, 50)[None, :, None]

_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def predict_reoffending(records: DataFrame) -> DataFrame:
    """Return the ``risk`` and ``reoffended`` label for plates that offended before the holdout."""
    offences = records.filter(size("violations") > 0)
    offence_days = checkpoint_reliably(
        offences.select("car_plate", "violation_date").distinct()
    )
    (last_day,) = offence_days.agg(unix_date(F.max("violation_date"))).first()
    is_training = unix_date("violation_date") <= (last_day or 0) - HORIZON_DAYS
    plate_stats = (
        offence_days.groupBy("car_plate")
        .agg(
            count_if(is_training).alias("prior_days"),
            bool_or(~is_training).alias("reoffended"),
        )
        .filter(col("prior_days") > 0)
    )
    # Days with no offences from any plate are treated as unobserved.
    observed_days = (
        offence_days.filter(is_training).select("violation_date").distinct().count()
        or 1
    )
    histogram = sorted(
        collect_small(plate_stats.groupBy("prior_days").count(), "numbers of days")
    )
    day_counts, plate_counts = np.array(histogram, int).reshape(-1, 2).T
    risk_by_count = map_from_arrays(
        lit(day_counts.tolist()).cast("array<bigint>"),
        lit(_estimate_risks(day_counts, plate_counts, observed_days).tolist()).cast(
            "array<double>"
        ),
    )
    return plate_stats.withColumn("risk", risk_by_count[col("prior_days")])


def _estimate_risks(
    day_counts: np.ndarray, plate_counts: np.ndarray, observed_days: int
) -> np.ndarray:
    """Estimate the risk for each offence-day count, given the number of plates with that count."""
    log_prior_norm = _log_beta(_OFFENCE_PRIOR_GRID, _NON_OFFENCE_PRIOR_GRID)
    alpha = _OFFENCE_PRIOR_GRID + day_counts
    beta = _NON_OFFENCE_PRIOR_GRID + observed_days - day_counts
    log_post_norm = _log_beta(alpha, beta)
    p_observed = -np.expm1(
        _log_beta(_OFFENCE_PRIOR_GRID, _NON_OFFENCE_PRIOR_GRID + observed_days)
        - log_prior_norm
    )
    log_weights = (
        plate_counts * (log_post_norm - log_prior_norm - np.log(p_observed))
    ).sum(axis=2, keepdims=True)
    # Hyperprior: when the history is too short to tell, favour a timescale of weeks over days.
    log_weights -= np.log(_NON_OFFENCE_PRIOR_GRID / HORIZON_DAYS) ** 2
    weights = np.exp(log_weights - log_weights.max())
    risks = -np.expm1(_log_beta(alpha, beta + HORIZON_DAYS) - log_post_norm)
    return ((weights * risks).sum(axis=(0, 1)) / weights.sum()).clip(0, 1)


def _log_beta(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _log_gamma(a) + _log_gamma(b) - _log_gamma(a + b)
