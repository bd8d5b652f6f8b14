"""Fit a logistic curve to each location's confirmed totals."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    expr,
    greatest,
    lag,
    lead,
    lit,
    rint,
    when,
)

from casetrends.models.repair import with_rolling_median
from casetrends.operators.batches import SeriesBatch, map_series
from casetrends.operators.series import series_window
from casetrends.schema import LOCATION_KEY, LOCATION_DATE_KEY

# A fit has converged when a step's predicted relative error reduction is below this value.
TOLERANCE = 1e-10
MAX_STEPS = 2000
# A final size is estimated only if its inverse is this many standard errors above 0.
MIN_CERTAINTY = 2.0
# An outbreak is over when less than this fraction of its cases is recent or still projected.
RESIDUAL_SHARE = 0.05
RECENT_DAYS = 14

_STEPS_PER_ROUND = 20
# Exponents are clipped to this magnitude only to prevent overflow.
_MAX_EXPONENT = 100.0


def saturation_curve_fit(
    totals: DataFrame, min_increases: int = 5, min_r_squared: float = 0.9
) -> DataFrame:
    """Fit ``size / (1 + exp(-growth_rate * days since turning_date))`` to each location.

    The fit uses least squares on the smoothed totals. ``final_size`` is the last total plus the
    curve's remaining growth. Estimates that the data does not determine are null, rather than
    taken from a parameter bound or an unconverged fit. ``status`` indicates the fit's reliability:

    - ``too_few_rises``: the total increased on fewer than ``min_increases`` days; no estimates.
    - ``not_converged``: the optimizer did not converge; no estimates.
    - ``unbounded``: exponential growth fits about as well; no final size or inflection point.
    - ``poor_fit``: a single logistic curve explains less than ``min_r_squared`` of the variance.
    - ``accelerating``: the inflection is after the last report, so the final size is uncertain.
    - ``slowing``: the inflection has passed, but the curve has not plateaued yet.
    - ``still_rising``: the curve has plateaued but the reports have not, so the size is too low.
    - ``saturated``: both the curve and the reports have plateaued.
    """
    fits = map_series(
        smooth_totals_for_fit(totals),
        LOCATION_KEY,
        _fit_logistic,
        "country string, province string, date date, steady bigint, n_days bigint, n_rises bigint, "
        "recent_share double, converged boolean, to_come double, growth_rate double, "
        "days_to_turn double, r_squared double",
    )
    status = (
        when(col("n_rises") < min_increases, "too_few_rises")
        .when(~col("converged"), "not_converged")
        .when(col("to_come").isNull(), "unbounded")
        .when(col("r_squared") < min_r_squared, "poor_fit")
        .when(col("days_to_turn") > 0, "accelerating")
        .when(
            expr("1 / (1 + exp(-growth_rate * days_to_turn))") > RESIDUAL_SHARE,
            "slowing",
        )
        .when(col("recent_share") > RESIDUAL_SHARE, "still_rising")
        .otherwise("saturated")
    )
    estimates = {
        "final_size": greatest("steady", lit(0)) + rint("to_come"),
        "turning_date": date_add("date", rint("days_to_turn").try_cast("smallint")),
        "growth_rate": col("growth_rate"),
        "r_squared": col("r_squared"),
    }
    is_fitted = (col("n_rises") >= min_increases) & col("converged")
    return fits.select(
        *LOCATION_KEY,
        col("n_days").cast("int"),
        col("date").alias("last_date"),
        col("steady").alias("last_total"),
        *(when(is_fitted, value).alias(name) for name, value in estimates.items()),
        status.alias("status"),
    )


def smooth_totals_for_fit(totals: DataFrame) -> DataFrame:
    """Return the smoothed totals used for curve fitting, as ``steady``.

    Smoothing flattens the last increment of a series, which the fit would mistake for a slowdown.
    That increment is restored unless it is implausibly large relative to the previous one.
    """
    window = series_window(LOCATION_KEY)
    previous_increment = lag("steady", 1).over(window) - lag("steady", 2).over(window)
    is_plausible = (col("confirmed") - col("steady")).between(
        0, 3.0 * previous_increment
    )
    restored = when(lead("date").over(window).isNull() & is_plausible, col("confirmed"))
    smoothed = coalesce(restored, "steady").alias("steady")
    return with_rolling_median(totals).select(*LOCATION_DATE_KEY, smoothed)


def _fit_logistic(batch: SeriesBatch) -> pa.RecordBatch:
    """Return each series' last row with its fit results, in cases and days relative to that row.

    Each series is normalized to unit duration and height, with time 0 near half its maximum.
    """
    last = batch.starts + batch.lengths - 1
    days = batch.days()
    total = np.maximum(batch.values("steady"), 0).astype(np.float64)
    duration = np.maximum(days[last] - days[batch.starts], 1)
    max_total = np.maximum(np.maximum.reduceat(total, batch.starts), 1)
    elapsed = (days - batch.per_row(days[batch.starts])) / batch.per_row(duration)
    y = total / batch.per_row(max_total)
    t = elapsed - batch.per_row(batch.sums(y < 0.5) / batch.lengths)
    increment = np.where(elapsed > 0, y - np.roll(y, 1), 0)

    scaled = SeriesBatch(pa.record_batch({"t": t, "y": y}), batch.starts)
    variance = batch.sums((y - batch.per_row(batch.sums(y) / batch.lengths)) ** 2)
    params, converged = _fit_with_restart(scaled, variance)
    error, _, hessian = _evaluate_objective(scaled, params)
    # Counts are integers, so apply a noise floor of one case.
    noise_variance = np.maximum(
        error / np.maximum(batch.lengths - 3, 1), max_total**-2.0
    )
    std_error = np.sqrt(
        noise_variance * np.abs(np.linalg.inv(_apply_damping(hessian, 1e-12))[:, 0, 0])
    )
    is_bounded = params[:, 0] > MIN_CERTAINTY * std_error
    inverse_size = np.where(is_bounded, params[:, 0], np.nan)
    steepness = _clipped_exp(params[:, 2])
    time_to_inflection = (params[:, 1] - np.log(inverse_size)) / steepness - t[last]

    results = {
        "n_days": batch.lengths,
        "n_rises": batch.sums(increment > 0),
        "recent_share": batch.sums(
            increment * (batch.per_row(days[last]) - days < RECENT_DAYS)
        ),
        "converged": converged,
        "to_come": max_total
        / inverse_size
        / (1 + _clipped_exp(-steepness * time_to_inflection)),
        "growth_rate": steepness / duration,
        "days_to_turn": time_to_inflection * duration,
        "r_squared": np.maximum(1 - error / np.maximum(variance, 1e-12), 0),
    }
    fits = batch.rows.take(last)
    for name, values in results.items():
        fits = fits.append_column(name, pa.array(values, from_pandas=True))
    return fits


def _fit_with_restart(
    scaled: SeriesBatch, variance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit from a shallow initial curve, then retry poor fits from a steep one at growth onset."""
    t = scaled.values("t")
    all_series = np.ones(len(variance), bool)
    shallow_init = np.tile([1.0, 0.0, 2.0], (len(variance), 1))
    first_fit, first_converged = _fit_least_squares(scaled, shallow_init, all_series)
    first_error = _evaluate_objective(scaled, first_fit)[0]

    onset = np.minimum.reduceat(
        np.where(scaled.values("y") >= 0.25, t, 1.0), scaled.starts
    )
    steep_init = np.column_stack(
        [shallow_init[:, 0], np.exp(4.0) * onset, np.full_like(onset, 4.0)]
    )
    needs_retry = ~first_converged | (first_error > 0.1 * variance)
    retry_fit, retry_converged = _fit_least_squares(scaled, steep_init, needs_retry)
    improved = (
        needs_retry
        & retry_converged
        & (_evaluate_objective(scaled, retry_fit)[0] < first_error)
    )
    return np.where(improved[:, None], retry_fit, first_fit), improved | first_converged


def _fit_least_squares(
    scaled: SeriesBatch, init_params: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each series in ``mask``, stopping on convergence. Return parameters and converged flags."""
    params = init_params.copy()
    damping = np.full(len(init_params), 0.1)
    is_active = mask.copy()
    for _ in range(MAX_STEPS // _STEPS_PER_ROUND):
        if not (pending := is_active.copy()).any():
            break
        params[pending], damping[pending], is_active[pending] = _levenberg_marquardt(
            scaled.only(pending), params[pending], damping[pending]
        )
    return params, ~is_active


def _levenberg_marquardt(
    scaled: SeriesBatch, params: np.ndarray, damping: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one round of damped steps across all series and flag those that have not converged."""
    error, descent, hessian = objective = _evaluate_objective(scaled, params)
    for _ in range(_STEPS_PER_ROUND):
        # Fix the inverse size while its lower bound of 0 is active; other parameters stay free.
        free = np.ones(params.shape)
        free[:, 0] = (params[:, 0] > 0) | (descent[:, 0] > 0)
        damped = _apply_damping(
            hessian * free[:, None] * free[..., None], damping[:, None, None]
        )
        step = np.linalg.solve(damped, (descent * free)[..., None])[..., 0]
        is_active = (step * descent).sum(axis=1) > TOLERANCE * (error + 1e-3)
        trial_params = np.maximum(params + step, [0, -np.inf, -np.inf])
        trial_objective = _evaluate_objective(scaled, trial_params)
        improved = trial_objective[0] < error
        for current, trial in zip(
            (params, *objective), (trial_params, *trial_objective), strict=True
        ):
            current[improved] = trial[improved]
        damping = np.clip(np.where(improved, damping / 4, damping * 4), 1e-12, 1e12)
    return params, damping, is_active


def _evaluate_objective(
    scaled: SeriesBatch, params: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the squared error, descent direction and Gauss-Newton Hessian for each series.

    The curve is ``1 / (inverse_size + exp(shift - steepness * t))``, with steepness parameterized
    on a log scale. In this form, unbounded growth is the finite point ``inverse_size = 0``.
    """
    inverse_size = scaled.per_row(params[:, 0])
    shift = scaled.per_row(params[:, 1])
    growth_term = scaled.per_row(_clipped_exp(params[:, 2])) * scaled.values("t")
    exp_term = _clipped_exp(shift - growth_term)
    curve = 1 / (inverse_size + exp_term)
    residual = scaled.values("y") - curve
    slope = curve**2 * exp_term
    jacobian = np.stack([-(curve**2), -slope, slope * growth_term])
    products = residual**2, jacobian * residual, jacobian[:, None] * jacobian
    return tuple(scaled.sums(product).T for product in products)


def _apply_damping(hessian: np.ndarray, damping: np.ndarray | float) -> np.ndarray:
    """Add enough damping to the diagonal to keep each matrix non-singular at any scale."""
    return hessian + np.eye(3) * (damping + 1e-13 * hessian)


def _clipped_exp(exponents: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(exponents, -_MAX_EXPONENT, _MAX_EXPONENT))
