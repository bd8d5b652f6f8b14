"""Impute missing recovered counts, which would otherwise force active cases to 0."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    expr,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from casetrends.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    exclude_ships,
    normalize_country,
)
from casetrends.operators.dating import filter_valid_dates
from casetrends.operators.least_squares import fit_linear
from casetrends.operators.series import value_as_of
from casetrends.operators.snapshots import snapshot
from casetrends.schema import TYPED_COLUMNS
from casetrends.workspace import broadcast_if_small, materialize

# Recoveries lag cases by one to four weeks.
RECOVERY_LAGS = (7, 12, 17, 22, 27)
# Weight, in recoveries, of the prior that shrinks each location's correction factor toward 1.
FACTOR_PRIOR = 100
# Downweight the start of a series, where missing longer lags are filled from shorter ones.
SHORT_HISTORY_WEIGHT = 0.01

_SERIES_KEYS = ("country", "place")
_MAX_RECOVERED_EXPR = "greatest(double(confirmed) - deaths, 0)"


def recovered_imputation(
    typed_df: DataFrame, held_out_days: int = 14, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return an ``estimate`` of recovered for rows that lack it or are in the last ``held_out_days``.

    ``room`` is the upper bound on recoveries: confirmed cases minus deaths. A regression pooled
    over all locations predicts recoveries from lagged ``room``, and a per-location factor corrects
    for reporting differences. Rows without enough history fall back to ``baseline``: ``room`` times
    the overall ratio of recovered to ``room``. Held-out counts are excluded from all fitting.
    """
    valid_df = (
        exclude_ships(typed_df, rules)
        .dropna(subset=["country", "confirmed", "deaths"])
        .withColumns(
            {"place": coalesce("province", lit("")), "room": expr(_MAX_RECOVERED_EXPR)}
        )
    )
    is_held_out = datediff(snapshot(valid_df).latest, "date") < held_out_days
    daily_df = materialize(
        _build_daily_features(
            filter_valid_dates(valid_df).withColumn("held_out", is_held_out)
        )
    )
    ratio = (
        daily_df.agg(try_divide(F.sum("known"), F.sum("known_room"))).first()[0] or 0.0
    )

    baseline = col("room") * ratio
    estimate = greatest(least(coalesce("expected", baseline), "room"), lit(0.0))
    # If this is too large to broadcast, both sides are shuffled and Spark splits any hot key.
    predictions = broadcast_if_small(materialize(_predict_recoveries(daily_df)))
    return (
        filter_valid_dates(valid_df)
        .withColumn("held_out", is_held_out)
        .filter("held_out OR recovered IS NULL")
        .join(predictions, [*_SERIES_KEYS, "date"], "left")
        .select(
            *TYPED_COLUMNS,
            "held_out",
            estimate.alias("estimate"),
            baseline.alias("baseline"),
        )
    )


def hidden_active_cases(
    typed_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate active cases unreported due to missing recovered counts, per country and date.

    ``n_estimated`` counts the imputed rows. Nothing is held out, so training uses all known counts.
    """
    imputed = normalize_country(
        recovered_imputation(typed_df, held_out_days=0, rules=rules), rules
    )
    return imputed.groupBy("country", "date").agg(
        count("*").alias("n_estimated"),
        F.sum(expr(_MAX_RECOVERED_EXPR) - col("estimate")).alias("hidden_active"),
    )


def imputation_scores(imputed: DataFrame) -> DataFrame:
    """Compute the total absolute error of the model and the baseline on held-out counts."""

    def total_absolute_error(col_name: str) -> Column:
        return F.sum(F.abs(col(col_name) - col("recovered")))

    return imputed.filter("held_out AND recovered IS NOT NULL").agg(
        count("*").alias("n_held_out"),
        total_absolute_error("estimate").alias("model_error"),
        total_absolute_error("baseline").alias("baseline_error"),
    )


def _build_daily_features(df: DataFrame) -> DataFrame:
    """Build current and lagged ``room`` features and the training target per location and day."""
    is_training = expr("NOT held_out AND recovered IS NOT NULL")
    daily_df = df.groupBy(*_SERIES_KEYS, "date").agg(
        F.min("room").alias("room"),
        F.sum(when(is_training, col("recovered").cast("double"))).alias("known"),
        F.sum(when(is_training, col("room"))).alias("known_room"),
        bool_or(~is_training).alias("wanted"),
    )
    lag_exprs = {
        f"room_{lag}": value_as_of("room", _SERIES_KEYS, lag) for lag in RECOVERY_LAGS
    }
    daily_df = daily_df.withColumns(lag_exprs)
    lag_cols = list(lag_exprs)
    # `room` rarely decreases and bounds recoveries, so values above it are data entry errors.
    return daily_df.selectExpr(
        *_SERIES_KEYS,
        "date",
        "room",
        "known",
        "known_room",
        "wanted",
        f"{lag_cols[0]} IS NOT NULL AS has_past",
        f"if({lag_cols[-1]} IS NULL, {SHORT_HISTORY_WEIGHT}D, 1) AS weight",
        "if(known BETWEEN 0 AND known_room, room * try_divide(known, known_room), NULL) AS target",
        *(
            f"least(room, coalesce({', '.join(lag_cols[index::-1])})) AS earlier_{index}"
            for index in range(len(RECOVERY_LAGS))
        ),
    )


def _predict_recoveries(daily_df: DataFrame) -> DataFrame:
    """Predict recoveries for each location and day that needs an estimate and has history."""
    daily_df = daily_df.filter("has_past")
    features = [f"earlier_{index}" for index in range(len(RECOVERY_LAGS))]
    train_df = daily_df.filter("target IS NOT NULL")
    pooled = greatest(
        fit_linear(train_df, features, "target", "weight / (1 + room)"), lit(0.0)
    )

    observed, predicted = (
        F.sum(col("weight") * value) for value in (col("target"), pooled)
    )
    factors = train_df.groupBy(*_SERIES_KEYS).agg(
        ((observed + FACTOR_PRIOR) / (predicted + FACTOR_PRIOR)).alias("factor")
    )
    return (
        daily_df.filter("wanted")
        .join(factors, list(_SERIES_KEYS), "left")
        .select(
            *_SERIES_KEYS,
            "date",
            (pooled * coalesce("factor", lit(1.0))).alias("expected"),
        )
    )
