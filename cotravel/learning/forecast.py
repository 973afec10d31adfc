"""Forecast which pairs will meet again in the coming week."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotravel.functions.clock import DAY_S, WEEK_S
from cotravel.keys import PAIR_KEY
from cotravel.learning import logistic
from cotravel.operators.encounters import encounter_time
from cotravel.operators.pairs import find_companion_encounters
from cotravel.operators.pruning import prune
from cotravel.scratch import materialize, scratch_path

FEATURES = {
    "log_encounters": "log1p(n_past)",
    "log_days": "log1p(n_days)",
    "log_recent_days": "log1p(n_recent_days)",
    "log_days_since_last": "log1p(last_age)",
    "log_days_since_first": "log1p(first_age)",
}


def forecast_recurrence(
    sightings: DataFrame,
    cutoff_ts: int,
    min_encounters: int = 5,
    horizon_s: int = WEEK_S,
) -> DataFrame:
    """Return ``n_past`` encounters and a recurrence ``score`` for each pair in the pruned history.

    Training features are computed as of one horizon before the cutoff, and the label is whether the
    pair met between then and the cutoff. Rows at or after the cutoff are never used.
    """
    history = prune(sightings.filter(F.col("ts") < cutoff_ts))
    encounters = find_companion_encounters(history, min_encounters - 1)
    encounters = materialize(
        encounters.select(*PAIR_KEY, encounter_time().alias("ts"), "weight")
    )

    label_start_ts = cutoff_ts - horizon_s
    positives = encounters.filter(F.col("ts") >= label_start_ts).select(
        *PAIR_KEY, F.lit(1).alias("label")
    )
    examples = _build_history_features(encounters, label_start_ts, min_encounters).join(
        positives.distinct(), PAIR_KEY, "left"
    )
    model_path = scratch_path(sightings.sparkSession, "model")
    logistic.fit(examples.fillna(0, "label"), list(FEATURES), model_path)
    scored = logistic.score(
        _build_history_features(encounters, cutoff_ts, min_encounters), model_path
    )
    return scored.select(*PAIR_KEY, "n_past", "score")


def _build_history_features(
    encounters: DataFrame, as_of_ts: int, min_encounters: int
) -> DataFrame:
    """Compute each pair's features from encounters before ``as_of_ts``. Ages are in whole days."""
    age = F.floor((as_of_ts - 1 - F.col("ts").cast("double")) / DAY_S)
    return (
        encounters.filter(F.col("ts") < as_of_ts)
        .groupBy(*PAIR_KEY, age.alias("age"))
        .agg(F.sum("weight").alias("n"))
        .groupBy(*PAIR_KEY)
        .agg(
            F.sum("n").alias("n_past"),
            F.count("*").alias("n_days"),
            F.count_if(F.col("age") < 7).alias("n_recent_days"),
            F.min("age").alias("last_age"),
            F.max("age").alias("first_age"),
        )
        .filter(F.col("n_past") >= min_encounters)
        .withColumns({name: F.expr(formula) for name, formula in FEATURES.items()})
    )
