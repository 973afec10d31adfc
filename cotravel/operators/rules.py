"""Association rules that predict a car from the other cars in its basket."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotravel.defaults import MIN_BASKETS, MIN_CONFIDENCE
from cotravel.functions.shares import meets_min_ratio
from cotravel.keys import SESSION_KEY
from cotravel.operators.car_sets import join_containing_baskets
from cotravel.operators.frames import join_on_key_hash
from cotravel.operators.groups import find_frequent_cars, mine_groups_by_count
from cotravel.operators.sessions import count_baskets
from cotravel.scratch import materialize


def mine_association_rules(
    members: DataFrame,
    min_count: int = MIN_BASKETS,
    min_confidence: Fraction = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine rules from an ``antecedent`` set to a ``consequent`` car, with confidence and lift."""
    members = materialize(members.select(*SESSION_KEY, "car_id"))
    supports = find_frequent_cars(members, min_count).withColumnRenamed(
        "car_id", "consequent"
    )
    lift = F.col("confidence") / (F.col("support") / count_baskets(members))
    return (
        join_on_key_hash(
            _mine_anchored_rules(members, min_count, min_confidence),
            supports,
            ["consequent"],
        )
        .select(
            F.col("cars").alias("antecedent"),
            "consequent",
            "freq",
            "confidence",
            "support",
        )
        .withColumn("lift", lift)
        .drop("support")
    )


def predict_missing_members(
    members: DataFrame,
    cutoff_ts: int,
    min_count: int = MIN_BASKETS,
    min_confidence: Fraction = MIN_CONFIDENCE,
) -> DataFrame:
    """Predict the cars missing from baskets at or after ``cutoff_ts``.

    Rules are mined from the earlier baskets. ``confidence`` is the highest among the rules whose
    antecedent the basket contains.
    """
    members = materialize(members.select(*SESSION_KEY, "car_id"))
    is_holdout = F.col("start_ts") >= cutoff_ts
    rules = _mine_anchored_rules(members.filter(~is_holdout), min_count, min_confidence)
    holdout = members.filter(is_holdout)
    return (
        join_containing_baskets(rules, holdout)
        .groupBy(*SESSION_KEY, F.col("consequent").alias("car_id"))
        .agg(F.max("confidence").alias("confidence"))
        .join(holdout, [*SESSION_KEY, "car_id"], "left_anti")
    )


def _mine_anchored_rules(
    members: DataFrame, min_count: int, min_confidence: Fraction
) -> DataFrame:
    """Mine the rules whose antecedent is an anchored set of ``cars``."""
    itemsets = materialize(mine_groups_by_count(members, min_count))
    antecedents = itemsets.withColumnRenamed("freq", "antecedent_freq")
    freq = F.col("freq")
    antecedent_freq = F.col("antecedent_freq")
    return (
        itemsets.filter(F.size("cars") >= 2)
        .select("cars", "freq", F.explode("cars").alias("consequent"))
        .withColumn("cars", F.array_remove("cars", F.col("consequent")))
        .join(antecedents, "cars")
        .filter(meets_min_ratio(freq, antecedent_freq, min_confidence))
        .withColumn("confidence", freq / antecedent_freq)
    )
