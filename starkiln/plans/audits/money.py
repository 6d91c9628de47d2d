"""Fare audits: refund matching, cross-layer reconciliation and outlier detection."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.functions.labels import first_matching_label
from starkiln.functions.money import add_totals, sum_money, total_as_decimal
from starkiln.functions.numbers import to_hundredths, round_half_up, to_decimal
from starkiln.functions.predicates import all_of, any_of, is_false_or_null
from starkiln.operators.joins import lookup_join, union_by_name
from starkiln.operators.quantiles import exact_quantiles
from starkiln.plans.audits.keys import TRIP_NATURAL_KEY
from starkiln.plans.lake.gold import label_trips
from starkiln.plans.lake.rules import cleaning_rules
from starkiln.plans.lake.silver import PICKUP_MONTH, ROUTE, clean_trips, silver_trips
from starkiln.sources.inputs import DELIVERY, read_input
from starkiln.sources.scratch import materialize

_LABELS = ("vendor_name", "payment_name", "rate_name", "pickup_zone", "dropoff_zone")

# Maps each reconciliation column to the row categories whose fares it sums.
_RECONCILIATION_CATEGORIES = {
    "bronze_fare": ("kept", "rejected_charge", "rejected_credit"),
    "rejected_charges": ("rejected_charge",),
    "rejected_credits": ("rejected_credit",),
    "silver_fare": ("silver",),
    "gold_fare": ("labelled", "unlabelled"),
    "unlabelled_fare": ("unlabelled",),
}

_QUARTILES = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}


def match_refunds(raw: DataFrame) -> DataFrame:
    """Match each trip's refunds (negative totals) to its charges of the same absolute amount.

    Records with the same key and amount are interchangeable, so they are matched by count.
    """
    signed_amount = F.col("signed")
    return (
        raw.select(*TRIP_NATURAL_KEY, to_decimal("total_amount", 15, 2).alias("signed"))
        .groupBy(*TRIP_NATURAL_KEY, F.abs(signed_amount).alias("amount"))
        .agg(
            F.count_if(signed_amount < 0).alias("refunds"),
            F.count_if(signed_amount > 0).alias("charges"),
        )
        .filter(F.col("refunds") > 0)
        .withColumn("matched", F.least("refunds", "charges"))
        .withColumn("unmatched_refunds", F.col("refunds") - F.col("matched"))
    )


def reconcile_fares(raw: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Return layer, rejected and unlabelled fare totals per delivery and payment type.

    Each layer is aggregated independently, so discrepancies between layers show in the totals.
    """
    bronze_categories = {
        "kept": ~is_false_or_null(all_of(cleaning_rules().values())),
        "rejected_charge": F.col("fare_amount") > 0,
    }
    bronze = raw.select(
        *(
            F.col(delivery_col).alias(pickup_col)
            for delivery_col, pickup_col in zip(DELIVERY, PICKUP_MONTH)
        ),
        F.col("payment_type").try_cast("int").alias("payment_type"),
        round_half_up("fare_amount").alias("fare_amount"),
        first_matching_label(bronze_categories, "rejected_credit").alias("kind"),
    )
    gold_category = first_matching_label(
        {"unlabelled": any_of(map(F.isnull, _LABELS))}, "labelled"
    )
    layers = [
        bronze,
        silver.withColumn("kind", F.lit("silver")),
        gold.withColumn("kind", gold_category),
    ]
    group_cols = [*PICKUP_MONTH, "payment_type"]
    totals = union_by_name(
        layer.groupBy(*group_cols, "kind").agg(sum_money("fare_amount").alias("total"))
        for layer in layers
    )

    agg_exprs = [
        add_totals(F.when(F.col("kind").isin(*categories), F.col("total"))).alias(name)
        for name, categories in _RECONCILIATION_CATEGORIES.items()
    ]
    return (
        totals.groupBy(*group_cols)
        .agg(*agg_exprs)
        .withColumns(
            {name: total_as_decimal(name, 20) for name in _RECONCILIATION_CATEGORIES}
        )
        .withColumnsRenamed(dict(zip(PICKUP_MONTH, DELIVERY)))
    )


def find_fare_outliers(
    silver: DataFrame, iqr_multiplier: int = 3, min_trips: int = 8, min_iqr: float = 1.0
) -> DataFrame:
    """Return trips whose fare is an outlier for their route and rate code.

    An outlier lies more than ``iqr_multiplier`` times the interquartile range (IQR) below Q1 or
    above Q3. The IQR is at least ``min_iqr``, so small deviations from a flat fare are not flagged.
    """
    group_cols = [*ROUTE, "rate_code_id"]
    trips = silver.dropna(subset=group_cols).select(
        *group_cols, "pickup_datetime", "trip_distance", "fare_amount"
    )
    quartiles = (
        exact_quantiles(trips, group_cols, "fare_amount", _QUARTILES)
        .withColumnRenamed("value_count", "route_trips")
        .filter(F.col("route_trips") >= min_trips)
    )
    fare = to_hundredths("fare_amount")
    q1 = to_hundredths("q1")
    q3 = to_hundredths("q3")
    margin = iqr_multiplier * F.greatest(q3 - q1, to_hundredths(F.lit(min_iqr)))
    side = first_matching_label({"high": fare > q3 + margin, "low": fare < q1 - margin})
    trips_with_quartiles = lookup_join(
        trips, materialize(quartiles), group_cols, "inner"
    )
    return trips_with_quartiles.withColumn("side", side).filter(F.isnotnull("side"))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to the charges they reverse. Cleaning drops refunds but keeps the charges."""
    return match_refunds(read_input(spark, data_dir, "taxi_trips"))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile fare totals across the bronze, silver and gold layers."""
    raw = read_input(spark, data_dir, "taxi_trips")
    silver = clean_trips(raw)
    gold = label_trips(silver, read_input(spark, data_dir, "taxi_zones"))
    return reconcile_fares(raw, silver, gold)


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver trips with unusually high or low fares for their route and rate code."""
    return find_fare_outliers(silver_trips(spark, data_dir))
