"""Intermediate models: the union of the quality measures, and charges aggregated by provider and year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_set, isnotnull, isnull, size

from wardlens.functions.arithmetic import div0, weighted_total
from wardlens.functions.keys import surrogate_key
from wardlens.operators.conform import union_by_name

MEASURE_KEY_PARTS = ("provider_ccn", "measure_id", "vintage")


def flag_suppressed(value: str, footnote: str) -> Column:
    """Flag values that were intentionally suppressed: the value is null and has a footnote."""
    return isnull(value) & isnotnull(footnote)


def measure_key() -> Column:
    """Build the `quality_measure_key` surrogate key from the provider, measure and vintage."""
    return surrogate_key(*MEASURE_KEY_PARTS).alias("quality_measure_key")


def int_quality_measures(*staged: DataFrame) -> DataFrame:
    """Union the staged measure sources, and add a surrogate key and the suppression flag."""
    measures = union_by_name(staged)
    period_idx = measures.columns.index("measurement_start")
    return measures.select(
        measure_key(),
        *measures.columns[:period_idx],
        flag_suppressed("score", "footnote_code").alias("is_suppressed"),
        *measures.columns[period_idx:],
    )


def int_provider_costs(charges: DataFrame) -> DataFrame:
    """Aggregate charges by provider and year, weighted by discharges. Supports batch and streaming input.

    Source amounts are averages per discharge, so they are converted back to totals before aggregation.
    The unweighted average is kept only to show its bias.
    """
    totals_df = charges.groupBy("provider_ccn", "release_year").agg(
        # The set is bounded by the number of DRG codes, and is partially aggregated before the shuffle.
        size(collect_set("drg_code")).cast("bigint").alias("drg_count"),
        F.sum("discharges").alias("total_discharges"),
        weighted_total("avg_submitted_charge", "discharges").alias(
            "total_submitted_charges"
        ),
        weighted_total("avg_medicare_payment", "discharges").alias(
            "total_medicare_payment"
        ),
        weighted_total("avg_total_payment", "discharges").alias("total_payment"),
        avg("avg_submitted_charge").alias("unweighted_avg_charge"),
    )
    discharges, submitted_charges, medicare_payment = map(
        col, ["total_discharges", "total_submitted_charges", "total_medicare_payment"]
    )
    *leading_cols, unweighted_avg_col = totals_df.columns
    return totals_df.select(
        *leading_cols,
        div0(submitted_charges, discharges).alias("weighted_avg_charge"),
        div0(medicare_payment, discharges).alias("weighted_avg_medicare_payment"),
        div0(medicare_payment, submitted_charges).alias("payment_to_charge_ratio"),
        unweighted_avg_col,
    )
