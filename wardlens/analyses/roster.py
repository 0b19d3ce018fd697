"""Provider roster analyses: churn, attribute changes and entity resolution across vintages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnull,
    regexp_replace,
    upper,
    when,
)

from wardlens.functions.keys import KEY_WIDTH
from wardlens.operators.graph import group_by_shared_token
from wardlens.operators.history import build_change_feed
from wardlens.operators.joins import as_of_join
from wardlens.operators.snapshots import (
    deduplicate_by_max,
    latest_label,
    filter_latest_snapshot,
    build_timeline,
)

TRACKED_COLUMNS = (
    "provider_name",
    "state",
    "hospital_type",
    "hospital_ownership",
    "emergency_services",
    "overall_star_rating",
)
BLANK_KEY = "0" * KEY_WIDTH
VALID_PHONE_PATTERN = r"^(?!0{10})\d{10}\z"


def deduplicate_roster(roster: DataFrame) -> DataFrame:
    """Deduplicate to one row per provider and vintage, keeping the maximum by the tracked columns."""
    return deduplicate_by_max(roster, ["provider_ccn", "vintage"], TRACKED_COLUMNS)


def roster_change_feed(roster: DataFrame) -> DataFrame:
    """Build a change feed of added, returning and dropped providers and changed attributes per vintage."""
    return build_change_feed(
        deduplicate_roster(roster),
        "provider_ccn",
        "vintage",
        TRACKED_COLUMNS,
        build_timeline(roster, "vintage"),
    )


def facts_with_provider_as_of(facts: DataFrame, roster: DataFrame) -> DataFrame:
    """Join each fact to its provider's latest attributes as of the fact's vintage."""
    versions = deduplicate_roster(roster).selectExpr(
        "provider_ccn",
        "vintage AS roster_vintage",
        "provider_name",
        "hospital_ownership",
        "overall_star_rating",
    )
    scores = facts.select(
        "quality_measure_key", "provider_ccn", "measure_id", "vintage", "score"
    )
    return as_of_join(
        scores, versions, "provider_ccn", at="vintage", valid_from="roster_vintage"
    )


def unmatched_charge_providers(costs: DataFrame, roster: DataFrame) -> DataFrame:
    """Find the latest year's billing providers that the mart drops because they are not in the latest roster.

    The `reason` column is either 'exited' or 'never_listed'.
    """
    last_seen = roster.groupBy("provider_ccn").agg(
        F.max("vintage").alias("last_seen_vintage")
    )
    latest_vintage = latest_label(roster, "vintage")
    return (
        filter_latest_snapshot(costs, "release_year")
        .select("provider_ccn", "total_discharges", "total_submitted_charges")
        .join(last_seen, "provider_ccn", "left")
        .filter(
            isnull("last_seen_vintage") | (col("last_seen_vintage") < latest_vintage)
        )
        .withColumn("reason", expr("nvl2(last_seen_vintage, 'exited', 'never_listed')"))
    )


def facility_identity_groups(roster: DataFrame) -> DataFrame:
    """Group provider keys transitively by shared phone number or address, to distinguish key changes from churn."""
    phone_digits = regexp_replace("phone_number", r"\D", "")
    phone_token = when(phone_digits.rlike(VALID_PHONE_PATTERN), array(phone_digits))
    address_token = when(
        expr("address != '' AND zip_code != ''"), array(upper("address"), "zip_code")
    )
    tokens = roster.filter(col("provider_ccn") != BLANK_KEY).select(
        "provider_ccn", explode(array(phone_token, address_token)).alias("token")
    )
    return group_by_shared_token(tokens, "provider_ccn", "token")
