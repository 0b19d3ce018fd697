"""The 33 data quality checks declared on the models."""

from collections.abc import Sequence
from dataclasses import replace
from typing import TypeVar

from wardlens.operators.checks import (
    WARN,
    AcceptedRange,
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Unique,
    UniqueCombination,
    UniqueSurrogateKey,
)
from wardlens.plans import staging
from wardlens.plans.intermediate import MEASURE_KEY_PARTS
from wardlens.plans.marts import QUALITY_TIERS, QUARTILES
from wardlens.plans.warehouse import MEASURE_MODELS

CheckType = TypeVar("CheckType", bound=Check)

# The vintages that the checks accept by default.
KNOWN_VINTAGES = ("2023-01-06", "2024-01-31", "2025-02-19", "2026-02-25")

MEASURE_DOMAINS = (
    staging.COMPLICATIONS_DOMAIN,
    staging.VISITS_DOMAIN,
    staging.INFECTIONS_DOMAIN,
    staging.SPENDING_DOMAIN,
)

# The expected grain (unique key) of each staging model. The snapshot label comes last.
GRAINS = {
    "stg_provider": ("provider_ccn", "vintage"),
    **dict.fromkeys(
        [*MEASURE_MODELS, "stg_hcahps"], ("provider_ccn", "measure_id", "vintage")
    ),
    "stg_footnotes": ("footnote_code", "vintage"),
    "stg_inpatient_charges": ("provider_ccn", "drg_code", "release_year"),
}
ENFORCED_GRAINS = (
    "stg_provider",
    "stg_complications_deaths",
    "stg_unplanned_visits",
    "stg_footnotes",
)

REQUIRED_COLUMNS = {
    "stg_provider": ("provider_ccn", "vintage"),
    "stg_complications_deaths": ("provider_ccn", "measure_id"),
    "stg_unplanned_visits": ("provider_ccn", "measure_id"),
    "stg_infections": ("provider_ccn", "measure_id"),
    "stg_spending_per_patient": ("provider_ccn",),
    "stg_hcahps": ("provider_ccn",),
    "stg_footnotes": ("footnote_code",),
    "int_quality_measures": ("provider_ccn", "quality_measure_key"),
    "int_provider_costs": ("provider_ccn",),
    "dim_provider": ("provider_ccn",),
    "fct_quality": ("provider_ccn", "quality_measure_key"),
    "mart_cost_vs_quality": ("provider_ccn",),
}

VINTAGE_CHECK = AcceptedValues("stg_provider", "vintage", KNOWN_VINTAGES)

CHECKS: Sequence[Check] = (
    *[
        NotNull(model, column)
        for model, columns in REQUIRED_COLUMNS.items()
        for column in columns
    ],
    UniqueSurrogateKey(
        "int_quality_measures", "quality_measure_key", MEASURE_KEY_PARTS
    ),
    UniqueSurrogateKey("fct_quality", "quality_measure_key", MEASURE_KEY_PARTS),
    Unique("dim_provider", "provider_ccn"),
    Unique("mart_cost_vs_quality", "provider_ccn"),
    *[UniqueCombination(model, GRAINS[model]) for model in ENFORCED_GRAINS],
    VINTAGE_CHECK,
    AcceptedValues("int_quality_measures", "measure_domain", MEASURE_DOMAINS),
    AcceptedValues("dim_provider", "quality_tier", QUALITY_TIERS),
    AcceptedValues("mart_cost_vs_quality", "charge_quartile", QUARTILES),
    AcceptedRange("stg_provider", "overall_star_rating", 1, 5),
    # Safety-net hospitals can legitimately be paid more than they bill.
    AcceptedRange("int_provider_costs", "payment_to_charge_ratio", 0, 1, severity=WARN),
    # Historical facts can reference providers that are no longer on the roster.
    Relationship(
        "fct_quality", "provider_ccn", "dim_provider", "provider_ccn", severity=WARN
    ),
)


def get_checks_for_vintages(vintages: Sequence[str]) -> list[Check]:
    """Return the declared checks, with `vintages` as the accepted vintages."""
    return [
        replace(check, values=tuple(vintages)) if check is VINTAGE_CHECK else check
        for check in CHECKS
    ]


def get_checks_by_type(check_type: type[CheckType]) -> list[CheckType]:
    """Return the declared checks of the given type."""
    return [check for check in CHECKS if isinstance(check, check_type)]
