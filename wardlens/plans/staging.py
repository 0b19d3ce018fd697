"""Staging models: row-level cleaning and type casting of raw strings. They support batch and streaming input.

Duplicate rows are kept because the source files do not indicate which is correct; the data quality checks report them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardlens.functions.casts import snapshot_date
from wardlens.functions.keys import clean_key
from wardlens.operators.conform import (
    conform_to_schema,
    coalesce_column_aliases,
    drop_null_keys,
    filter_positive_counts,
)
from wardlens.operators.snapshots import latest_label

COMPLICATIONS_DOMAIN = "Complications & Deaths"
VISITS_DOMAIN = "Unplanned Visits"
INFECTIONS_DOMAIN = "Healthcare-Associated Infections"
SPENDING_DOMAIN = "Spending"
EXPERIENCE_DOMAIN = "Patient Experience"

_VINTAGE_FIELDS = {"vintage_date": "date", "vintage": "string"}
_MEASURE_FIELDS = dict.fromkeys(
    ["provider_ccn", "measure_id", "measure_name", "measure_domain"], "string"
)
_PERIOD_FIELDS = {"measurement_start": "date", "measurement_end": "date"}

PROVIDER_SCHEMA = {
    "provider_ccn": "string",
    "provider_name": "string",
    "address": "string",
    "city": "string",
    "state": "string",
    "zip_code": "string",
    "county": "string",
    "phone_number": "string",
    "hospital_type": "string",
    "hospital_ownership": "string",
    "emergency_services": "string",
    "overall_star_rating": "bigint",
    **_VINTAGE_FIELDS,
}
MEASURE_SCHEMA = {
    **_MEASURE_FIELDS,
    "score": "double",
    "denominator": "bigint",
    "lower_estimate": "double",
    "higher_estimate": "double",
    "compared_to_national": "string",
    "patients_returned": "bigint",
    "footnote_code": "string",
    **_PERIOD_FIELDS,
    **_VINTAGE_FIELDS,
}
SURVEY_SCHEMA = {
    **_MEASURE_FIELDS,
    "answer_description": "string",
    "answer_percent": "double",
    "linear_mean_value": "double",
    "star_rating": "bigint",
    "completed_surveys": "bigint",
    "response_rate_percent": "double",
    "star_rating_footnote": "string",
    "answer_percent_footnote": "string",
    "completed_surveys_footnote": "string",
    "response_rate_footnote": "string",
    **_PERIOD_FIELDS,
    **_VINTAGE_FIELDS,
}
FOOTNOTE_SCHEMA = {
    "footnote_code": "string",
    "footnote_text": "string",
    **_VINTAGE_FIELDS,
}
CHARGE_SCHEMA = {
    "provider_ccn": "string",
    "drg_code": "string",
    "drg_description": "string",
    "discharges": "bigint",
    "avg_submitted_charge": "double",
    "avg_total_payment": "double",
    "avg_medicare_payment": "double",
    "release_year": "bigint",
}

# Maps each renamed staging column to its raw source column.
SNAPSHOT_COLUMN_MAP = {
    "provider_ccn": "facility_id",
    "provider_name": "facility_name",
    "overall_star_rating": "hospital_overall_rating",
    "patients_returned": "number_of_patients_returned",
    "footnote_code": "footnote",
    "measurement_start": "start_date",
    "measurement_end": "end_date",
    "vintage_date": "vintage",
}
SURVEY_COLUMN_MAP = {
    **SNAPSHOT_COLUMN_MAP,
    "measure_id": "hcahps_measure_id",
    "measure_name": "hcahps_question",
    "answer_description": "hcahps_answer_description",
    "answer_percent": "hcahps_answer_percent",
    "linear_mean_value": "hcahps_linear_mean_value",
    "star_rating": "patient_survey_star_rating",
    "completed_surveys": "number_of_completed_surveys",
    "response_rate_percent": "survey_response_rate_percent",
    "star_rating_footnote": "patient_survey_star_rating_footnote",
    "answer_percent_footnote": "hcahps_answer_percent_footnote",
    "completed_surveys_footnote": "number_of_completed_surveys_footnote",
    "response_rate_footnote": "survey_response_rate_percent_footnote",
}
CHARGE_COLUMN_MAP = {
    "provider_ccn": "rndrng_prvdr_ccn",
    "drg_code": "drg_cd",
    "drg_description": "drg_desc",
    "discharges": "tot_dschrgs",
    "avg_submitted_charge": "avg_submtd_cvrd_chrg",
    "avg_total_payment": "avg_tot_pymt_amt",
    "avg_medicare_payment": "avg_mdcr_pymt_amt",
}

# Roster columns that the publisher renamed between snapshots, old name first.
ROSTER_COLUMN_ALIASES = {
    "city": ("city", "city_town"),
    "county": ("county_name", "county_parish"),
    "phone_number": ("phone_number", "telephone_number"),
}

_COLUMN_PARSERS = {
    "provider_ccn": clean_key,
    "vintage_date": snapshot_date,
    "vintage": col,
}

# The target type of each raw column that is cast leniently (invalid values become null).
RAW_COLUMN_TYPES = {
    column_map.get(name, name): data_type
    for schema, column_map in [
        (PROVIDER_SCHEMA, SNAPSHOT_COLUMN_MAP),
        (MEASURE_SCHEMA, SNAPSHOT_COLUMN_MAP),
        (SURVEY_SCHEMA, SURVEY_COLUMN_MAP),
        (CHARGE_SCHEMA, CHARGE_COLUMN_MAP),
    ]
    for name, data_type in schema.items()
    if data_type != "string" and name not in _COLUMN_PARSERS
}


def filter_latest_vintage(df: DataFrame, partitions: Sequence[str] = ()) -> DataFrame:
    """Filter a model to its latest vintage. Every label is parsed as a date, so a malformed one fails the job.

    Raw tables are partitioned by `vintage` and the stored facts by `vintage_date`, so filter on both for pruning.
    """
    latest_date = latest_label(df, "vintage_date", partitions)
    return df.filter(
        (col("vintage") == latest_date.cast("string"))
        & (col("vintage_date") == latest_date)
    )


def _stage_table(
    raw: DataFrame,
    schema: Mapping[str, str],
    sources: Mapping[str, str],
    **constants: str | None
) -> DataFrame:
    return conform_to_schema(
        raw, schema, sources=sources, readers=_COLUMN_PARSERS, constants=constants
    )


def _stage_measures(raw: DataFrame, domain: str, *null_cols: str) -> DataFrame:
    valid_df = drop_null_keys(raw, "facility_id", "measure_id")
    return _stage_table(
        valid_df,
        MEASURE_SCHEMA,
        SNAPSHOT_COLUMN_MAP,
        measure_domain=domain,
        **dict.fromkeys(null_cols)
    )


_RATE_DETAIL_COLUMNS = (
    "denominator",
    "lower_estimate",
    "higher_estimate",
    "patients_returned",
)


def stg_provider(raw: DataFrame) -> DataFrame:
    """Stage the roster per provider and vintage, coalescing columns that were renamed between snapshots."""
    coalesced_df = coalesce_column_aliases(
        drop_null_keys(raw, "facility_id"), ROSTER_COLUMN_ALIASES
    )
    return _stage_table(coalesced_df, PROVIDER_SCHEMA, SNAPSHOT_COLUMN_MAP)


def stg_complications_deaths(raw: DataFrame) -> DataFrame:
    """Conform death and complication rates to the shared measure schema."""
    return _stage_measures(raw, COMPLICATIONS_DOMAIN, "patients_returned")


def stg_unplanned_visits(raw: DataFrame) -> DataFrame:
    """Conform readmission and return rates to the shared measure schema."""
    return _stage_measures(raw, VISITS_DOMAIN)


def stg_infections(raw: DataFrame) -> DataFrame:
    """Conform infection ratios to the shared measure schema."""
    return _stage_measures(raw, INFECTIONS_DOMAIN, *_RATE_DETAIL_COLUMNS)


def stg_spending_per_patient(raw: DataFrame) -> DataFrame:
    """Conform spending ratios to the shared measure schema."""
    return _stage_measures(
        raw, SPENDING_DOMAIN, *_RATE_DETAIL_COLUMNS, "compared_to_national"
    )


def stg_hcahps(raw: DataFrame) -> DataFrame:
    """Stage the patient survey. Its five value and four footnote columns do not fit the shared measure schema."""
    valid_df = drop_null_keys(raw, "facility_id", "hcahps_measure_id")
    return _stage_table(
        valid_df, SURVEY_SCHEMA, SURVEY_COLUMN_MAP, measure_domain=EXPERIENCE_DOMAIN
    )


def stg_footnotes(raw: DataFrame) -> DataFrame:
    """Stage the distinct footnote texts per code and vintage, since a code's meaning can change over time."""
    return _stage_table(
        drop_null_keys(raw, "footnote"), FOOTNOTE_SCHEMA, SNAPSHOT_COLUMN_MAP
    ).distinct()


def stg_inpatient_charges(raw: DataFrame) -> DataFrame:
    """Stage charges per provider, DRG and year. Rows without discharges have no weight and are dropped."""
    valid_df = filter_positive_counts(
        drop_null_keys(raw, "rndrng_prvdr_ccn"), "tot_dschrgs"
    )
    return _stage_table(valid_df, CHARGE_SCHEMA, CHARGE_COLUMN_MAP)
