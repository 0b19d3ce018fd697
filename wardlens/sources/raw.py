"""Definitions and readers for the eight raw tables. All columns are strings; a label column identifies the snapshot."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from wardlens.runtime import create_local_df, map_concurrently
from wardlens.sources.storage import read_table, table_path

# Published file name of each snapshot table.
FILE_NAMES = {
    "hospital_general_info": "Hospital_General_Information.csv",
    "complications_deaths": "Complications_and_Deaths-Hospital.csv",
    "unplanned_visits": "Unplanned_Hospital_Visits-Hospital.csv",
    "infections": "Healthcare_Associated_Infections-Hospital.csv",
    "spending_per_patient": "Medicare_Hospital_Spending_Per_Patient-Hospital.csv",
    "hcahps": "HCAHPS-Hospital.csv",
    "footnote_crosswalk": "Footnote_Crosswalk.csv",
}


@dataclass(frozen=True)
class RawTable:
    """A raw table and the columns that models read from it. The stored table may have extra or missing columns."""

    name: str
    columns: tuple[str, ...]
    key: str = "facility_id"
    measure: str | None = None
    label: str = "vintage"

    @property
    def file_name(self) -> str:
        return FILE_NAMES[self.name]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, StringType()) for name in (*self.columns, self.label)]
        )


def _define_measure_table(name: str, *extra_columns: str) -> RawTable:
    columns = (
        "facility_id",
        "measure_id",
        "measure_name",
        "score",
        *extra_columns,
        "footnote",
        "start_date",
        "end_date",
    )
    return RawTable(name, columns, measure="measure_id")


_RATE_COLUMNS = (
    "denominator",
    "lower_estimate",
    "higher_estimate",
    "compared_to_national",
)

ROSTER = RawTable(
    "hospital_general_info",
    (
        "facility_id",
        "facility_name",
        "address",
        "city",
        "city_town",
        "state",
        "zip_code",
        "county_name",
        "county_parish",
        "phone_number",
        "telephone_number",
        "hospital_type",
        "hospital_ownership",
        "emergency_services",
        "hospital_overall_rating",
    ),
)
COMPLICATIONS = _define_measure_table("complications_deaths", *_RATE_COLUMNS)
VISITS = _define_measure_table(
    "unplanned_visits", *_RATE_COLUMNS, "number_of_patients_returned"
)
INFECTIONS = _define_measure_table("infections", "compared_to_national")
SPENDING = _define_measure_table("spending_per_patient")
SURVEY = RawTable(
    "hcahps",
    (
        "facility_id",
        "hcahps_measure_id",
        "hcahps_question",
        "hcahps_answer_description",
        "hcahps_answer_percent",
        "hcahps_linear_mean_value",
        "patient_survey_star_rating",
        "number_of_completed_surveys",
        "survey_response_rate_percent",
        "patient_survey_star_rating_footnote",
        "hcahps_answer_percent_footnote",
        "number_of_completed_surveys_footnote",
        "survey_response_rate_percent_footnote",
        "start_date",
        "end_date",
    ),
    measure="hcahps_measure_id",
)
FOOTNOTES = RawTable(
    "footnote_crosswalk", ("footnote", "footnote_text"), key="footnote"
)
CHARGES = RawTable(
    "inpatient_charges",
    (
        "rndrng_prvdr_ccn",
        "drg_cd",
        "drg_desc",
        "tot_dschrgs",
        "avg_submtd_cvrd_chrg",
        "avg_tot_pymt_amt",
        "avg_mdcr_pymt_amt",
    ),
    key="rndrng_prvdr_ccn",
    label="release_year",
)

MEASURE_TABLES = (COMPLICATIONS, VISITS, INFECTIONS, SPENDING)
SNAPSHOT_TABLES = (ROSTER, *MEASURE_TABLES, SURVEY, FOOTNOTES)
PROVIDER_TABLES = (ROSTER, *MEASURE_TABLES, SURVEY, CHARGES)
RAW_TABLES = {table.name: table for table in (*SNAPSHOT_TABLES, CHARGES)}


def read_raw(spark: SparkSession, raw_dir: str, table: RawTable) -> DataFrame:
    """Read a raw table with its declared schema. Columns missing from every source file are null."""
    return read_table(spark, table_path(raw_dir, table.name), table.schema)


def read_raw_all_columns(
    spark: SparkSession, raw_dir: str, table: RawTable
) -> DataFrame:
    """Read a raw table with all of its source columns, including those that no model uses."""
    path = table_path(raw_dir, table.name)
    stored_columns = spark.read.parquet(path, mergeSchema=True).columns
    source_columns = tuple(
        name
        for name in stored_columns
        if name.lower() != table.label and not name.startswith("_")
    )
    return read_table(spark, path, replace(table, columns=source_columns).schema)


def read_all_raw_tables(spark: SparkSession, raw_dir: str) -> dict[RawTable, DataFrame]:
    """Read every raw table with all of its source columns."""
    return map_concurrently(
        spark,
        lambda table: read_raw_all_columns(spark, raw_dir, table),
        RAW_TABLES.values(),
    )


def select_declared_columns(df: DataFrame, table: RawTable) -> DataFrame:
    """Select the table's declared columns with lowercase names, filling missing columns with null."""
    existing_columns = {name.lower() for name in df.columns}
    return df.selectExpr(
        *[
            f"{name if name in existing_columns else 'string(NULL)'} AS {name}"
            for name in table.schema.names
        ]
    )


def create_empty_raw(spark: SparkSession, table: RawTable) -> DataFrame:
    """Create an empty DataFrame with the raw table's schema."""
    return create_local_df(spark, [], table.schema)
