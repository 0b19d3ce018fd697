"""The model registry, and a warehouse that lazily builds models from the raw tables."""

import datetime
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.functions.casts import snapshot_date
from wardlens.operators.conform import union_by_name
from wardlens.plans import intermediate, marts, staging
from wardlens.runtime import run_concurrently, checkpoint_df
from wardlens.sources.raw import (
    RAW_TABLES,
    SNAPSHOT_TABLES,
    RawTable,
    create_empty_raw,
    read_raw,
)
from wardlens.sources.storage import list_partition_values, table_path

# Date format of each partition column. Values in these formats sort chronologically as strings.
LABEL_FORMATS = {
    "vintage": "%Y-%m-%d",
    "vintage_date": "%Y-%m-%d",
    "release_year": "%Y",
}


@dataclass(frozen=True)
class Model:
    """A warehouse model, named after the function that builds it from `inputs`.

    The function receives the input DataFrames, followed by the known partition values of each table in `latest_of`.
    """

    layer: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    latest_of: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return self.build.__name__

    @property
    def materialization(self) -> str:
        return "table" if self.layer == "marts" else "view"


MEASURE_MODELS = (
    "stg_complications_deaths",
    "stg_unplanned_visits",
    "stg_infections",
    "stg_spending_per_patient",
)

# Listed in dependency order.
MODELS = {
    model.name: model
    for model in (
        Model("staging", staging.stg_provider, ("hospital_general_info",)),
        Model("staging", staging.stg_complications_deaths, ("complications_deaths",)),
        Model("staging", staging.stg_unplanned_visits, ("unplanned_visits",)),
        Model("staging", staging.stg_infections, ("infections",)),
        Model("staging", staging.stg_spending_per_patient, ("spending_per_patient",)),
        Model("staging", staging.stg_hcahps, ("hcahps",)),
        Model("staging", staging.stg_footnotes, ("footnote_crosswalk",)),
        Model("staging", staging.stg_inpatient_charges, ("inpatient_charges",)),
        Model("intermediate", intermediate.int_quality_measures, MEASURE_MODELS),
        Model(
            "intermediate", intermediate.int_provider_costs, ("stg_inpatient_charges",)
        ),
        Model(
            "marts",
            marts.dim_provider,
            ("stg_provider",),
            latest_of=("hospital_general_info",),
        ),
        # Partition by `vintage_date` so that partition type inference cannot change `vintage` from a string.
        Model(
            "marts",
            marts.fct_quality,
            ("int_quality_measures", "stg_footnotes"),
            ("vintage_date",),
        ),
        Model(
            "marts",
            marts.mart_cost_vs_quality,
            ("int_provider_costs", "dim_provider", "fct_quality", "stg_hcahps"),
            latest_of=("inpatient_charges", "fct_quality", "hcahps"),
        ),
    )
}


def _matches_date_format(value: str, date_format: str) -> bool:
    try:
        return (
            datetime.datetime.strptime(value, date_format).strftime(date_format)
            == value
        )
    except ValueError:
        return False


class Warehouse(Mapping[str, DataFrame]):
    """A lazy mapping of raw tables and models. Each model is planned on first access and opens only its own inputs."""

    def __init__(self, raw_reader: Callable[[RawTable], DataFrame]) -> None:
        self._open_raw = raw_reader
        self._frames: dict[str, DataFrame] = {}
        self._partitions: dict[str, list[str]] = {}
        self._locks = {name: threading.Lock() for name in (*RAW_TABLES, *MODELS)}

    @classmethod
    def open(cls, spark: SparkSession, raw_dir: str) -> "Warehouse":
        """Create a warehouse backed by the raw tables in `raw_dir`."""
        return cls(lambda table: read_raw(spark, raw_dir, table))

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self._frames:
                self._frames[name] = self._plan(name)
            return self._frames[name]

    def _plan(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self._open_raw(RAW_TABLES[name])
        model = MODELS[name]
        partitions = [self._partitions.get(table, ()) for table in model.latest_of]
        return model.build(*[self[source] for source in model.inputs], *partitions)

    def __setitem__(self, name: str, df: DataFrame) -> None:
        """Override a model with a materialized table, so that downstream models planned later read from it."""
        self._frames[name] = df

    def __contains__(self, name: object) -> bool:
        return name in self._locks

    def __iter__(self) -> Iterator[str]:
        return iter(self._locks)

    def __len__(self) -> int:
        return len(self._locks)

    def note_partitions(self, name: str, base_dir: str, partition_col: str) -> None:
        """Cache a table's partition values from its directory names under `base_dir` to avoid scanning for them.

        A table with a different layout or a malformed partition value is still scanned.
        """
        values = list_partition_values(
            self[name].sparkSession, table_path(base_dir, name), partition_col
        )
        if (
            values
            and partition_col in LABEL_FORMATS
            and all(
                _matches_date_format(value, LABEL_FORMATS[partition_col])
                for value in values
            )
        ):
            self._partitions[name] = sorted(values)

    def require_valid_vintages(
        self, tables: Sequence[RawTable] = SNAPSHOT_TABLES
    ) -> None:
        """Raise if any `vintage` in these raw tables is not a valid date, even in rows that no model reads."""
        if unvalidated_tables := [
            table for table in tables if table.name not in self._partitions
        ]:
            vintages_df = union_by_name(
                self[table.name].select("vintage") for table in unvalidated_tables
            ).distinct()
            vintages_df.agg(F.max(snapshot_date("vintage"))).collect()

    def outcomes(self) -> DataFrame:
        """Return the latest outcome metrics per provider."""
        return marts.provider_outcome_metrics(self["fct_quality"])

    def experience(self) -> DataFrame:
        """Return the latest patient experience metrics per provider."""
        return marts.patient_experience_pivot(self["stg_hcahps"])

    def provider_mart(
        self, outcomes: bool = False, experience: bool = False
    ) -> DataFrame:
        """Build the provider mart with only the requested metrics, computing its inputs concurrently."""
        actions = [
            lambda: marts.build_latest_cohorts(
                self["int_provider_costs"], self["dim_provider"]
            )
        ]
        if outcomes:
            actions.append(lambda: checkpoint_df(self.outcomes()))
        if experience:
            actions.append(lambda: checkpoint_df(self.experience()))
        return marts.join_provider_metrics(
            *run_concurrently(self["inpatient_charges"].sparkSession, *actions)
        )


def infer_model_schema(spark: SparkSession, name: str) -> StructType:
    """Infer a model's schema without reading any table."""
    return Warehouse(lambda table: create_empty_raw(spark, table))[
        name
    ].schema.toNullable()
