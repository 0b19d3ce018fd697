"""Change detection between snapshots, as a change feed or an SCD Type 2 history.

Both expect snapshots with one row per key and label.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lag, lead, lit, struct

from wardlens.operators.snapshots import shift_label


def build_change_feed(
    df: DataFrame, key: str, label: str, tracked_cols: Sequence[str], labels: Column
) -> DataFrame:
    """Return one row per added, returned or dropped key, and one per changed value in `tracked_cols`.

    `labels` lists the snapshot labels in order. Each change takes the label of the later of the two snapshots compared.
    """
    key_window = Window.partitionBy(key).orderBy(label)
    comparison_df = df.select(
        key,
        col(label).alias("this_label"),
        shift_label(labels, label, -1).alias("label_before"),
        shift_label(labels, label, 1).alias("label_after"),
        lag(label).over(key_window).alias("seen_before"),
        lead(label).over(key_window).alias("seen_after"),
        lag(struct(*tracked_cols)).over(key_window).alias("old"),
        struct(*tracked_cols).alias("new"),
    )

    def build_event(
        condition: str,
        event_type: str,
        label_col: str = "this_label",
        column: str | None = None,
    ) -> Column:
        field_exprs = (
            [f"'{column}'", f"old.`{column}`", f"new.`{column}`"]
            if column
            else ["NULL"] * 3
        )
        name, old, new = (f"CAST({expr} AS string)" for expr in field_exprs)
        return F.expr(
            f"""IF({condition}, named_struct('{label}', {label_col}, 'change_type', '{event_type}',
                                        'column_name', {name}, 'old_value', {old}, 'new_value', {new}), NULL)"""
        )

    events = array(
        build_event("label_before IS NOT NULL AND seen_before IS NULL", "added"),
        build_event("seen_before < label_before", "returned"),
        build_event(
            "NOT seen_after <=> label_after", "dropped", label_col="label_after"
        ),
        *[
            build_event(
                f"seen_before = label_before AND NOT old.`{name}` <=> new.`{name}`",
                "changed",
                column=name,
            )
            for name in tracked_cols
        ],
    )
    return comparison_df.select(key, inline(events)).filter("change_type IS NOT NULL")


def compute_scd2_changes(
    history: DataFrame,
    snapshot: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    as_of: datetime.date,
) -> DataFrame:
    """Return the SCD Type 2 rows to upsert for the `as_of` snapshot, keyed by `key` and `valid_from`.

    A current version is closed if its key is missing from the snapshot or its values changed. New, returning and
    changed keys open a new version. Unchanged keys produce no rows, so the output scales with the number of changes.
    """
    current = history.filter("is_current").select(
        key, "valid_from", struct(*tracked_cols).alias("old")
    )
    incoming = snapshot.select(key, struct(*tracked_cols).alias("new"))

    def build_version(values_col: str, valid_from: Column, valid_to: Column) -> Column:
        return struct(
            valid_from.alias("valid_from"),
            valid_to.alias("valid_to"),
            col(values_col).alias("values"),
        )

    closed_version = build_version("old", col("valid_from"), lit(as_of))
    new_version = build_version("new", lit(as_of), lit(None).cast("date"))
    return (
        current.join(incoming, key, "full")
        .filter("NOT old <=> new")
        .select(key, inline(array(closed_version, new_version)))
        .filter("values IS NOT NULL")
        .selectExpr(
            f"`{key}`",
            "valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
            "values.*",
        )
    )
