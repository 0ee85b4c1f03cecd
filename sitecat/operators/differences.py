"""Diff two snapshots of the sites or of the map records. Comparisons are null-safe, and NaN equals NaN."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.algorithms.joins import skew_safe_join, last_per_key
from sitecat.operators.records import shift_display_columns
from sitecat.sources.schemas import DOUBLE, FACILITIES

RECORD_FIELDS = (
    "facility_id",
    "nombre_correcto",
    "ciudad",
    "direccion",
    "latitud_corregida",
    "longitud_corregida",
)
_NAME_COLUMN = "nombre_original"


def diff_snapshots(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return ``outcome`` and ``changed_columns`` for each id in either snapshot.

    Incoming rows are deduplicated by id, keeping the latest.
    """
    value_columns = sorted(set(FACILITIES.columns) - {"id"})
    double_columns = [
        field.name for field in FACILITIES.schema if field.dataType == DOUBLE
    ]
    latest = last_per_key(
        incoming.dropna(subset="id"), "id", ["fetched_at", "response_id", "record_no"]
    )
    snapshots = [
        df.withColumns({name: F.nanvl(name, F.lit(None)) for name in double_columns})
        for df in (stored, latest)
    ]
    compared = _join_before_after(*snapshots, ["id"], value_columns).withColumn(
        "changed_columns", _changed_column_names(value_columns)
    )
    outcome = (
        _change_type("new", "missing")
        .when(F.size("changed_columns") > 0, "changed")
        .otherwise("same")
    )
    return compared.select("id", outcome.alias("outcome"), "changed_columns")


def diff_records(
    before: tuple[DataFrame, DataFrame], after: tuple[DataFrame, DataFrame]
) -> DataFrame:
    """Return the records added, removed or changed between two (combined corrections, available shifts) states."""
    old, new = F.col("before"), F.col("after")
    shift_conditions = {
        "shifts_added": old.isNull(),
        "shifts_removed": new.isNull(),
        "shifts_edited": old != new,
    }
    shift_pairs = _join_before_after(
        _listed_shifts(*before), _listed_shifts(*after), [_NAME_COLUMN, "id"], ["entry"]
    )
    count_exprs = [
        F.count_if(condition).alias(name)
        for name, condition in shift_conditions.items()
    ]
    shift_counts = shift_pairs.groupBy(F.col(_NAME_COLUMN).alias("owner")).agg(
        *count_exprs
    )
    record_pairs = _join_before_after(
        before[0], after[0], [_NAME_COLUMN], RECORD_FIELDS
    )
    joined = record_pairs.join(
        shift_counts, F.col(_NAME_COLUMN).eqNullSafe(F.col("owner")), "left"
    ).fillna(0, list(shift_conditions))
    is_changed = (F.size(_changed_column_names(RECORD_FIELDS)) > 0) | (
        F.greatest(*shift_conditions) > 0
    )
    return joined.select(
        _NAME_COLUMN,
        _change_type("added", "removed").when(is_changed, "changed").alias("change"),
        F.coalesce(new, old)["facility_id"].alias("facility_id"),
        _changed_column_names(RECORD_FIELDS).alias("changed_fields"),
        *shift_conditions,
    ).dropna(subset="change")


def _listed_shifts(combined: DataFrame, available_shifts: DataFrame) -> DataFrame:
    joined = skew_safe_join(
        available_shifts,
        combined.select(_NAME_COLUMN, "facility_id"),
        "facility_id",
        "inner",
    )
    return joined.select(
        _NAME_COLUMN, "id", F.struct(*shift_display_columns()).alias("entry")
    )


def _join_before_after(
    before: DataFrame, after: DataFrame, keys: list[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return one row per key in either input, with values in ``before`` and ``after`` structs (null if absent)."""
    before_rows = before.select(*keys, F.struct(*value_columns).alias("before"))
    after_rows = after.select(*keys, F.struct(*value_columns).alias("after"))
    unioned = before_rows.unionByName(after_rows, allowMissingColumns=True)
    return unioned.groupBy(*keys).agg(
        *[F.max(side).alias(side) for side in ("before", "after")]
    )


def _changed_column_names(columns: Sequence[str]) -> Column:
    old, new = F.col("before"), F.col("after")
    in_both = old.isNotNull() & new.isNotNull()
    return F.array_compact(
        F.array(
            *[
                F.when(in_both & ~old[name].eqNullSafe(new[name]), name)
                for name in columns
            ]
        )
    )


def _change_type(added_label: str, removed_label: str) -> Column:
    return F.when(F.col("before").isNull(), added_label).when(
        F.col("after").isNull(), removed_label
    )
