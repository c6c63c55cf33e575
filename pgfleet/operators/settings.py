"""Server parameter reports: display, overrides, changes and fleet drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pgfleet.functions.expressions import display_setting
from pgfleet.operators.series import previous_points
from pgfleet.schemas import K


def db_settings(settings: DataFrame, ordered: bool = False) -> DataFrame:
    """Parameters with values in human display units (sorted by name with ``ordered``)."""
    out = settings.select(
        *K, "name", display_setting("setting", "unit").alias("setting"), "context", "source", "sourcefile", "sourceline"
    )
    return out.orderBy(*K, "name") if ordered else out


def raw_settings(settings: DataFrame) -> DataFrame:
    """Parameters exactly as delivered."""
    return settings.select(*K, "name", "setting", "unit", "vartype", "context")


def changed_settings(settings: DataFrame) -> DataFrame:
    """Parameters whose configured value differs from the built-in default."""
    s = settings.filter(F.col("boot_val").isNotNull() & F.col("reset_val").isNotNull() & (F.col("boot_val") != F.col("reset_val")))
    return s.select(*K, "name", "setting", "boot_val", "unit", "vartype", "context", "source", "sourcefile", "sourceline")


def session_overrides(settings: DataFrame) -> DataFrame:
    """User-level parameters whose current value differs from their reset value."""
    s = settings.filter(
        (F.col("context") == F.lit("user"))
        & F.col("setting").isNotNull()
        & F.col("reset_val").isNotNull()
        & (F.col("setting") != F.col("reset_val"))
    )
    return s.select(*K, "name", "setting", "reset_val", "unit", "vartype", "context", "source")


def _differs(a: str, b: str) -> Column:
    return ~F.col(a).eqNullSafe(F.col(b))


def settings_changes(settings: DataFrame) -> DataFrame:
    """Every change of a parameter between successive settings snapshots of a server.

    The preceding row of each (server, parameter) is found per UTC day with
    a carry across days, so no task holds a parameter's whole history.
    """
    point = F.struct(F.col("snapshot_ts").alias("t"), F.col("setting").alias("s"), F.col("reset_val").alias("r"))
    s = previous_points(
        settings.select("instance_id", "name", "snapshot_ts", "setting", "reset_val", "source"),
        ["instance_id", "name"],
        "snapshot_ts",
        {"p": point},
    )
    s = s.select(
        "*",
        F.col("p__prev.t").alias("previous_ts"),
        F.col("p__prev.s").alias("old_setting"),
        F.col("p__prev.r").alias("old_reset_val"),
    )
    s = s.filter(F.col("previous_ts").isNotNull() & (_differs("setting", "old_setting") | _differs("reset_val", "old_reset_val")))
    return s.select(
        "instance_id",
        "name",
        "previous_ts",
        F.col("snapshot_ts").alias("changed_ts"),
        "old_setting",
        F.col("setting").alias("new_setting"),
        "old_reset_val",
        F.col("reset_val").alias("new_reset_val"),
        F.col("source").alias("new_source"),
    )


def configuration_changes(settings: DataFrame) -> DataFrame:
    """Each moment at which a server's configured values changed, with the names of the parameters.

    A session's own override changes ``setting`` alone and does not count.
    """
    changed = settings_changes(settings).filter(_differs("old_reset_val", "new_reset_val"))
    return changed.groupBy("instance_id", "changed_ts").agg(
        F.min("previous_ts").alias("previous_ts"), F.array_sort(F.collect_set("name")).alias("parameters")
    )


def settings_fleet_drift(settings: DataFrame) -> DataFrame:
    """How far the fleet's configured values of each parameter disagree.

    Uses each server's latest settings snapshot.  The common value is the
    reset value held by most servers, ties to the smallest value in binary
    order with NULL last.
    """
    latest = settings.groupBy("instance_id").agg(F.max("snapshot_ts").alias("snapshot_ts"))
    cur = settings.join(latest, K, "left_semi")
    per_value = cur.groupBy("name", "reset_val").agg(F.countDistinct("instance_id").alias("_c"))
    w = Window.partitionBy("name").orderBy(F.col("_c").desc(), F.col("reset_val").asc_nulls_last())
    top = per_value.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == F.lit(1)).select(
        "name", F.col("reset_val").alias("common_value"), F.col("_c").alias("_common")
    )
    per_name = cur.groupBy("name").agg(
        F.countDistinct("instance_id").alias("n_instances"),
        (F.countDistinct("reset_val") + F.max(F.col("reset_val").isNull().cast("int"))).cast("bigint").alias("n_values"),
    )
    return per_name.join(top, "name").select(
        "name", "n_instances", "n_values", "common_value", (F.col("n_instances") - F.col("_common")).alias("n_differing")
    )
