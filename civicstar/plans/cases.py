"""Questions about single cases: how each one changed, and which reports repeat another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicstar.operators import categories as cats
from civicstar.operators.latest import current_case_state, latest_per_key, version_order
from civicstar.plans import star

STATE = [*star.LABELS, "open_datetime", "case_status", "closed_datetime"]
DAY = 86_400_000_000


def case_history(rows: DataFrame) -> DataFrame:
    """Every state a case was in, with the loads from which and until which it held.

    A case has one version per load, picked before the rows are ordered, so a window holds
    at most as many rows as there are loads. Equal successive versions form one period.
    """
    versions = latest_per_key(rows.where(F.col("case_id").isNotNull()), ["case_id", "load_date"],
                              version_order(with_load_date=False), ["case_id", "load_date", *STATE])
    by_load = Window.partitionBy("case_id").orderBy("load_date")
    state = F.struct(*STATE)
    starts = versions.withColumn("_same", state.eqNullSafe(F.lag(state).over(by_load))).where(~F.col("_same"))
    return starts.select(
        "case_id", F.row_number().over(by_load).cast("bigint").alias("period"), F.col("load_date").alias("valid_from"),
        F.lead("load_date").over(by_load).alias("valid_to"), "case_status", "open_datetime", "closed_datetime",
        *star.LABELS)


def nearby_repeats(rows: DataFrame, seed: DataFrame, metres: int = 100, days: int = 30) -> DataFrame:
    """Cases that repeat a report of the same category, close by and at most ``days`` older.

    Distinct points are matched first, over a grid of four times ``metres`` and spans of ``days``, so that
    points of long ago don't meet. Each point then receives the reports near it of its own span
    and the one before, and one ordered pass counts the earlier ones. So many reports at one
    place are sorted, never paired with each other.
    """
    cases = cats.with_standard_labels(current_case_state(rows, [
        "case_id", *star.LABELS, "open_datetime", "coord_x", "coord_y"]), seed).select(
        "case_id", "subject_name", F.col("std_type_name").alias("type_name"), F.unix_micros("open_datetime").alias("t"),
        F.col("coord_x").alias("x"), F.col("coord_y").alias("y")).dropna()
    cases = cases.where((F.abs("x") < float("inf")) & (F.abs("y") < float("inf")))
    category = ["subject_name", "type_name"]

    def cell(column: str, shift: int = 0):
        # Far-off points share the outermost cells.
        return F.floor(F.greatest(F.least((F.col(column) + shift) / (4 * metres), F.lit(1e15)), F.lit(-1e15)))

    def reached(column: str):
        # A cell is wide, so most points reach one alone. A metre more makes up for rounding.
        return F.explode(F.sequence(cell(column, -metres - 1), cell(column, metres + 1)))

    cases = cases.withColumn("home", F.floor(F.col("t") / (days * DAY)))
    points = cases.select(*category, "x", "y", "home").distinct().withColumns({"cx": cell("x"), "cy": cell("y")})
    centres = points.withColumn("cx", reached("x")).withColumn("cy", reached("y")).select(
        *category, F.col("x").alias("at_x"), F.col("y").alias("at_y"), F.col("home").alias("span"), "cx", "cy",
        F.explode(F.array("home", F.col("home") - 1)).alias("home"))
    dx, dy = F.col("x") - F.col("at_x"), F.col("y") - F.col("at_y")
    near = centres.join(points, [*category, "cx", "cy", "home"]).where(dx * dx + dy * dy <= metres * metres).drop("cx", "cy")

    events = cases.join(near, [*category, "x", "y", "home"])
    place = Window.partitionBy(*category, "at_x", "at_y", "span")
    in_order = place.orderBy("t", "case_id")
    too_old = place.orderBy("t").rangeBetween(Window.unboundedPreceding, -days * DAY - 1)
    counted = events.select(
        "*", (F.row_number().over(in_order) - 1 - F.count("t").over(too_old)).cast("bigint").alias("earlier_reports"),
        F.lag("case_id").over(in_order).alias("previous_case_id"))
    own = (F.col("x") == F.col("at_x")) & (F.col("y") == F.col("at_y")) & (F.col("home") == F.col("span"))
    return counted.where(own & (F.col("earlier_reports") > 0)).select(
        "case_id", *category, "earlier_reports", "previous_case_id")
