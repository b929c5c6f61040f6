"""Route reports: month-over-month change, the monthly pivot, punctuality and the dashboard."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    make_date,
    map_from_entries,
    min_by,
    struct,
    when,
)

from tramlake.functions.dates import MONTH_KEY, is_weekend, year_and_month
from tramlake.functions.measures import (
    DELAY_MEASURES,
    as_double,
    punctuality,
    ratio,
    zero_if_null,
)
from tramlake.operators.frames import union_by_name
from tramlake.operators.joins import lookup
from tramlake.operators.olap import previous_member, aggregate_measures
from tramlake.sources.schemas import RUN_KEY
from tramlake.sources.tables import Sources
from tramlake.storage.workspace import materialize
from tramlake.warehouse.calendar import CALENDAR, Calendar

# The exception_type of a date on which a service runs.
SERVICE_RUNS = 1

DASHBOARD_MEASURES = (*DELAY_MEASURES, "on_time")


def route_month_over_month(
    spark: SparkSession, source_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return monthly delay per route with month-over-month, year-over-year and YTD figures.

    Empty months are included, so comparisons never skip over them.
    """
    cells = (
        Sources(spark, source_dir).call_cells().filter(calendar.holds("service_date"))
    )
    month_start = make_date("year", "month", lit(1))
    # At most one entry per calendar month.
    delay_by_month = map_from_entries(
        collect_list(struct(month_start, "delay_minutes"))
    )
    route_months = (
        aggregate_measures(cells, ["route_id", *MONTH_KEY])
        .groupBy("route_id")
        .agg(delay_by_month.alias("by_month"))
        .withColumn("month_start", explode(calendar.month_starts()))
        .withColumns(year_and_month("month_start"))
        .select(
            "route_id", *MONTH_KEY, F.expr("by_month[month_start] AS delay_minutes")
        )
    )
    delay = col("delay_minutes")
    prev_month_delay = previous_member("delay_minutes", MONTH_KEY, within=["route_id"])
    prev_year_delay = previous_member(
        "delay_minutes", MONTH_KEY, steps=12, within=["route_id"]
    )
    year_to_date = F.sum(delay).over(
        Window.partitionBy("route_id", "year").orderBy("month")
    )
    return route_months.select(
        "route_id",
        *MONTH_KEY,
        as_double("delay_minutes"),
        (delay - prev_month_delay).cast("double").alias("change_minutes"),
        ratio(delay - prev_month_delay, prev_month_delay).alias("change_ratio"),
        (delay - prev_year_delay).cast("double").alias("year_change_minutes"),
        year_to_date.cast("double").alias("year_to_date_delay"),
    )


def kpi_change_by_route(
    spark: SparkSession, source_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Break down the month-over-month change in the delay KPI by route.

    ``from_lateness`` is the rate effect: delay beyond what the route's calls would have accrued at
    its previous average. The remainder, ``from_traffic``, is the volume effect, and covers the whole
    change for a route that opened or closed. Months are compared only if the network ran in both.
    """
    cells = (
        Sources(spark, source_dir).call_cells().filter(calendar.holds("service_date"))
    )
    current_and_shifted = F.expr("""INLINE(ARRAY(
        STRUCT(year, month, operations, delay_minutes AS delay, 0L AS was_run, 0 AS was_delay),
        STRUCT(INT(year + month DIV 12) AS year, month % 12 + 1 AS month, 0L AS operations,
               0 AS delay, operations AS was_run, delay_minutes AS was_delay)))""")
    route_months = aggregate_measures(cells, ["route_id", *MONTH_KEY]).select(
        "route_id", current_and_shifted
    )
    route_months = aggregate_measures(
        route_months,
        [*MONTH_KEY, "route_id"],
        ["operations", "delay", "was_run", "was_delay"],
    )
    change = col("delay") - col("was_delay")
    ran_both_months = (F.sum("operations") > 0) & (F.sum("was_run") > 0)
    network_changes = route_months.groupBy(*MONTH_KEY).agg(
        when(ran_both_months, F.sum(change)).alias("network_change")
    )
    rate_effect = zero_if_null(
        col("delay") - ratio("was_delay", "was_run") * col("operations")
    )
    return route_months.join(network_changes.dropna(), MONTH_KEY).select(
        *MONTH_KEY,
        "route_id",
        change.cast("double").alias("change_minutes"),
        (change - rate_effect).alias("from_traffic"),
        rate_effect.alias("from_lateness"),
        ratio(change, "network_change").alias("share_of_change"),
    )


def route_month_pivot(
    spark: SparkSession, source_dir: str, year: int = 2025
) -> DataFrame:
    """Pivot a year's total working-day delay into a row per known route and a column per month."""
    sources = Sources(spark, source_dir)
    is_weekday_in_year = Calendar.of_year(year).holds("service_date") & ~is_weekend(
        "service_date"
    )
    weekday_cells = sources.call_cells().filter(is_weekday_in_year)
    cells = lookup(weekday_cells, sources.days_off(), ["service_date"], "anti")
    delay = col("delay_minutes")
    columns = {
        f"m{month:02d}": when(col("month") == month, delay) for month in range(1, 13)
    }
    columns["year_total"] = delay
    pivot = aggregate_measures(cells, ["route_id", "month"]).groupBy("route_id")
    pivot = pivot.agg(
        *(F.sum(expr).cast("double").alias(name) for name, expr in columns.items())
    )
    return (
        sources.routes()
        .select("route_id", "route_short_name")
        .join(pivot, "route_id", "left")
    )


def punctuality_by_route(
    spark: SparkSession, source_dir: str, tolerance_minutes: float = 0
) -> DataFrame:
    """Return the fraction of calls delayed by at most the tolerance, per route and year."""
    sources = Sources(spark, source_dir)
    count_cols = ["operations", "measured", "on_time"]
    return (
        aggregate_measures(
            sources.call_cells(tolerance_minutes), ["route_id", "year"], count_cols
        )
        .join(sources.routes(), "route_id", "left")
        .select("route_id", "year", "route_short_name", *count_cols, punctuality())
    )


def scheduled_vs_operated_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare scheduled runs with runs that recorded calls, per route and month.

    Scheduled runs are counted as trips times dates per service, without generating a row per run.
    """
    sources = Sources(spark, source_dir)
    trips = sources.trips().select("trip_id", "route_id", "service_id")
    service_dates = (
        sources.table("calendar_dates")
        .filter(col("exception_type") == SERVICE_RUNS)
        .withColumns(year_and_month("service_date"))
    )
    service_key = ["route_id", "service_id"]
    scheduled = trips.groupBy(*service_key).agg(count("*").alias("scheduled_runs"))
    # A trip has at most one run per day, so trip_id cannot be a hot key in the join.
    runs = sources.calls().select(*RUN_KEY).distinct()
    operated = (
        runs.join(trips, "trip_id")
        .groupBy(*service_key, "service_date")
        .agg(count("*").alias("operated_runs"))
    )
    daily_runs = scheduled.join(service_dates, "service_id").join(
        operated, [*service_key, "service_date"], "left"
    )
    daily_runs = daily_runs.withColumn("operated_runs", zero_if_null("operated_runs"))
    count_cols = ["scheduled_runs", "operated_runs"]
    missing_share = ratio(
        col("scheduled_runs") - col("operated_runs"), "scheduled_runs"
    )
    return (
        aggregate_measures(daily_runs, ["route_id", *MONTH_KEY], count_cols)
        .join(sources.routes(), "route_id", "left")
        .join(sources.table("agency"), "agency_id", "left")
        .select(
            "route_id",
            *MONTH_KEY,
            "agency_name",
            *count_cols,
            missing_share.alias("missing_share"),
        )
    )


def dashboard_figures(
    spark: SparkSession,
    source_dir: str,
    year: int,
    route_id: int | None = None,
    stop_id: int | None = None,
) -> DataFrame:
    """Return a year's twelve monthly dashboard rows, optionally filtered by route and stop."""
    cells = _get_cells_for_year(Sources(spark, source_dir), year)
    return _build_dashboard(cells, year, {"chosen": (route_id, stop_id)}).drop(
        "selection"
    )


def dashboard_report(
    spark: SparkSession, source_dir: str, year: int = 2025
) -> DataFrame:
    """Build the dashboard for a whole year, its busiest route, and that route's busiest stop."""
    calls = _get_cells_for_year(Sources(spark, source_dir), year)
    cells = materialize(
        aggregate_measures(calls, ["month", "route_id", "stop_id"], DASHBOARD_MEASURES)
    )
    stop_sort_key = struct(-col("operations"), "stop_id")
    busiest = (
        aggregate_measures(cells, ["route_id", "stop_id"])
        .groupBy("route_id")
        .agg(
            F.sum("operations").alias("calls"),
            min_by("stop_id", stop_sort_key).alias("stop_id"),
        )
        .orderBy(desc("calls"), "route_id")
        .first()
    )
    route_id, stop_id = (busiest.route_id, busiest.stop_id) if busiest else (None, None)
    selections = {
        "year": (None, None),
        "route": (route_id, None),
        "route_stop": (route_id, stop_id),
    }
    return _build_dashboard(cells, year, selections)


def _get_cells_for_year(sources: Sources, year: int) -> DataFrame:
    return sources.call_cells().filter(Calendar.of_year(year).holds("service_date"))


def _build_dashboard(
    cells: DataFrame, year: int, selections: Mapping[str, tuple[int | None, int | None]]
) -> DataFrame:
    months = Calendar.of_year(year).months(cells.sparkSession)
    selection_dfs, member_dfs = [], []
    for selection, (route_id, stop_id) in selections.items():
        filters = {"route_id": route_id, "stop_id": stop_id}
        labels = {name: lit(value).cast("bigint") for name, value in filters.items()}
        labels["selection"] = lit(selection)
        filtered_cells = cells
        for name, value in filters.items():
            if value is not None:
                filtered_cells = filtered_cells.filter(col(name) == value)
        selection_dfs.append(filtered_cells.withColumns(labels))
        member_dfs.append(months.withColumns(labels))
    group_cols = ["selection", "month", "route_id", "stop_id"]
    totals = aggregate_measures(
        union_by_name(selection_dfs),
        group_cols,
        DASHBOARD_MEASURES,
        union_by_name(member_dfs),
    )
    return totals.select(
        *group_cols, "operations", as_double("delay_minutes"), punctuality()
    )
