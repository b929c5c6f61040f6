"""Malfunction and repair metrics. Each report is deduplicated to its latest revision."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    lead,
    lit,
    when,
)

from tramlake.functions import bucket_start
from tramlake.functions.dates import MONTH_KEY, year_and_month
from tramlake.functions.measures import (
    DELAY_MEASURES,
    MALFUNCTION_GOAL,
    as_double,
    average_delay,
    ratio,
    zero_if_null,
)
from tramlake.operators.frames import union_by_name
from tramlake.operators.history import EFFECTIVE, EXPIRATION, join_effective_version
from tramlake.operators.joins import lookup
from tramlake.operators.olap import sums, aggregate_measures, with_kpi, with_share
from tramlake.sources.schemas import CALL_KEY
from tramlake.sources.tables import Sources
from tramlake.storage.workspace import materialize
from tramlake.warehouse.calendar import CALENDAR, Calendar
from tramlake.warehouse.depot_files import (
    MALFUNCTION_LOADER,
    TRAM_LOADER,
    with_malfunction_id,
    with_tram_id,
)


def on_site_repair_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly on-site share (ignoring null flags) and mean on- and off-site repair times."""
    on_site = col("is_on_site_repair")
    repair_minutes = col("repair_duration_minutes")
    reports = (
        Sources(spark, source_dir).reports().withColumns(year_and_month("reported_at"))
    )
    return reports.groupBy(*MONTH_KEY).agg(
        count("*").alias("reports"),
        count(on_site).alias("decided"),
        count_if(on_site).alias("on_site"),
        ratio(count_if(on_site), count(on_site)).alias("on_site_share"),
        avg(when(on_site, repair_minutes)).alias("mean_on_site_minutes"),
        avg(when(~on_site, repair_minutes)).alias("mean_off_site_minutes"),
    )


def malfunction_kpi_by_month(
    spark: SparkSession,
    source_dir: str,
    goal_factor: Decimal = MALFUNCTION_GOAL,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Compare each month's report count with its month-over-month reduction goal."""
    cells = (
        Sources(spark, source_dir)
        .reports()
        .selectExpr("DATE(reported_at) AS reported_on", "1 AS reports")
        .filter(calendar.holds("reported_on"))
        .withColumns(year_and_month("reported_on"))
    )
    monthly_counts = aggregate_measures(
        cells, MONTH_KEY, ["reports"], calendar.months(spark)
    )
    return with_kpi(monthly_counts, "reports", MONTH_KEY, goal_factor)


def malfunction_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate report count, delay caused and repair time by route and malfunction type.

    The route is null if a report matches no call; the type is null if it has no catalogue entry.
    """
    sources = Sources(spark, source_dir)
    catalogue = with_malfunction_id(MALFUNCTION_LOADER.members(sources))
    catalogue = catalogue.select("malfunction_id", "malfunction_type")
    duration_cols = ["delay_caused_minutes", "repair_duration_minutes"]
    measures = ["reports", *duration_cols]
    reports = lookup(sources.reports(), catalogue, ["malfunction_id"]).withColumns(
        {"reports": lit(1), **{name: zero_if_null(name) for name in duration_cols}}
    )
    # Pre-aggregate to avoid join skew: the many reports with no call key would land in one task.
    per_call = aggregate_measures(reports, [*CALL_KEY, "malfunction_type"], measures)
    reported_call_keys = (
        sources.table("malfunction_reports").select(*CALL_KEY).distinct()
    )
    call_routes = (
        sources.calls()
        .select(*CALL_KEY, "route_id")
        .join(reported_call_keys, CALL_KEY, "semi")
    )
    cells = aggregate_measures(
        per_call.join(call_routes, CALL_KEY, "left"),
        ["route_id", "malfunction_type"],
        measures,
    )
    cells = materialize(
        cells.withColumn("delay_caused_minutes", as_double("delay_caused_minutes"))
    )
    route_shares = with_share(cells, "reports", "share_of_route", within=["route_id"])
    return with_share(route_shares, "reports", "share_of_all", of=cells)


def fleet_reliability_by_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return tram count, delay and reports per 1,000 calls by model and production decade."""
    sources = Sources(spark, source_dir)
    events = [
        sources.call_cells().select("tram_id", *DELAY_MEASURES),
        sources.reports().selectExpr("tram_id", "1 AS reports"),
    ]
    per_tram = aggregate_measures(
        union_by_name(events), ["tram_id"], [*DELAY_MEASURES, "reports"]
    )
    decade = expr("INT(production_year DIV 10 * 10) AS production_decade")
    return (
        with_tram_id(TRAM_LOADER.members(sources))
        .join(per_tram, "tram_id", "left")
        .fillna(0, ["operations", "reports"])
        .groupBy("model", decade)
        .agg(
            count("*").alias("trams"), *sums(["operations", "reports", "delay_minutes"])
        )
        .withColumn("average_delay", average_delay())
        .withColumn("reports_per_1000", ratio(col("reports") * 1000, "operations"))
        .drop("delay_minutes")
    )


def malfunctions_by_service_age(
    spark: SparkSession, source_dir: str, step_days: int = 90
) -> DataFrame:
    """Return reports per 1,000 calls, bucketed by days since the tram was last serviced.

    Service history comes from all deliveries of the fleet files. Calls and reports that predate
    a tram's first known service, or reference an unknown tram, are grouped under a null age.
    """
    sources = Sources(spark, source_dir)
    next_service = lead(EFFECTIVE).over(
        Window.partitionBy("tram_id").orderBy(EFFECTIVE)
    )
    service_history = (
        with_tram_id(TRAM_LOADER.delivered(sources))
        .select("tram_id", col("last_service_date").alias(EFFECTIVE))
        .dropna()
        .distinct()
        .withColumn(EXPIRATION, next_service)
    )
    events = [
        sources.calls().selectExpr("tram_id", "service_date AS day", "1 AS operations"),
        sources.reports().selectExpr(
            "tram_id", "DATE(reported_at) AS day", "1 AS reports"
        ),
    ]
    count_cols = ["operations", "reports"]
    tram_days = aggregate_measures(
        union_by_name(events), ["tram_id", "day"], count_cols
    ).fillna(0, count_cols)
    age_bucket = bucket_start(datediff("day", EFFECTIVE), step_days)
    return (
        join_effective_version(tram_days, service_history, "tram_id", "day")
        .groupBy(age_bucket.alias("days_since_service"))
        .agg(count_distinct("tram_id").alias("trams"), *sums(count_cols))
        .withColumn("reports_per_1000", ratio(col("reports") * 1000, "operations"))
    )
