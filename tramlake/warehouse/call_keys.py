"""Resolve dimension keys for stop calls and identify calls with missing keys."""

from __future__ import annotations

from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    expr,
    isnull,
    struct,
    when,
    xxhash64,
)

from tramlake.functions.clock import clock_seconds, minute_of_day
from tramlake.functions.text import empty_to_null
from tramlake.operators.constraints import REASON_COLUMN
from tramlake.operators.history import EFFECTIVE, EXPIRATION, join_effective_version
from tramlake.operators.joins import fits_broadcast, lookup, sift, bloom_filter_or
from tramlake.operators.merge import any_null
from tramlake.operators.partitions import row_hash
from tramlake.sources.schemas import RUN_KEY
from tramlake.storage.store import Store
from tramlake.storage.workspace import materialize
from tramlake.warehouse.lanes import CallBuckets
from tramlake.warehouse.schema import (
    DATE_DIM,
    DRIVER_DIM,
    ROUTE_DIM,
    STOP_DIM,
    TRAM_DIM,
    TRIP_DIM,
)

# Foreign keys required to load a call into the fact table, mapped to their missing-key flags.
REQUIRED_KEYS = {
    "id_trip": "no_trip",
    "id_route": "no_route",
    "id_stop": "no_stop",
    "id_tram": "no_tram",
    "id_driver": "no_driver",
    "id_date": "no_date",
    "id_time": "no_time",
}

# A duty is the part of a run operated by one crew (a tram and its driver).
DUTY_COLUMNS = [*RUN_KEY, "crew"]
DUTY_DIMENSION_KEYS = ["id_trip", "id_tram", "id_driver"]
SMALL_DIMENSION_KEYS = [key for key in REQUIRED_KEYS if key not in DUTY_DIMENSION_KEYS]

# Columns that vary between calls in the same run.
PER_CALL_COLUMNS = ["stop_sequence", "id_stop", "delay_minutes", "arrival"]


class CallKeys:
    """Calls with their required dimension keys, which are null where the lookup finds no match.

    The trip, tram and driver dimensions grow with the network. While they are small enough, they
    are broadcast-joined directly to the calls. Otherwise their keys are resolved once per duty and
    joined back to the calls, which takes one join instead of three and uses a skew-free join key.
    """

    def __init__(self, calls: DataFrame, store: Store) -> None:
        self._source_columns = calls.columns
        self._duties = None
        self._calls = _with_small_dimension_keys(calls, store)
        duty_dimensions = [
            store.read(TRIP_DIM.name).selectExpr("id_trip AS trip_id", "id_trip"),
            store.read(TRAM_DIM.name).selectExpr(
                "STRING(id_tram) AS tram_id", "id_tram"
            ),
            store.read(DRIVER_DIM.name).select(
                "driver_pesel", EFFECTIVE, EXPIRATION, "id_driver"
            ),
        ]
        if all(map(fits_broadcast, duty_dimensions)):
            self._calls = _with_duty_dimension_keys(self._calls, *duty_dimensions)
        else:
            duties = _with_duty_dimension_keys(self._by_duty(), *duty_dimensions)
            self._duties = materialize(
                duties.select(
                    *RUN_KEY, _crew_struct(), *DUTY_DIMENSION_KEYS, "calls_hash"
                )
            )
            self._calls = self._calls.select("*", _crew_struct())

    def checksums(self) -> DataFrame:
        """Return each duty's run key and a 64-bit ``checksum`` of its calls and their keys."""
        duties = (
            self._by_duty(*DUTY_DIMENSION_KEYS)
            if self._duties is None
            else self._duties
        )
        return duties.select(
            *RUN_KEY, row_hash(["calls_hash", *DUTY_DIMENSION_KEYS]).alias("checksum")
        )

    def sifted(self, runs: DataFrame) -> CallKeys:
        """Return a copy with the calls prefiltered by ``runs`` using ``sift``."""
        filtered = copy(self)
        filtered._calls = sift(self._calls, runs, RUN_KEY)
        if self._duties is not None:
            filtered._duties = sift(self._duties, runs, RUN_KEY)
        return filtered

    def in_lanes(self, buckets: CallBuckets) -> DataFrame:
        """Bucket the calls that have a date key, with ``arrival`` and ``departure`` in seconds."""
        calls = self._calls.filter("id_date IS NOT NULL").drop("id_time")
        # Dwell time has lower cardinality than departure time, so it compresses better in the shuffle.
        calls = calls.withColumn("dwell", expr("departure - IFNULL(arrival, 0)"))
        bucketed = buckets.arrange(
            calls.select(*calls.drop(*PER_CALL_COLUMNS).columns, *PER_CALL_COLUMNS)
        )
        bucketed = bucketed.withColumns(
            {
                "departure": expr("dwell + IFNULL(arrival, 0)"),
                "id_time": minute_of_day("arrival"),
            }
        )
        return (
            bucketed
            if self._duties is None
            else buckets.join(bucketed, self._duties, DUTY_COLUMNS)
        )

    def flagged(self) -> DataFrame:
        """Return all source rows with missing-key flags and a ``reason`` listing the flags set."""
        if self._duties is None:
            return self._with_reason(self._calls)
        return self._with_reason(
            self._calls.join(self._incomplete_duties(), DUTY_COLUMNS, "left")
        )

    def unresolved(self, buckets: CallBuckets | None = None) -> DataFrame:
        """Return the ``flagged`` calls with a missing key, bucketed if ``buckets`` is given.

        Nearly all fully resolved calls are filtered out before any shuffle.
        """
        if self._duties is None:
            calls = self._calls.filter(any_null(list(REQUIRED_KEYS)))
            rejected = self._with_reason(calls)
            return (
                buckets.arrange(rejected).select(*rejected.columns)
                if buckets
                else rejected
            )
        incomplete = self._incomplete_duties()
        calls = _with_missing_key_flags(
            bloom_filter_or(
                self._calls, incomplete, RUN_KEY, any_null(SMALL_DIMENSION_KEYS)
            )
        )
        calls = calls.drop(*SMALL_DIMENSION_KEYS, "crew")
        if buckets:
            calls = buckets.join(
                buckets.arrange(calls).select("*", _crew_struct()),
                incomplete,
                DUTY_COLUMNS,
            )
        else:
            calls = calls.select("*", _crew_struct()).join(
                incomplete, DUTY_COLUMNS, "left"
            )
        return self._with_reason(calls).filter(" OR ".join(REQUIRED_KEYS.values()))

    def _by_duty(self, *extra_keys: str) -> DataFrame:
        combined_hash = bit_xor(
            row_hash([*self._source_columns, "id_date", "id_route", "id_stop"])
        )
        duties = self._calls.groupBy(*RUN_KEY, "tram_id", "driver_pesel", *extra_keys)
        return duties.agg(xxhash64(count("*"), combined_hash).alias("calls_hash"))

    def _incomplete_duties(self) -> DataFrame:
        """Materialize the duties with missing keys, since they are often few enough to broadcast."""
        return materialize(
            _with_missing_key_flags(
                self._duties.filter(any_null(DUTY_DIMENSION_KEYS))
            ).drop(*DUTY_DIMENSION_KEYS)
        )

    def _with_reason(self, calls: DataFrame) -> DataFrame:
        flags = list(REQUIRED_KEYS.values())
        active_flags = concat_ws(",", *(when(col(flag), flag) for flag in flags))
        reason = empty_to_null(active_flags).alias(REASON_COLUMN)
        return (
            _with_missing_key_flags(calls)
            .fillna(False, flags)
            .select(*self._source_columns, *flags, reason)
        )


def _crew_struct() -> Column:
    return struct("tram_id", "driver_pesel").alias("crew")


def _with_missing_key_flags(df: DataFrame) -> DataFrame:
    keys = [key for key in REQUIRED_KEYS if key in df.columns]
    return df.withColumns({REQUIRED_KEYS[key]: isnull(key) for key in keys})


def _with_small_dimension_keys(calls: DataFrame, store: Store) -> DataFrame:
    for dimension, natural_key, join_key in [
        (DATE_DIM, "full_date", "service_date"),
        (ROUTE_DIM, "id_route", "route_id"),
        (STOP_DIM, "id_stop", "stop_id"),
    ]:
        lookup_df = store.read(dimension.name).selectExpr(
            f"{natural_key} AS {join_key}", dimension.key
        )
        calls = lookup(calls, lookup_df, [join_key])
    time_columns = {
        name: clock_seconds(f"{name}_time") for name in ("arrival", "departure")
    }
    return calls.withColumns(time_columns).withColumn(
        "id_time", minute_of_day("arrival")
    )


def _with_duty_dimension_keys(
    df: DataFrame, trips: DataFrame, trams: DataFrame, drivers: DataFrame
) -> DataFrame:
    # A trip runs at most once a day, so unlike the tram and driver joins, this one needs no salting.
    df = lookup(df.join(trips, "trip_id", "left"), trams, ["tram_id"])
    df = join_effective_version(df, drivers, "driver_pesel", "service_date")
    return df.drop(EFFECTIVE, EXPIRATION)
