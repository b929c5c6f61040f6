"""Reconciliation of source calls against a loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tramlake.functions.dates import MONTH_KEY
from tramlake.operators.frames import union_by_name
from tramlake.operators.olap import aggregate_measures
from tramlake.sources.tables import Sources, as_cells
from tramlake.storage.store import Store
from tramlake.warehouse.key_totals import with_additive_measures
from tramlake.warehouse.schema import OPERATIONS_FACT


def reconcile(sources: Sources, warehouse: Store) -> DataFrame:
    """Compare source calls with stored facts and quarantined calls for each service month.

    ``quarantined_delay`` is the delay excluded from cube reports. ``balanced`` is true if both
    row counts and exact delay totals match; it is false if the source has changed since the
    load, or if the load dropped or duplicated rows.
    """
    datasets = {
        "source": sources.call_cells(),
        "fact": with_additive_measures(warehouse.read(OPERATIONS_FACT.name)),
        "quarantined": as_cells(warehouse.read(OPERATIONS_FACT.quarantine)),
    }
    cells = union_by_name(
        df.selectExpr(
            *MONTH_KEY,
            f"operations AS {prefix}_rows",
            f"delay_minutes AS {prefix}_delay",
        )
        for prefix, df in datasets.items()
    )
    monthly_totals = aggregate_measures(
        cells, MONTH_KEY, [name for name in cells.columns if name not in MONTH_KEY]
    ).fillna(0)
    return monthly_totals.selectExpr(
        *MONTH_KEY,
        "source_rows",
        "fact_rows",
        "quarantined_rows",
        "DOUBLE(source_delay) AS source_delay",
        "DOUBLE(quarantined_delay) AS quarantined_delay",
        "source_rows = fact_rows + quarantined_rows"
        " AND source_delay = fact_delay + quarantined_delay AS balanced",
    )
