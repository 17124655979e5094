"""Temporary SQL views over the lake's tables."""

from rowtide.entities import ENTITIES
from rowtide.layers.gold import (
    DAILY_REVENUE,
    FACT_ORDERS,
    IncrementalFactTable,
    IncrementalRevenueTable,
)
from rowtide.layers.silver import SilverTable
from rowtide.plans.bronze import get_commit_history
from rowtide.storage.lake import Lake


def register_views(lake: Lake) -> list[str]:
    """Register each table's current snapshot as a temp view `<layer>_<table>`; return the names."""
    views = {}
    plain_tables = [("gold", FACT_ORDERS), ("gold", DAILY_REVENUE)]
    plain_tables += [("quality", name) for name in (lake.root / "quality").names()]
    for layer, name in plain_tables:
        if (table := lake.table(layer, name)).exists():
            views[f"{layer}_{name}"] = table.read()
    for entity in ENTITIES:
        if (bronze := lake.table("bronze", entity.name)).exists():
            views[f"bronze_{entity.name}"] = events = bronze.read()
            views[f"bronze_{entity.name}_commits"] = get_commit_history(events)
        if (silver := SilverTable(lake, entity)).state.exists():
            views[f"silver_{entity.name}"] = silver.current()
    incremental_tables = {
        FACT_ORDERS: IncrementalFactTable(lake),
        DAILY_REVENUE: IncrementalRevenueTable(lake),
    }
    for name, gold in incremental_tables.items():
        if gold.table.exists():
            views[f"gold_{name}_maintained"] = gold.read()
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)
