"""SCD Type 2 snapshot definitions: the tracked source tables and their change detection strategies."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.operators.history import (
    ChangeStrategy,
    CheckStrategy,
    TimestampStrategy,
    replay_extracts,
)
from tillhouse.sources.readers import Source
from tillhouse.sources.registry import EXTRACTS, PRODUCTS, USERS, SourceTable


@dataclass(frozen=True)
class Snapshot:
    """The SCD Type 2 history of `table`, stored under `name` in the snapshots layer."""

    name: str
    table: SourceTable
    rule: ChangeStrategy

    def replayed(self, source: Source) -> DataFrame:
        """Rebuild the history by replaying all of the table's extracts from `source`."""
        return replay_extracts(
            source.read(EXTRACTS[self.table.name]), self.table.key, self.rule
        )


# `updated_at` is unreliable for products, so their other columns are compared instead. It is trusted for users.
PRODUCT_SNAPSHOT = Snapshot(
    "snapshot_products",
    PRODUCTS,
    CheckStrategy(tuple(name for name in PRODUCTS.columns[1:] if name != "updated_at")),
)
USER_SNAPSHOT = Snapshot("snapshot_users", USERS, TimestampStrategy("updated_at"))

ALL_SNAPSHOTS = {
    snapshot.name: snapshot for snapshot in (PRODUCT_SNAPSHOT, USER_SNAPSHOT)
}
