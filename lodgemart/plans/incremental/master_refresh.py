"""Incrementally refresh the listing master without rescanning historical calendar and review rows.

Counts and min/max dates can be merged across loads, so the state needs only one row of running
aggregates per listing id. Aggregates for ids with no listing row yet are retained and joined to
the listing once it arrives.
"""

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from lodgemart.frames import create_small_dataframe, union_all
from lodgemart.operators import cleaning, master
from lodgemart.operators.joins import lookup_join
from lodgemart.operators.loads import loaded_before, loaded_since, get_latest_load_day
from lodgemart.plans.marts.jobs import ACTIVITY_COLUMNS, missing_activity_conditions
from lodgemart.schemas import LINEAGE_COLUMNS, to_ddl
from lodgemart.session import run_concurrently
from lodgemart.sources import paths
from lodgemart.sources.scratch import materialize, materialize_with_size
from lodgemart.warehouse import LISTINGS, Warehouse

STATE_NAME = "master_state"
FACTS = ("reviews_detailed", "calendar")
LOAD_KEY = ["source_table", *LINEAGE_COLUMNS]
LOAD_COLUMNS = {"source_table": "string", **LINEAGE_COLUMNS, "rows": "bigint"}

_VERSION = "version"


def refresh_master_incrementally(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply unprocessed loads to the listing master.

    The first run bootstraps the master as of the day before the latest loads, then applies them.
    Later runs read files added since the previous run, regardless of their rows' timestamps.
    """
    warehouse = Warehouse(spark, folder, output)
    state = MasterState(warehouse)
    if state.version() is None:
        state.apply(
            before=get_latest_load_day(
                *map(warehouse.table, ("listings_detailed", *FACTS))
            )
        )
    state.apply()
    return warehouse.table("listings_master").select(
        "id",
        "neighbourhood_cleansed",
        "price_clean",
        *ACTIVITY_COLUMNS,
        "neighbourhood_median_price",
        "neighbourhood_listing_count",
    )


class MasterState:
    """Versioned state of the listing master: running aggregates, applied loads and a file manifest.

    All three are written under one version, which becomes visible only once committed. Each load
    is therefore applied exactly once, even if a run is interrupted.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._root = warehouse.output.path(STATE_NAME)

    def version(self) -> int | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return paths.get_last_committed(self._spark, self._root, _VERSION)

    def applied_loads(self) -> DataFrame:
        """Return the calendar and review loads already applied, with row counts in ``rows``."""
        if (version := self.version()) is None:
            return create_small_dataframe(self._spark, [], LOAD_COLUMNS)
        return self._spark.read.schema(to_ddl(LOAD_COLUMNS)).parquet(
            self._path(version, "loads")
        )

    def apply(self, before: datetime | None = None) -> None:
        """Merge unprocessed fact rows into the running aggregates and rewrite the master.

        If ``before`` is set, rebuild the aggregates from the rows loaded before that time instead.
        """
        parts = {name: self._warehouse.raw.parts(name) for name in FACTS}
        manifest = {"parts": parts, "before": before and before.isoformat()}
        if manifest != (earlier := self._record()):
            delta = None if before or not earlier else self._new_rows(parts, earlier)
            self._add_version(
                delta or self._rows(parts, before), manifest, keep=delta is not None
            )
        enriched = master.enrich_listings(
            self._warehouse.derive(LISTINGS), self._activity()
        )
        if before is None:
            self._warehouse.store(
                "listings_master", enriched, **missing_activity_conditions()
            )
        else:
            self._warehouse.output.write("listings_master", enriched)

    def _rows(
        self, parts: dict, before: datetime | None = None
    ) -> dict[str, DataFrame]:
        facts = {
            name: self._warehouse.raw.read_parts(name, parts[name]) for name in FACTS
        }
        return (
            {name: loaded_before(facts[name], before) for name in FACTS}
            if before
            else facts
        )

    def _new_rows(self, parts: dict, earlier: dict) -> dict[str, DataFrame] | None:
        """Return unprocessed fact rows, or ``None`` if a previously applied load has changed."""
        seen_parts = earlier["parts"]
        if not all(seen_parts[name].items() <= parts[name].items() for name in FACTS):
            return self._unknown_loads(self._rows(parts))
        added = self._rows(
            {name: parts[name].keys() - seen_parts[name].keys() for name in FACTS}
        )
        if earlier["before"] is None:
            return added
        existing = self._rows(seen_parts)
        cutoff = datetime.fromisoformat(earlier["before"])
        return {
            name: added[name].union(loaded_since(existing[name], cutoff))
            for name in FACTS
        }

    def _unknown_loads(
        self, facts: dict[str, DataFrame]
    ) -> dict[str, DataFrame] | None:
        """Find rows from unapplied loads by lineage, after files have been rewritten or expired."""
        applied = self.applied_loads().withColumnRenamed("rows", "applied")
        loads = materialize(_count_rows_per_load(facts).join(applied, LOAD_KEY, "left"))
        if not loads.filter(col("rows") != col("applied")).isEmpty():
            return None
        unapplied = materialize_with_size(
            loads.filter(isnull("applied")).select(*LOAD_KEY)
        )
        return {
            name: lookup_join(
                _with_source_table(facts, name), unapplied, LOAD_KEY, "semi"
            )
            for name in FACTS
        }

    def _add_version(
        self, facts: dict[str, DataFrame], manifest: dict, keep: bool
    ) -> None:
        """Aggregate ``facts`` and commit a new version, merging the current state if ``keep``."""
        reviews, calendar = (facts[name] for name in FACTS)
        clean_facts = cleaning.clean_reviews(reviews), cleaning.clean_calendar(calendar)
        activity, loads = master.listing_activity(*clean_facts), _count_rows_per_load(
            facts
        )
        if keep:
            activity = master.merge_activity(activity.unionByName(self._activity()))
            loads = loads.unionByName(self.applied_loads())
            loads = loads.groupBy(*LOAD_KEY).agg(F.sum("rows").alias("rows"))
        version = (self.version() or 0) + 1
        run_concurrently(
            self._spark,
            lambda: paths.committing_writer(activity).parquet(
                self._path(version, "activity")
            ),
            lambda: paths.committing_writer(loads).parquet(
                self._path(version, "loads")
            ),
        )
        paths.write_lines(
            self._spark, self._path(version, "files.json"), [json.dumps(manifest)]
        )
        paths.mark_committed(self._spark, self._path(version))

    def _record(self) -> dict | None:
        if (version := self.version()) is None:
            return None
        return json.loads(
            *paths.read_lines(self._spark, self._path(version, "files.json"))
        )

    def _activity(self) -> DataFrame:
        return self._spark.read.parquet(self._path(self.version(), "activity"))

    def _path(self, version: int, name: str = "") -> str:
        return f"{self._root}/{_VERSION}={version}/{name}"


def _with_source_table(facts: dict[str, DataFrame], name: str) -> DataFrame:
    return facts[name].withColumn("source_table", lit(name))


def _count_rows_per_load(facts: dict[str, DataFrame]) -> DataFrame:
    lineage = union_all(
        _with_source_table(facts, name).select(*LOAD_KEY) for name in facts
    )
    return lineage.groupBy(*LOAD_KEY).agg(count("*").alias("rows"))
