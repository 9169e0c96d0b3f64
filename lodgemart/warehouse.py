"""Access to a warehouse folder and the tables derived from its raw layer."""

import hashlib
import logging
from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from lodgemart.operators import cleaning, master, star
from lodgemart.schemas import RAW_TABLES, SUPPORT_TABLES, to_ddl
from lodgemart.sources.paths import read_lines, write_lines
from lodgemart.sources.raw import RawLayer
from lodgemart.sources.scratch import scratch_folder
from lodgemart.sources.stores import FolderStore, TableStore, open_store

logger = logging.getLogger(__name__)

LISTINGS = "listings_detailed_clean"
CALENDAR = "calendar_clean"
REVIEWS = "reviews_detailed_clean"
NEIGHBOURHOODS = "neighbourhoods_clean"
SENTIMENT = "review_sentiment"

CLEAN_TABLES = {f"{name}_clean": name for name in RAW_TABLES}
MARTS = (
    "dim_date",
    "dim_neighbourhood",
    "dim_listing",
    "fact_calendar",
    "fact_reviews",
    "listings_master",
)
SERVING_TABLES = (*MARTS, "reviews_text", SENTIMENT)

# Metadata file in a stored table's folder that records the fingerprint of its inputs.
_INPUT_STATE = "_input_state"


def definitions(bounds: cleaning.MarketBounds) -> dict[str, tuple[Callable, list[str]]]:
    """Map each derived table to its operator and input tables."""
    return {
        LISTINGS: (
            partial(cleaning.clean_listings_detailed, bounds=bounds),
            ["listings_detailed"],
        ),
        "listings_summary_clean": (
            partial(cleaning.clean_listings_summary, bounds=bounds),
            ["listings_summary"],
        ),
        CALENDAR: (cleaning.clean_calendar, ["calendar"]),
        REVIEWS: (cleaning.clean_reviews, ["reviews_detailed"]),
        "reviews_summary_clean": (cleaning.clean_reviews, ["reviews_summary"]),
        NEIGHBOURHOODS: (cleaning.clean_neighbourhoods, ["neighbourhoods"]),
        "neighbourhoods_geo_clean": (cleaning.clean_boundaries, ["neighbourhoods_geo"]),
        "listings_master": (master.listings_master, [LISTINGS, REVIEWS, CALENDAR]),
        "dim_date": (star.dim_date, [CALENDAR, REVIEWS]),
        "dim_neighbourhood": (star.dim_neighbourhood, [LISTINGS, NEIGHBOURHOODS]),
        "dim_listing": (star.dim_listing, [LISTINGS, "dim_neighbourhood"]),
        "fact_calendar": (star.fact_calendar, [CALENDAR]),
        "fact_reviews": (star.fact_reviews, [REVIEWS]),
        "reviews_text": (star.reviews_text, [REVIEWS]),
    }


class Warehouse:
    """Access to the tables in a warehouse folder by name.

    A derived table is read from storage if it exists and its inputs are unchanged; otherwise it is
    computed from its upstream tables. Jobs therefore return up-to-date results whether the
    warehouse is fully built or contains only raw tables. ``folder`` may also be a serving store or
    its ``jdbc:`` URL, whose published tables are read without a staleness check.

    Jobs write to ``output``, which may be ``folder`` itself. If it is omitted, they write to a new
    scratch folder and leave ``folder`` untouched.
    """

    def __init__(
        self, spark: SparkSession, folder: TableStore | str, output: str | None = None
    ):
        self.spark = spark
        self.bounds = cleaning.MarketBounds.of_session(spark)
        self.definitions = definitions(self.bounds)
        self.output = FolderStore(spark, output or scratch_folder(spark, "output"))
        self._source = open_store(spark, folder)
        self._written: dict[str, DataFrame] = {}
        self._stamps = cache(lambda name: sorted(self.raw.parts(name).values()))
        if output is not None and self._is_folder:
            # Cache file fingerprints before any read, so a concurrent load is treated as new.
            for name in (*RAW_TABLES, "sentiment_weights"):
                self._stamps(name)

    @property
    def raw(self) -> RawLayer:
        """The raw layer."""
        if not self._is_folder:
            raise ValueError(
                f"A serving store holds only these tables: {', '.join(SERVING_TABLES)}."
            )
        return RawLayer(self.spark, self._source.root)

    def table(self, name: str) -> DataFrame:
        """Return a raw, supporting or derived table."""
        if name in RAW_TABLES:
            return self.raw.declared(name)
        if name in SUPPORT_TABLES:
            return self.spark.read.schema(to_ddl(SUPPORT_TABLES[name])).parquet(
                self.raw.path(name)
            )
        return self.stored_or(name, partial(self.derive, name))

    def calendar_days(self) -> DataFrame:
        """Return the calendar fact table for callers that do not need row numbers."""
        return self.stored_or(
            "fact_calendar", lambda: star.calendar_days(self.table(CALENDAR))
        )

    def listings(self, with_occupancy: bool = False) -> DataFrame:
        """Return the stored listings master, or compute only the columns market reports need."""

        def build_report_listings() -> DataFrame:
            listings = master.with_ratios(self.table(LISTINGS))
            if not with_occupancy:
                return listings
            return master.with_activity(
                listings, master.calendar_stats(self.table(CALENDAR))
            )

        return self.stored_or("listings_master", build_report_listings)

    def stored_or(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read a stored table, falling back to ``compute`` if it is missing or stale."""
        if name in self._written:
            return self._written[name]
        store = self._holder(name)
        return compute() if store is None else store.read(name)

    def is_stored(self, name: str) -> bool:
        """Return whether the output or source store has an up-to-date copy of a derived table."""
        return name in self._written or self._holder(name) is not None

    def input_state(self, name: str) -> str:
        """Fingerprint a table's input files and the market bounds; empty if there are no files."""
        fingerprints = (
            [self._stamps(table) for table in self._inputs(name)]
            if self._is_folder
            else []
        )
        payload = repr((fingerprints, self.bounds)).encode()
        return hashlib.sha256(payload).hexdigest() if any(fingerprints) else ""

    def stored_names(self) -> list[str]:
        """Return the names of the raw tables and the stored, up-to-date derived tables."""
        return [*RAW_TABLES, *filter(self.is_stored, self.definitions)]

    def derive(self, name: str) -> DataFrame:
        """Recompute a derived table from its direct inputs."""
        operator, inputs = self.definitions[name]
        return operator(*map(self.table, inputs))

    def store(
        self, name: str, frame: DataFrame | None = None, **conditions: Column
    ) -> dict[str, int]:
        """Overwrite a table in the output, recomputing it if ``frame`` is not given.

        Returns and logs ``row_count`` and the number of rows matching each of ``conditions``.
        These metrics are collected during the write, avoiding a second scan.
        """
        frame = self.derive(name) if frame is None else frame
        count_exprs = [
            count_if(condition).alias(label) for label, condition in conditions.items()
        ]
        observation = Observation()
        observed_df = frame.observe(
            observation, count("*").alias("row_count"), *count_exprs
        )
        self._written[name] = self.output.write(name, observed_df)
        if fingerprint := self.input_state(name):
            write_lines(
                self.spark, f"{self.output.path(name)}/{_INPUT_STATE}", [fingerprint]
            )
        logger.info("Stored %s: %s", name, observation.get)
        return observation.get

    @property
    def _is_folder(self) -> bool:
        return isinstance(self._source, FolderStore)

    def _inputs(self, name: str) -> list[str]:
        """Return the raw and supporting tables that a table transitively depends on."""
        if name == SENTIMENT:
            return ["reviews_detailed", "sentiment_weights"]
        if name not in self.definitions:
            return [name] if name in RAW_TABLES or name in SUPPORT_TABLES else []
        _, dependencies = self.definitions[name]
        return sorted(
            {table for dependency in dependencies for table in self._inputs(dependency)}
        )

    def _holder(self, name: str) -> TableStore | None:
        if not self._is_folder:
            return self._source if name in SERVING_TABLES else None
        for store in (self._source, self.output):
            if store.has(name):
                stored_fingerprints = read_lines(
                    self.spark, f"{store.path(name)}/{_INPUT_STATE}"
                )
                if self.input_state(name) in ("", *stored_fingerprints):
                    return store
                logger.info(
                    "%s is older than its inputs and is not used.", store.path(name)
                )
        return None
