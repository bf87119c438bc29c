"""The batch refresh: bronze -> silver -> gold tables and published views, stage by stage.

Each stage reads only tables written by earlier stages, so any stage can be rerun after a
failure, and every table is written once and then read back rather than recomputed by the
next stage. ``RacePipeline.table(name)`` builds a table's missing upstream stages on demand.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racestar.config import RAW_NAMES
from racestar.operators.profiling import table_sizes
from racestar.operators.staging import Staging
from racestar.plans import bronze as bronze_plan
from racestar.plans import gold as gold_plan
from racestar.plans import silver as silver_plan
from racestar.plans import upsert as upsert_plan
from racestar.plans.audits import audit_foreign_keys
from racestar.plans.stored_views import STORED_VIEWS
from racestar.plans.views import Star
from racestar.sources.warehouse import Warehouse

BRONZE = "bronze.raw_results"
LOOKUP = "silver.dim_country"
EVENT_KEYS = "silver.event_keys"
ATHLETE_KEYS = "silver.athlete_keys"
SILVER = "silver.results_obt"
REJECTED = "silver.rejected_results"
DIM_EVENT = "gold.dim_event"
DIM_ATHLETE = "gold.dim_athlete"
DIM_COUNTRY = "gold.dim_country"
DIM_DATE = "gold.dim_date"
FACT = "gold.fct_results"

# The tables a refresh writes, in build order, as the layer overview lists them.
REFRESH_TABLES = [BRONZE, LOOKUP, SILVER, DIM_EVENT, DIM_ATHLETE, DIM_COUNTRY, DIM_DATE, FACT]


class RacePipeline:
    """Builds the race-results warehouse from a results file and a country lookup file."""

    def __init__(self, spark: SparkSession, results_path: str, countries_path: str, root: str):
        self.spark = spark
        self.results_path = results_path
        self.countries_path = countries_path
        self.warehouse = Warehouse(spark, root)
        self._staging = Staging(spark)
        self._classified: DataFrame | None = None
        self._bronze_classified: DataFrame | None = None
        self._builders: dict[str, Callable[[], DataFrame]] = {
            BRONZE: self.build_bronze,
            LOOKUP: self.build_country_lookup,
            SILVER: self.build_silver,
            EVENT_KEYS: self.build_silver,
            ATHLETE_KEYS: self.build_silver,
            REJECTED: self.build_rejected,
            DIM_EVENT: self.build_dim_event,
            DIM_ATHLETE: self.build_dim_athlete,
            DIM_COUNTRY: self.build_gold_country,
            DIM_DATE: self.build_dim_date,
            FACT: self.build_fact,
        }

    @classmethod
    def for_folder(cls, spark: SparkSession, folder: str, root: str) -> RacePipeline:
        """A pipeline over ``race_results.parquet`` and ``country_codes.parquet`` in ``folder``."""
        return cls(spark, os.path.join(folder, "race_results.parquet"),
                   os.path.join(folder, "country_codes.parquet"), root)

    # -- access -----------------------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        """The table, building it (and what it reads) first if this pipeline has not yet."""
        if not self.warehouse.exists(name):
            self._builders[name]()
        return self.warehouse.read(name)

    def source(self) -> DataFrame:
        return bronze_plan.read_raw_results(self.spark, self.results_path)

    def countries(self) -> DataFrame:
        return bronze_plan.read_countries(self.spark, self.countries_path)

    def star(self) -> Star:
        return Star(fact=self.table(FACT), dim_event=self.table(DIM_EVENT),
                    dim_athlete=self.table(DIM_ATHLETE), dim_country=self.table(DIM_COUNTRY),
                    dim_date=self.table(DIM_DATE))

    # -- stages ---------------------------------------------------------------------------
    def build_bronze(self) -> DataFrame:
        """Land the results file unchanged and check no row was lost or added."""
        src = self.source()
        landed = self.warehouse.write(
            bronze_plan.read_raw_results(self.spark, self.results_path, spread_rows=True), BRONZE)
        bronze_plan.check_same_count(src, landed, BRONZE)
        return landed

    def build_country_lookup(self) -> DataFrame:
        return self.warehouse.write(bronze_plan.country_lookup(self.countries()), LOOKUP)

    def build_silver(self) -> DataFrame:
        out = self.build_silver_from(self.table(BRONZE))
        self._bronze_classified = self._classified
        return out

    def build_silver_from(self, raw: DataFrame) -> DataFrame:
        """Clean raw rows into silver: ids are assigned over the kept rows of ``raw``."""
        lookup = self.table(LOOKUP)
        # Parse once: the key tables, silver and the quarantine all read this staged copy
        # (also a lineage cut, so a failed join stage never re-runs the parsing).
        self._classified = self._staging.keep(silver_plan.without_parsed_texts(silver_plan.classified_results(raw.select(*RAW_NAMES))))
        self._bronze_classified = None
        kept = silver_plan.kept_from_classified(self._classified)
        events = self.warehouse.write(silver_plan.event_keys(kept, self._staging.keep), EVENT_KEYS)
        athletes = self.warehouse.write(silver_plan.athlete_keys(kept, self._staging.keep),
                                        ATHLETE_KEYS)
        return self.warehouse.write(silver_plan.silver_from_keys(kept, events, athletes, lookup), SILVER)

    def build_rejected(self) -> DataFrame:
        """The quarantine of bronze rows silver drops; reuses the rows staged by the silver
        build of this pipeline when there is one."""
        if self._bronze_classified is not None:
            rejected = silver_plan.rejected_from_classified(self._bronze_classified)
        else:
            rejected = silver_plan.rejected_results(self.table(BRONZE))
        return self.warehouse.write(rejected, REJECTED)

    def build_dim_event(self) -> DataFrame:
        if not self.warehouse.exists(EVENT_KEYS):
            self.build_silver()
        dim = self.warehouse.write(gold_plan.dim_event_from_keys(self.table(EVENT_KEYS)), DIM_EVENT)
        self._check_unique(dim, "event_id", DIM_EVENT)
        return dim

    def build_dim_athlete(self) -> DataFrame:
        dim = self.warehouse.write(gold_plan.dim_athlete(self.table(SILVER)), DIM_ATHLETE)
        self._check_unique(dim, "athlete_id", DIM_ATHLETE)
        return dim

    def build_gold_country(self) -> DataFrame:
        return self.warehouse.write(self.table(LOOKUP), DIM_COUNTRY)

    def build_dim_date(self) -> DataFrame:
        return self.warehouse.write(gold_plan.dim_date(self.table(SILVER)), DIM_DATE)

    def build_fact(self) -> DataFrame:
        if not self.warehouse.exists(SILVER):
            self.build_silver()
        silver = self.warehouse.read(SILVER, row_key="__row_key")
        fact = gold_plan.fct_results(silver, self.table(DIM_DATE), self._staging.keep, tiebreak="__row_key")
        return self.warehouse.write(fact, FACT, partition_by=["event_type"])

    def partition_silver(self) -> DataFrame:
        """Lay silver out by event year, for merges: rows are range partitioned on (year, athlete)
        first, so each task writes few years and a hot year is split over several tasks."""
        laid_out = self.table(SILVER).repartitionByRange("year_of_event", "athlete_id")
        return self.warehouse.write(laid_out, SILVER, partition_by=["year_of_event"])

    def upsert(self, delivered: DataFrame) -> DataFrame:
        """Merge cleaned delivered rows into silver and bring the gold tables that exist up to date;
        see :meth:`merge`. Returns silver."""
        self.merge(delivered)
        return self.table(SILVER)

    def merge(self, delivered: DataFrame) -> dict[str, int]:
        """Merge cleaned delivered rows into silver: only the event years the delivery touches are
        read, merged and overwritten. Ids stay stable and the key tables are extended. Gold
        tables that exist follow: facts of the touched years, and athletes in the delivery.
        Returns how many results were new, changed and unchanged."""
        self.table(SILVER)
        if self.warehouse.partition_columns(SILVER) != ["year_of_event"]:
            self.partition_silver()
        staging = Staging(self.spark)
        latest, events, athletes = upsert_plan.latest_results(
            self.table(EVENT_KEYS), self.table(ATHLETE_KEYS), staging.keep(delivered), staging.keep)
        latest = staging.keep(latest)
        years, with_null = upsert_plan.touched_years(latest)
        current = upsert_plan.rows_of_years(self.table(SILVER), years, with_null)
        changes = upsert_plan.count_changes(current, latest).first().asDict()
        merged = upsert_plan.merge_results(current, latest).repartitionByRange("year_of_event", "athlete_id")  # few years a task
        self.warehouse.write(events, EVENT_KEYS)
        self.warehouse.write(athletes, ATHLETE_KEYS)
        self.warehouse.overwrite_partitions(merged, SILVER)
        self._update_gold(latest.select("athlete_id").distinct(), years, with_null, staging)
        staging.clear()
        return changes

    def _update_gold(self, athletes: DataFrame, years: list[int], with_null: bool, staging: Staging) -> None:
        """Bring those gold tables that exist in line with silver after a merge."""
        if self.warehouse.exists(DIM_EVENT):
            self.build_dim_event()
        if self.warehouse.exists(DIM_ATHLETE):
            dim = gold_plan.updated_athletes(self.table(DIM_ATHLETE), self.table(SILVER), athletes)
            self._check_unique(self.warehouse.write(dim, DIM_ATHLETE), "athlete_id", DIM_ATHLETE)
        if self.warehouse.exists(DIM_DATE):
            self.build_dim_date()
        if self.warehouse.exists(FACT):
            silver = self.warehouse.read(SILVER, row_key="__row_key")
            by_year = self.warehouse.partition_columns(FACT) == ["year_of_event"]
            if by_year:
                silver = upsert_plan.rows_of_years(silver, years, with_null)
            facts = gold_plan.yearly_facts(silver, self.table(DIM_DATE), "__row_key", staging.keep)
            self._check_references(facts)
            if by_year:
                self.warehouse.overwrite_partitions(facts, FACT)
            else:
                self.warehouse.write(facts, FACT, partition_by=["year_of_event"])

    def _check_references(self, facts: DataFrame) -> None:
        checks = [("event_id", self.table(DIM_EVENT), "event_id", True), ("athlete_id", self.table(DIM_ATHLETE), "athlete_id", True),
                  ("start_date_id", self.table(DIM_DATE), "date_id", False), ("end_date_id", self.table(DIM_DATE), "date_id", False)]
        broken = [row.key_name for row in audit_foreign_keys(facts, checks).collect() if row.orphan_rows]
        if broken:
            raise RuntimeError(f"{FACT}: no dimension row for some {', '.join(broken)}")

    @staticmethod
    def _check_unique(df: DataFrame, key: str, name: str) -> None:
        dupes = df.groupBy(key).count().where(F.col("count") > 1).limit(1).count()
        if dupes:
            raise RuntimeError(f"{name}: {key} is not unique")

    # -- whole refresh ----------------------------------------------------------------------
    def publish_views(self) -> dict[str, DataFrame]:
        """Store every view in the catalog as ``gold.<name>``, over the gold tables by name, and make it
        a view of this session, over this warehouse's own tables."""
        star = self.star()
        tables = {"fact": FACT, "dim_event": DIM_EVENT, "dim_athlete": DIM_ATHLETE, "dim_country": DIM_COUNTRY, "dim_date": DIM_DATE}
        for name, query in STORED_VIEWS.items():
            self.warehouse.store_view(f"gold.{name}", query.format(**tables))
        return {name: self.warehouse.publish_view(star.view(name), name) for name in STORED_VIEWS}

    def register_all(self) -> None:
        """Make the tables and views of an earlier refresh readable by name in this catalog."""
        for name in [*REFRESH_TABLES, EVENT_KEYS, ATHLETE_KEYS, REJECTED]:
            self.warehouse.register_stored(name)
        self.publish_views()

    def full_refresh(self) -> DataFrame:
        """Rebuild every batch table and view from the two input files; returns the row and
        column counts of the tables written. Versions of this pipeline that the refresh replaced and
        its intermediate tables are removed."""
        for name in REFRESH_TABLES:
            self._builders[name]()
        self.build_rejected()
        self.publish_views()
        self._classified = self._bronze_classified = None
        self._staging.clear()
        self.warehouse.drop_superseded()
        return table_sizes({name: self.warehouse.read(name) for name in REFRESH_TABLES})
