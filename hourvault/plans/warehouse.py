"""The warehouse model over one landing folder, built lazily from one staging snapshot.

``Warehouse`` wires the operators together: raw lines -> staged rows ->
duplicate hours and quarantine set -> dimensions -> fact.  Every attribute is
a DataFrame built once per instance, so all tables derived from one
``Warehouse`` come from the same staging snapshot.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourvault.operators import dimensions, fact, quarantine, scd2, staging
from hourvault.plans import settings
from hourvault.session import snapshot, use_utc
from hourvault.sources import tables


# staged columns the dimensions and the fact are built from
MODEL_COLUMNS = ["event_id", "event_type", "actor_login", "actor_id", "repo_name", "repo_id",
                 "created_at", "push_commit_count", "pr_action", "pr_number"]


class Warehouse:
    def __init__(self, spark: SparkSession, root: str,
                 calendar_start: str = settings.CALENDAR_START,
                 calendar_end: str = settings.CALENDAR_END,
                 staged: DataFrame | None = None, quarantine_log: DataFrame | None = None):
        use_utc(spark)
        self.spark = spark
        self.root = root
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end
        self._staged = staged
        self._quarantine_log = quarantine_log

    @cached_property
    def raw(self) -> DataFrame:
        return tables.raw_events(self.spark, self.root)

    @cached_property
    def staged(self) -> DataFrame:
        return self._staged if self._staged is not None else staging.stage_events(self.raw)

    @cached_property
    def staged_snapshot(self) -> DataFrame:
        """The staged model columns materialised once; every model table derives from this snapshot.

        The payload text (the widest column by far) is left out: the model
        reads only the fields already extracted from it.
        """
        return snapshot(self.staged.select(*MODEL_COLUMNS))

    @cached_property
    def quarantine_history(self) -> DataFrame:
        if self._quarantine_log is not None:
            return self._quarantine_log
        return tables.quarantine_history(self.spark, self.root)

    @cached_property
    def duplicate_hours(self) -> DataFrame:
        """Written once: finding them shuffles every event id, the dearest step of a build."""
        return snapshot(quarantine.duplicate_hours(self.staged_snapshot))

    @cached_property
    def quarantined_hours(self) -> DataFrame:
        return quarantine.quarantined_hours(self.quarantine_history, self.duplicate_hours)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.spark, self.calendar_start, self.calendar_end)

    @cached_property
    def dim_actor(self) -> DataFrame:
        return dimensions.dim_actor(self.staged_snapshot)

    @cached_property
    def dim_repo(self) -> DataFrame:
        return scd2.dim_repo_scd2(self.staged_snapshot)

    @cached_property
    def fact_rows(self) -> DataFrame:
        """Rows of the fact (quarantine applied) with their staged columns."""
        return self.fact_snapshot

    @cached_property
    def fact_wide(self) -> DataFrame:
        """Fact rows with keys, still carrying actor_id, repo_id and the payload-derived columns.

        Downstream reports group by repository id or actor id without joining
        the fact back to the dimensions.
        """
        clean = quarantine.exclude_hours(self.staged_snapshot, self.quarantined_hours)
        return fact.attach_keys(clean, self.dim_actor, self.dim_repo, self.dim_date) \
            .withColumnRenamed("created_at", "event_timestamp")

    @cached_property
    def fact(self) -> DataFrame:
        return self.fact_snapshot.select(*fact.FACT_COLUMNS)

    @cached_property
    def fact_snapshot(self) -> DataFrame:
        """The wide fact written once, so reports read it instead of redoing the key lookups."""
        return snapshot(self.fact_wide)


# Built models of the current application, keyed by landing folder, calendar and
# a fingerprint of the landed files; a changed file gives a new build.
_BUILT: dict[tuple, Warehouse] = {}


def landing_fingerprint(spark: SparkSession, root: str, names: list[str], folders: list[str] | None = None) -> tuple:
    """(files, bytes, newest modification, hash) of landed tables and further folders, listed without reading them."""
    paths = [tables.table_path(root, n) for n in names] + (folders or [])
    listing = spark.read.format("binaryFile").load(paths).select("path", "modificationTime", "length")
    row = listing.agg(F.count("*"), F.sum("length"), F.max("modificationTime"),
                      F.sum(F.xxhash64("path", "modificationTime", "length") % 1_000_000_007)).first()
    return tuple(str(v) for v in row)


def shared_warehouse(spark: SparkSession, root: str,
                     calendar_start: str = settings.CALENDAR_START,
                     calendar_end: str = settings.CALENDAR_END) -> Warehouse:
    """The model of this landing snapshot, built once per application and reused by later jobs.

    Serving jobs read the same staged snapshot, dimensions and fact instead of
    rebuilding them, as a nightly build followed by many reports would.
    """
    use_utc(spark)
    fp = landing_fingerprint(spark, root, [tables.RAW_EVENTS, tables.QUARANTINE_HISTORY])
    key = (spark.sparkContext.applicationId, root, calendar_start, calendar_end, fp)
    wh = _BUILT.get(key)
    if wh is None:
        wh = Warehouse(spark, root, calendar_start, calendar_end)
        _BUILT[key] = wh
    return wh


def forget_builds() -> None:
    """Drop the registry of shared builds, so the next job builds its model again."""
    _BUILT.clear()
