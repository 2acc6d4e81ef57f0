"""Streaming jobs for classified sightings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfgap.columns import AD_KEY, CATEGORY_KEY, MACHINE_KEY, build_string_schema
from shelfgap.functions.keys import cast_keys_to_string
from shelfgap.operators.coverage import compute_key_frequency
from shelfgap.operators.latest import latest_rows
from shelfgap.sources.stored import KeyedTable, StoredTable
from shelfgap.sources.tables import SCHEMAS
from shelfgap.sources.workspace import materialise
from shelfgap.streaming.deliveries import DeduplicationStore, cached


class CoveredKeys:
    """Emits one notification when a catalog key is first covered, and tracks its earliest sighting.

    The earliest sighting per key is kept in Spark's state store. No watermark is needed, because
    the state grows with the number of categories rather than the number of sightings.
    """

    _SCHEMA = (
        f"{build_string_schema(CATEGORY_KEY)}, first_seen_at timestamp_ntz, sighting_id bigint, "
        "site string, ad_id string, frequency bigint"
    )

    def __init__(self, catalog: DataFrame, out_dir: str):
        spark = catalog.sparkSession
        self.out_dir = out_dir
        self._wanted = materialise(compute_key_frequency(catalog), "wanted-keys")
        self.evidence = KeyedTable(
            spark,
            f"{out_dir}/evidence",
            self._SCHEMA,
            CATEGORY_KEY,
            _get_earliest_sightings,
        )
        self.notices = StoredTable(spark, f"{out_dir}/notices", self._SCHEMA)

    def prepare(self, sightings: DataFrame) -> DataFrame:
        """Return the earliest sighting so far for each key in a micro-batch."""
        first_seen_at = F.col("seen_at").alias("first_seen_at")
        return _get_earliest_sightings(
            sightings.select(
                *cast_keys_to_string(), first_seen_at, "sighting_id", *AD_KEY
            )
        )

    def apply(self, earliest_sightings: DataFrame, batch_id: int) -> None:
        """Upsert each catalog key's earliest sighting and emit notifications for newly covered keys."""
        with cached(earliest_sightings):
            # Spark commits state only if the whole micro-batch is evaluated, including on replay.
            earliest_sightings.count()
            covered = self.evidence.add(
                earliest_sightings.join(self._wanted, CATEGORY_KEY), batch_id
            )
        self.notices.add(
            covered.join(self.notices.read(before=batch_id), CATEGORY_KEY, "left_anti"),
            batch_id,
        )


def _get_earliest_sightings(rows: DataFrame) -> DataFrame:
    sighting = F.struct([name for name in rows.columns if name not in CATEGORY_KEY])
    return (
        rows.groupBy(CATEGORY_KEY)
        .agg(F.min(sighting).alias("earliest"))
        .select(*CATEGORY_KEY, "earliest.*")
    )


class CurrentListings:
    """Maintains the latest state of each ad, with its first-seen and last-seen timestamps."""

    _FIELDS = ["title", "url", "region", "price", *MACHINE_KEY, *CATEGORY_KEY]

    def __init__(self, spark: SparkSession, out_dir: str):
        self.out_dir = out_dir
        self.ads = KeyedTable(
            spark,
            f"{out_dir}/ads",
            "site string, ad_id string, sighting_id bigint, first_seen_at timestamp_ntz, "
            f"last_seen_at timestamp_ntz, {build_string_schema(self._FIELDS)}",
            key=AD_KEY,
            merge=self._merge,
        )

    def prepare(self, sightings: DataFrame) -> DataFrame:
        """Map each sighting to an ad record, using ``seen_at`` as both first-seen and last-seen time."""
        return sightings.selectExpr(
            *AD_KEY,
            "sighting_id",
            "seen_at AS first_seen_at",
            "seen_at AS last_seen_at",
            *self._FIELDS,
        )

    def apply(self, ad_states: DataFrame, batch_id: int) -> None:
        """Upsert the micro-batch into the ads table."""
        self.ads.add(ad_states, batch_id)

    def _merge(self, ad_states: DataFrame) -> DataFrame:
        latest = F.max(F.struct("last_seen_at", "sighting_id", *self._FIELDS)).alias(
            "latest"
        )
        merged = ad_states.groupBy(AD_KEY).agg(
            latest, F.min("first_seen_at").alias("first_seen_at")
        )
        return merged.select(*AD_KEY, "first_seen_at", "latest.*")


class DailyCounts:
    """Counts sightings and distinct ads per date and top-level category.

    Sightings loaded more than ``grace`` after they were seen are late, and are counted and stored
    separately. Lateness depends only on the row, so the counts are independent of file read order.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str, grace: timedelta = timedelta(hours=48)
    ):
        self.out_dir = out_dir
        self._grace = grace
        self.late = DeduplicationStore(
            spark,
            f"{out_dir}/late",
            SCHEMAS["enriched_ads"],
            ["sighting_id"],
            time="seen_at",
        )
        self._sightings = DeduplicationStore(
            spark,
            f"{out_dir}/sightings",
            "sighting_id bigint, seen_at timestamp_ntz, site string, ad_id string, "
            "group0 string, is_late boolean",
            identity=["sighting_id"],
            time="seen_at",
        )
        self._days = KeyedTable(
            spark,
            f"{out_dir}/days",
            "seen_date date, group0 string, n_sightings bigint, n_ads bigint, n_late bigint, "
            "delivery bigint",
            key=["seen_date"],
            merge=lambda rows: latest_rows(rows, ["seen_date", "group0"], ["delivery"]),
        )

    def prepare(self, sightings: DataFrame) -> DataFrame:
        """Select the columns to aggregate, keeping the full row of late sightings in ``whole``."""
        is_late = F.expr("loaded_at - seen_at") > F.lit(self._grace)
        late_row = F.when(is_late, F.struct("*")).alias("whole")
        input_columns = ["sighting_id", "seen_at", *AD_KEY, "group0"]
        return sightings.select(*input_columns, is_late.alias("is_late"), late_row)

    def apply(self, sightings: DataFrame, batch_id: int) -> None:
        """Recompute the counts for dates with new sightings, since distinct counts are not additive."""
        with cached(sightings):
            self.late.admit(sightings.filter("is_late").select("whole.*"), batch_id)
            new_sightings = self._sightings.admit(sightings, batch_id)
        counts = (
            self._sightings.on_days(self._sightings.days_of(new_sightings))
            .groupBy(
                F.to_date("seen_at").alias("seen_date"),
                *cast_keys_to_string(["group0"]),
            )
            .agg(
                F.expr("count_if(NOT is_late) AS n_sightings"),
                F.expr("count(DISTINCT site, if(is_late, NULL, ad_id)) AS n_ads"),
                F.expr("count_if(is_late) AS n_late"),
            )
        )
        self._days.add(counts.withColumn("delivery", F.lit(batch_id)), batch_id)

    def read(self) -> DataFrame:
        """Return one row for each date and top-level category that has sightings."""
        return self._days.read().drop("delivery")


class ListingSessions:
    """Groups each ad's sightings into sessions, split at gaps longer than ``session_gap``."""

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        session_gap: timedelta = timedelta(days=7),
    ):
        self.out_dir = out_dir
        self._max_pause = session_gap
        self._sightings = DeduplicationStore(
            spark,
            f"{out_dir}/sightings",
            "sighting_id bigint, seen_at timestamp_ntz, site string, ad_id string",
            identity=["sighting_id"],
            time="seen_at",
        )
        self.spells = KeyedTable(
            spark,
            f"{out_dir}/spells",
            "site string, ad_id string, started_at timestamp_ntz, ended_at timestamp_ntz, "
            "n_sightings bigint",
            key=AD_KEY,
            merge=self._unite,
        )

    def prepare(self, sightings: DataFrame) -> DataFrame:
        """Select the columns needed to build sessions."""
        return sightings.select("sighting_id", "seen_at", *AD_KEY)

    def apply(self, sightings: DataFrame, batch_id: int) -> None:
        """Upsert new sightings as partial sessions, which extend or merge the stored sessions.

        Sightings in the same time bucket of width ``session_gap`` always share a session, so they
        are pre-aggregated before the window functions run, leaving at most one row per ad and bucket.
        """
        bucket_width = F.lit(max(self._max_pause, timedelta.resolution))
        time_bucket = F.call_function(
            "div", F.expr("seen_at - TIMESTAMP_NTZ '0001-01-01'"), bucket_width
        )
        partial_sessions = (
            self._sightings.admit(sightings, batch_id)
            .groupBy(*AD_KEY, time_bucket)
            .agg(
                F.expr("min(seen_at) AS started_at"),
                F.expr("max(seen_at) AS ended_at"),
                F.expr("count(*) AS n_sightings"),
            )
        )
        self.spells.add(partial_sessions, batch_id)

    def _unite(self, sessions: DataFrame) -> DataFrame:
        ad_window = Window.partitionBy(AD_KEY).orderBy("started_at")
        previous_end = F.max("ended_at").over(
            ad_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = F.col("started_at") - previous_end > F.lit(self._max_pause)
        return (
            sessions.withColumn("follows_pause", is_new_session)
            .withColumn("spell_no", F.count_if("follows_pause").over(ad_window))
            .groupBy(*AD_KEY, "spell_no")
            .agg(
                F.expr("min(started_at) AS started_at"),
                F.expr("max(ended_at) AS ended_at"),
                F.expr("sum(n_sightings) AS n_sightings"),
            )
        )
