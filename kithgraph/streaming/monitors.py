"""Event-time monitors over the friend event log: hourly activity, confirmations and bursts.

The monitors process only on-time events, so a watermark bounds their state. All other events are
written to the job's ``untimely`` folder. Lateness is computed from each event's own ``event_at``
and ``received_at``, so the result does not depend on micro-batch boundaries.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kithgraph.functions.dates import MICROS_PER_HOUR, MICROS_PER_MINUTE, epoch_period
from kithgraph.operators.edges import LINK_COLUMNS, drop_self_loops
from kithgraph.operators.frames import union_by_name
from kithgraph.operators.logs import is_link_change_event
from kithgraph.sources.files import Folder
from kithgraph.sources.scratch import materialize_with_metrics
from kithgraph.sources.versioned import IS_REMOVED, BatchLog, KeyedTable
from kithgraph.streaming.job import StreamJob

MAX_DELAY_HOURS = 48

# Spark's initial watermark is the Unix epoch, so the watermark is set on a ``clock`` column that
# shifts event time forward by about 10,000 years.
_CLOCK_OFFSET_MICROS = 10_000 * 365 * 24 * MICROS_PER_HOUR


def _micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def _is_at_or_after(timestamp_col: str, micros: int | None) -> Column:
    """Compare against a literal so the scan can skip older files. ``None`` matches no rows."""
    return F.col(timestamp_col) >= F.timestamp_micros(F.lit(micros).cast("bigint"))


class _Monitor(StreamJob):
    """Base job over on-time link changes of the given ``_KINDS``, deduplicated by ``event_id``."""

    _KINDS: tuple[str, ...] = ("add",)

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        delay = _micros_between("event_at", "received_at")
        clock = F.try_add(F.unix_micros("event_at"), F.lit(_CLOCK_OFFSET_MICROS))
        is_clock_valid = (clock >= MICROS_PER_HOUR).eqNullSafe(True)
        is_on_time = (
            delay.between(0, MAX_DELAY_HOURS * MICROS_PER_HOUR) & is_clock_valid
        )
        # Spark also drops rows that fall exactly on the watermark, hence the extra second.
        changes = (
            stream.filter(
                is_on_time & is_link_change_event() & F.col("kind").isin(*self._KINDS)
            )
            .withColumn("clock", F.timestamp_micros(clock))
            .withWatermark("clock", f"{MAX_DELAY_HOURS} hours 1 second")
            .dropDuplicates(["event_id", "clock"])
        )
        return {
            "monitor": self._monitor(changes),
            "untimely": self._append_files(stream.filter(~is_on_time), "untimely"),
        }

    @abstractmethod
    def _monitor(self, changes: DataFrame) -> DataStreamWriter:
        """Build the streaming query for this monitor."""


class ActivityMonitor(_Monitor):
    """Count adds, removals and distinct active users per UTC hour and state.

    Each batch is first aggregated by hour and user, which gives exact distinct counts without
    storing a set of users. The counts are then added to the hourly table, so hours that are still
    open are visible immediately.
    """

    _KINDS = ("add", "remove")
    _COUNTS = ("add_count", "remove_count", "user_count")

    def __init__(self, folder: Folder, profiles: DataFrame):
        super().__init__(folder)
        self._states = KeyedTable(
            folder / "states", "user_id BIGINT, state STRING", ["user_id"]
        )
        self._states.commit(0, profiles)
        count_fields = ", ".join(f"{name} BIGINT" for name in self._COUNTS)
        state_schema = f"hour_start TIMESTAMP, state STRING, {count_fields}"
        user_schema = f"hour_start TIMESTAMP, user_id BIGINT, {count_fields}"
        self._hours = KeyedTable(
            folder / "hours", state_schema, ["hour_start", "state"]
        )
        # Count deltas per hour and user, from the latest batch that had events for that key.
        self._growth = KeyedTable(
            folder / "growth", user_schema, ["hour_start", "user_id"]
        )

    def result(self) -> DataFrame:
        return self._hours.read()

    def _monitor(self, changes: DataFrame) -> DataStreamWriter:
        hour = F.timestamp_micros(
            epoch_period("event_at", MICROS_PER_HOUR) * MICROS_PER_HOUR
        )
        hourly_events = changes.select(hour.alias("hour_start"), "user_id", "kind")
        return self._for_each_batch(hourly_events, self._apply)

    def _apply(self, hourly_events: DataFrame, batch_id: int) -> None:
        aggs = [
            F.count_if(F.col("kind") == kind).alias(f"{kind}_count")
            for kind in self._KINDS
        ]
        is_new = F.col("stored_user_count").isNull()
        user_counts = self._growth.with_stored(hourly_events, *aggs)
        self._growth.commit(
            batch_id, user_counts.withColumn("user_count", is_new.cast("bigint"))
        )

        deltas = self._growth.changes(batch_id)
        enriched = deltas.join(self._states.lookup(deltas), "user_id", "left")
        hours = deltas.select("hour_start")
        self._hours.commit(
            batch_id, self._hours.plus(enriched.fillna(""), self._COUNTS, keys=hours)
        )


class ConfirmationMonitor(_Monitor):
    """Detect adds that the other user reciprocates within ``within_hours``."""

    _SCHEMA = (
        "first_event_id BIGINT, reply_event_id BIGINT, user_id BIGINT, friend_id BIGINT, "
        "confirmed_at TIMESTAMP"
    )

    def __init__(self, folder: Folder, within_hours: int = 24):
        super().__init__(folder)
        self._within_hours = within_hours

    def result(self) -> DataFrame:
        return self.folder.spark.read.schema(self._SCHEMA).parquet(
            (self.folder / "confirmed").path
        )

    def _monitor(self, changes: DataFrame) -> DataStreamWriter:
        adds = drop_self_loops(changes)
        requests = adds.select(
            F.col("event_id").alias("first_event_id"),
            *LINK_COLUMNS,
            "event_at",
            "clock",
        )
        replies = adds.select("event_id", *LINK_COLUMNS, "event_at", "clock")
        replies = replies.toDF(
            "reply_event_id", "replier_id", "asker_id", "confirmed_at", "replied"
        )
        # The time range only lets Spark evict join state. Interval arithmetic is affected by DST
        # in the session time zone, so the range is padded and the exact filter runs after the join.
        upper_bound = F.col("clock") + F.expr(
            f"INTERVAL {self._within_hours + 2} HOURS"
        )
        joined = requests.join(
            replies,
            (F.col("user_id") == F.col("asker_id"))
            & (F.col("friend_id") == F.col("replier_id"))
            & F.col("replied").between(F.col("clock"), upper_bound),
        )
        delay = _micros_between("event_at", "confirmed_at")
        in_window = F.when(
            delay == 0, F.col("first_event_id") < F.col("reply_event_id")
        ).otherwise(delay <= self._within_hours * MICROS_PER_HOUR)
        confirmed = joined.filter(in_window).select(
            "first_event_id", "reply_event_id", *LINK_COLUMNS, "confirmed_at"
        )
        return self._append_files(confirmed, "confirmed")


class BurstMonitor(_Monitor):
    """Alert on bursts of at least ``min_adds`` adds by one user, at most ``gap_minutes`` apart.

    An alert is emitted as soon as a burst reaches ``min_adds`` and is updated as the burst grows.
    A very active user's burst may never end, so events are not kept in session window state. They
    are pre-aggregated into time buckets (``cell``) one gap wide, and only those buckets and the
    existing bursts are merged per user.
    """

    def __init__(self, folder: Folder, min_adds: int = 10, gap_minutes: int = 5):
        super().__init__(folder)
        self._min_adds = min_adds
        self._gap = gap_minutes * MICROS_PER_MINUTE
        burst_schema = (
            "user_id BIGINT, first_at TIMESTAMP, last_at TIMESTAMP, add_count BIGINT"
        )
        self._key = ["user_id", "first_at"]
        add_schema = "user_id BIGINT, friend_id BIGINT, event_at TIMESTAMP"
        self._adds = BatchLog(folder / "adds", add_schema)
        self._bursts = KeyedTable(folder / "bursts", burst_schema, self._key)
        self._alerts = KeyedTable(
            folder / "alerts", f"{burst_schema}, target_count BIGINT", self._key
        )

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _monitor(self, changes: DataFrame) -> DataStreamWriter:
        return self._for_each_batch(
            changes.select(*LINK_COLUMNS, "event_at"), self._apply
        )

    def _apply(self, adds: DataFrame, batch_id: int) -> None:
        self._adds.commit(batch_id, adds)
        is_alert = F.col("add_count") >= self._min_adds
        updated_bursts, metrics = materialize_with_metrics(
            self._grown_bursts(adds, self._bursts.read(batch_id - 1)),
            earliest=F.min(F.when(is_alert, F.unix_micros("first_at"))),
        )
        tombstones = updated_bursts.select(
            "user_id", F.inline("absorbed"), F.lit(True).alias(IS_REMOVED)
        )
        recent_adds = self._adds.read(batch_id).filter(
            _is_at_or_after("event_at", metrics["earliest"])
        )
        alerts = self._with_target_counts(updated_bursts.filter(is_alert), recent_adds)
        self._alerts.commit(
            batch_id, union_by_name(alerts, tombstones.filter(is_alert))
        )
        self._bursts.commit(batch_id, union_by_name(updated_bursts, tombstones))

    def _cell(self, timestamp_col: str) -> Column:
        return epoch_period(timestamp_col, self._gap)

    def _grown_bursts(self, adds: DataFrame, existing_bursts: DataFrame) -> DataFrame:
        """Merge ``adds`` into the existing bursts and return the new or updated ones.

        The ``absorbed`` column lists the existing bursts whose keys the merge supersedes.
        """
        buckets = adds.groupBy("user_id", self._cell("event_at").alias("cell")).agg(
            F.min("event_at").alias("first_at"),
            F.max("event_at").alias("last_at"),
            F.count("*").alias("add_count"),
        )
        cutoff_micros = adds.agg(F.min(F.unix_micros("event_at")) - self._gap).first()[
            0
        ]
        recent_bursts = existing_bursts.filter(
            _is_at_or_after("last_at", cutoff_micros)
        )
        intervals = buckets.unionByName(
            recent_bursts.join(buckets, "user_id", "left_semi"),
            allowMissingColumns=True,
        )
        user_window = Window.partitionBy("user_id").orderBy("first_at", "cell")
        previous_end = F.max("last_at").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = (
            _micros_between(previous_end, "first_at") <= self._gap
        ).eqNullSafe(True)
        burst_start = F.max(F.when(~is_within_gap, F.col("first_at"))).over(user_window)
        intervals = intervals.withColumn("start", burst_start)
        is_superseded = F.col("cell").isNull() & (F.col("first_at") != F.col("start"))
        bursts = intervals.groupBy("user_id", "start").agg(
            F.max("last_at").alias("last_at"),
            F.sum("add_count").alias("add_count"),
            F.collect_list(
                F.when(is_superseded, F.struct("first_at", "add_count"))
            ).alias("absorbed"),
            F.count("cell").alias("new_cells"),
        )
        return bursts.filter(F.col("new_cells") > 0).withColumnRenamed(
            "start", "first_at"
        )

    def _with_target_counts(self, bursts: DataFrame, adds: DataFrame) -> DataFrame:
        """Add the number of distinct friends added in each burst as ``target_count``.

        A user's adds in one time bucket all belong to the same burst, which allows an equi-join.
        """
        burst_columns = ["user_id", "first_at", "last_at", "add_count"]
        bucket = F.explode(
            F.sequence(self._cell("first_at"), self._cell("last_at"))
        ).alias("cell")
        burst_adds = adds.withColumn("cell", self._cell("event_at")).join(
            bursts.select(*burst_columns, bucket), ["user_id", "cell"]
        )
        return burst_adds.groupBy(*burst_columns).agg(
            F.count_distinct("friend_id").alias("target_count")
        )
