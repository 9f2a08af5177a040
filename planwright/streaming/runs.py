"""Streaming jobs that match generate runs to their outcomes and generated files.

A late event can update a row that was already emitted, which a stream-stream join cannot do.
Instead, one side is persisted in a table, and each batch recomputes only the rows it can affect.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planwright import rules
from planwright.functions.logic import null_as_false
from planwright.functions.times import seconds_between, time_bucket
from planwright.operators.actions import run_ends, run_starts
from planwright.operators.joins import lookup_join, semi_join, replace_matching
from planwright.operators.runs import first_outcomes
from planwright.sources import schemas
from planwright.sources.schemas import ACTION_LOG, GENERATED_FILE, RUN_OWNER_KEY, Table
from planwright.sources.scratch import materialize
from planwright.sources.stored import Batch, Partition, StoredTable
from planwright.sources.warehouse import Warehouse
from planwright.streaming.feed import Feed

FILE_TOLERANCE = timedelta(minutes=1)
RUN_KEY = [*RUN_OWNER_KEY, "started_at"]

_OWNER_SCHEMA = dict.fromkeys(RUN_OWNER_KEY, "string")
REPORTED_ENDS = Table(
    "reported_run_ends",
    _OWNER_SCHEMA
    | {"ended_at": "timestamp_ntz", "end_status": "string", "end_code": "string"},
    period_column="ended_at",
    bucket_column="pillar",
)
TRACKED_RUNS = Table(
    "tracked_runs",
    _OWNER_SCHEMA
    | {
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "status": "string",
        "status_code": "string",
        "seconds": "bigint",
    },
    period_column="ended_at",
    bucket_column="pillar",
)
FILE_TIMES = Table(
    "file_times",
    {"pillar": "string", "inserted_at": "timestamp_ntz"},
    period_column="inserted_at",
)
ALERTS = schemas.unpartitioned(
    "missing_file_alerts", **_OWNER_SCHEMA, ended_at="timestamp_ntz"
)


def track_runs(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Match each distinct run start to its first outcome, marking unmatched runs as running."""
    return first_outcomes(starts, ends, RUN_OWNER_KEY).select(
        *RUN_OWNER_KEY,
        "started_at",
        "ended_at",
        F.coalesce("end_status", F.lit(rules.RUNNING)).alias("status"),
        F.col("end_code").alias("status_code"),
        seconds_between(F.col("started_at"), F.col("ended_at")).alias("seconds"),
    )


def _get_active_owners(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Return the first event time and the first and last end times per pillar and user."""
    return (
        starts.unionByName(ends, allowMissingColumns=True)
        .groupBy(*RUN_OWNER_KEY)
        .agg(
            F.min(F.least("started_at", "ended_at")).alias("first_event"),
            F.min("ended_at").alias("first_end"),
            F.max("ended_at").alias("last_end"),
        )
    )


def _read_open_or_ended_since(
    table: StoredTable, start_partitions: set[Partition]
) -> DataFrame:
    """Read each bucket in ``start_partitions`` from its earliest given month on, plus open rows."""
    start_months = {
        part.bucket: part.period for part in sorted(start_partitions, reverse=True)
    }
    candidates = (part for part in table.partitions if part.bucket in start_months)
    return table.read(
        {part for part in candidates if part.period >= start_months[part.bucket]}
    )


def _find_affected_runs(tracked_runs: DataFrame, owners: DataFrame) -> DataFrame:
    """Return the tracked runs that overlap the time range of their owner's new end events."""
    return (
        lookup_join(tracked_runs, owners, RUN_OWNER_KEY, "inner")
        .filter(F.col("started_at") <= F.col("last_end"))
        .filter(F.isnull("ended_at") | (F.col("ended_at") >= F.col("first_end")))
        .select(*RUN_OWNER_KEY, "started_at")
    )


def stream_run_tracker(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Upsert each run's start and outcome into ``tracked_runs`` and return that table.

    Events may arrive out of order: outcomes are persisted in ``reported_run_ends`` to match late
    starts, and a late-arriving outcome replaces one with a later event time. Both tables are
    partitioned by pillar and end month, so a batch reads only its pillars' open runs and the rows
    that ended since its events.
    """
    ends_table = warehouse.open(REPORTED_ENDS)
    runs_table = warehouse.open(TRACKED_RUNS)

    def process_batch(actions: DataFrame, batch: Batch) -> None:
        starts = run_starts(actions)
        ends = run_ends(actions).dropna(
            subset=[*RUN_OWNER_KEY, "ended_at", "end_status"]
        )
        ends_table.append(ends.distinct(), batch)
        owners = materialize(_get_active_owners(starts, ends))
        start_partitions = runs_table.partitions_of(
            owners.withColumn("ended_at", F.col("first_event"))
        )
        recent_runs = _read_open_or_ended_since(runs_table, start_partitions)
        affected_starts = starts.union(_find_affected_runs(recent_runs, owners))
        outcomes = semi_join(
            _read_open_or_ended_since(ends_table, start_partitions),
            owners,
            RUN_OWNER_KEY,
        )
        runs = materialize(track_runs(affected_starts, outcomes))
        partitions = runs_table.partitions_of(semi_join(recent_runs, runs, RUN_KEY))
        runs_table.replace(
            partitions,
            replace_matching(runs_table.read(partitions), runs, RUN_KEY, runs),
            batch,
        )

    actions = feed.read(warehouse.spark, ACTION_LOG)
    run_events = actions.filter(
        F.col("action").isin(rules.GENERATE, rules.RUN_END)
    ).drop("module")
    feed.run(warehouse, "run_tracker", run_events, process_batch)
    return runs_table.read()


def replay_run_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``stream_run_tracker`` on the full action log, writing to a scratch directory."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return stream_run_tracker(warehouse, Feed.replay(warehouse, ACTION_LOG))


def find_successes_without_file(successes: DataFrame, files: DataFrame) -> DataFrame:
    """Return successful runs whose pillar has no file within ``FILE_TOLERANCE`` of ``ended_at``.

    With time buckets as wide as the tolerance, a file covers all of its own bucket, the start of
    the next and the end of the previous one. Aggregating file coverage per bucket turns the range
    join into an equi-join and prevents a run from matching multiple files.
    """
    inserted_at = F.col("inserted_at")
    offset = F.col("offset")
    ended_at = F.col("ended_at")
    coverage = (
        files.withColumn("offset", F.explode(F.lit([-1, 0, 1])))
        .groupBy(
            "pillar", (time_bucket(inserted_at, FILE_TOLERANCE) + offset).alias("slot")
        )
        .agg(
            F.max(F.when(offset >= 0, inserted_at + FILE_TOLERANCE)).alias("until"),
            F.min(F.when(offset < 0, inserted_at - FILE_TOLERANCE)).alias("since"),
        )
    )
    has_file = null_as_false(
        (ended_at <= F.col("until")) | (ended_at >= F.col("since"))
    )
    bucketed = successes.withColumn("slot", time_bucket(ended_at, FILE_TOLERANCE))
    return (
        lookup_join(bucketed, coverage, ["pillar", "slot"])
        .filter(~has_file)
        .select(successes.columns)
    )


def stream_missing_files(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Alert on successful runs with no matching generated file for their pillar.

    Returns the ``missing_file_alerts`` table. An alert is raised immediately and retracted if
    the file arrives later.
    """
    spark = warehouse.spark
    file_times = warehouse.open(FILE_TIMES)
    alerts = warehouse.open(ALERTS)

    def process_batch(events: DataFrame, batch: Batch) -> None:
        files = events.select(*FILE_TIMES.columns).dropna().distinct()
        successes = events.select(*ALERTS.columns).dropna().distinct()
        file_times.append(files, batch)
        bounds = F.array(
            F.col("ended_at") - FILE_TOLERANCE, F.col("ended_at") + FILE_TOLERANCE
        )
        partitions = file_times.partitions_of(
            successes.select(F.explode(bounds).alias("inserted_at"))
        )
        new_alerts = find_successes_without_file(successes, file_times.read(partitions))
        unresolved_alerts = find_successes_without_file(alerts.read(), files)
        alerts.overwrite(new_alerts.union(unresolved_alerts).distinct(), batch)

    ends = run_ends(feed.read(spark, ACTION_LOG))
    success_events = ends.filter(F.col("end_status") == rules.COMPLETED).select(
        *ALERTS.columns
    )
    file_events = feed.read(spark, GENERATED_FILE).select(*FILE_TIMES.columns)
    all_events = success_events.unionByName(file_events, allowMissingColumns=True)
    feed.run(warehouse, "missing_files", all_events, process_batch)
    return alerts.read()


def replay_missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``stream_missing_files`` on all actions and files, writing to a scratch directory."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return stream_missing_files(
        warehouse, Feed.replay(warehouse, ACTION_LOG, GENERATED_FILE)
    )
