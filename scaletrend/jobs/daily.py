"""Incremental refresh of materialized daily means."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    lit,
    size,
    when,
)

from scaletrend.clock import Clock
from scaletrend.operators.bloom import bloom_prefilter, prefilter_for_join
from scaletrend.operators.daily import daily_means, dated
from scaletrend.operators.day_sums import (
    apply_deltas,
    compute_daily_deltas,
    aggregate_daily_sums,
)
from scaletrend.schemas import CACHE_MANIFEST, CACHED_DAILY, DAY_KEY
from scaletrend.sources.layout import (
    collect_epoch_days,
    collect_subjects_if_few,
    repartition_by_day_range,
)
from scaletrend.sources.scratch import observed, staging
from scaletrend.sources.store import LOG_VERSION, Store, log_partition_month
from scaletrend.sources.table import Table

MAX_AGE = timedelta(seconds=1800)

_SUBJECT_KEY = ["subject_id"]

# Writer id used to tag the cache manifest with the log version whose subjects it lists.
_LISTED = "listed"


def refresh_daily(spark: SparkSession, store_path: str) -> DataFrame:
    """Incrementally refresh the store's daily means from its log, updating only the days that changed.

    Each refresh records the log version it processed, so the next one picks up all later changes, regardless of
    which jobs made them or whether those jobs completed. New readings are added to the stored daily sums and replaced
    ones are subtracted, without scanning unchanged readings. The first refresh, and the first after the log is
    replaced, does a full rebuild. Returns the daily rows written, with their ``action`` and ``old_weight``.
    """
    store = Store(spark, store_path)
    log = store.measurements
    last_version = int(store.daily.position(LOG_VERSION) or 0)
    tag = f"{LOG_VERSION}:{log.version}"
    if last_version == log.version:
        return _as_inserts(store.daily.read().limit(0))
    if not last_version or last_version < log.first_version:
        # Most days have one reading, which is narrower than its aggregate row, so shuffle the raw readings directly
        # to their output partition.
        readings, partition_keys = repartition_by_day_range(dated(log.read()))
        return _as_inserts(
            store.daily.replace(
                aggregate_daily_sums(readings, partition_keys), tag, arranged=True
            )
        )

    with staging(spark) as stage:
        deltas, days = observed(
            stage,
            compute_daily_deltas(log.changes_after(last_version)),
            collect_epoch_days(col("date")),
        )
        merged = apply_deltas(
            prefilter_for_join(
                store.scan_daily(days, collect_subjects_if_few(deltas)),
                deltas.select(DAY_KEY),
            ),
            deltas,
        )
        changes, recompute_days = observed(
            stage, merged, collect_epoch_days(when(col("recount"), col("date")))
        )
        if recompute_days:
            to_recompute = changes.filter("recount").select(
                *DAY_KEY, "old_weight", "action", "recount"
            )
            candidates = store.scan_dates(
                recompute_days, subject_ids=collect_subjects_if_few(to_recompute)
            )
            recomputed = aggregate_daily_sums(
                bloom_prefilter(
                    candidates, to_recompute.select(DAY_KEY), to_recompute.count()
                )
            )
            changes = changes.filter(~col("recount")).unionByName(
                recomputed.join(to_recompute, DAY_KEY)
            )
        updates = changes.drop("recount").withColumn(
            "deleted", col("action") == "delete"
        )
        return store.daily.upsert(updates, tag).drop("deleted")


def refresh_daily_if_materialized(store: Store) -> None:
    """Refresh the store's daily means if they have been materialized before."""
    if store.daily.version:
        refresh_daily(store.spark, store.root)


def _as_inserts(daily_df: DataFrame) -> DataFrame:
    return daily_df.withColumns(
        {"old_weight": lit(None).cast("double"), "action": lit("insert")}
    )


def cached_daily_table(spark: SparkSession, path: str) -> Table:
    """Return the cache maintained by :func:`materialize_daily`. A write replaces all rows of each subject written."""
    return Table(spark, path, CACHED_DAILY, _SUBJECT_KEY)


def cache_roster(spark: SparkSession, path: str) -> Table:
    """Return the cache manifest: each subject in the log, the months it has readings in, and its last refresh time."""
    return Table(spark, f"{path}/roster", CACHE_MANIFEST, _SUBJECT_KEY)


def materialize_daily(
    spark: SparkSession,
    store_path: str,
    cache_path: str,
    clock: Clock,
    max_age: timedelta = MAX_AGE,
    forced: DataFrame | None = None,
) -> DataFrame:
    """Rebuild the cached daily means of subjects that are uncached, stale or ``forced``.

    Rows are stale once their age reaches ``max_age``. Only readings ingested by the clock's time are included. A
    manifest that tracks log writes identifies the subjects to rebuild, so the log scan is pruned to their month
    partitions, and to their Parquet pages if there are few subjects. The next run recovers from an interrupted one.
    Returns the full cache.
    """
    store = Store(spark, store_path)
    if not store.measurements.version:
        raise FileNotFoundError(
            f"{store_path} has no measurement log; rebuilding would blank the cache"
        )
    cache = cached_daily_table(spark, cache_path)
    manifest = cache_roster(spark, cache_path)
    ingested_at = col("ingested_at")
    tag = f"{_LISTED}:{store.measurements.version}"
    is_fresh = (col("refreshed_at") > clock.now - max_age) & ~col("forced")
    # Dynamic partition pruning needs a comparison predicate on the filtering side; a boolean flag does not qualify.
    state = when(is_fresh, "fresh").otherwise("due")
    with staging(spark) as stage:
        with_state = _get_current_roster(
            store.measurements, manifest, forced
        ).withColumn("state", state)
        subjects, fresh_count = observed(stage, with_state, count_if(is_fresh))
        stale = subjects.filter(col("state") == "due")
        log = store.scan_measurements(
            collect_subjects_if_few(stale), stale.select(explode("months"))
        )
        means = daily_means(
            log.filter(ingested_at.isNull() | (ingested_at <= clock.now))
        ).join(stale, _SUBJECT_KEY, "semi")
        rebuilt = means.withColumn("refreshed_at", lit(clock.now)).select(
            CACHED_DAILY.names
        )
        if fresh_count:
            tombstones = stale.select(*_SUBJECT_KEY, lit(True).alias("deleted"))
            written = cache.upsert(
                rebuilt.unionByName(tombstones, allowMissingColumns=True)
            )
        else:
            written = cache.replace(rebuilt)
        # A subject with no visible readings yet has no cached rows, so it remains due for a rebuild.
        refresh_times = written.groupBy(_SUBJECT_KEY).agg(
            F.max("refreshed_at").alias("refreshed_at")
        )
        refreshed = stale.drop("refreshed_at").join(refresh_times, _SUBJECT_KEY, "left")
        manifest.upsert(
            refreshed.unionByName(subjects.filter(is_fresh & col("written"))).select(
                CACHE_MANIFEST.names
            ),
            tag,
        )
    return cache.read()


def _get_current_roster(
    log: Table, manifest: Table, forced: DataFrame | None
) -> DataFrame:
    """Merge newer log writes into the manifest, flagging subjects that have been ``written`` since or are ``forced``."""
    last_version = int(manifest.position(_LISTED) or 0)
    new_rows = (
        log.written_after(last_version)
        if last_version and last_version >= log.first_version
        else log.read()
    )
    updates = new_rows.groupBy(_SUBJECT_KEY).agg(
        collect_set(log_partition_month()).alias("months"), lit(True).alias("written")
    )
    entries = (
        manifest.read()
        .unionByName(updates, allowMissingColumns=True)
        .withColumn("forced", lit(False))
    )
    if forced is not None:
        entries = entries.unionByName(
            forced.select(*_SUBJECT_KEY, lit(True).alias("forced")),
            allowMissingColumns=True,
        )
    merged = entries.groupBy(_SUBJECT_KEY).agg(
        array_distinct(flatten(collect_list("months"))).alias("months"),
        *(F.max(name).alias(name) for name in ("refreshed_at", "written", "forced")),
    )
    return merged.filter(size("months") > 0)
