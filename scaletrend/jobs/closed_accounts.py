"""Block erased accounts from re-entering a store, which retains only a hash of each account's id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    format_string,
    get_json_object,
    lit,
    regexp_extract,
    sha2,
    struct,
    to_json,
    unhex,
)

from scaletrend.operators.skew import find_hot_keys, salted_join
from scaletrend.sources.landing import LandingFileSpec
from scaletrend.sources.store import Store
from scaletrend.sources.table import Table

# Maximum number of account hashes for a broadcast join.
MAX_BROADCAST_ACCOUNTS = 500_000

_JOIN_KEY = ["account"]
_SUBJECT_ID_JSON_PATTERN = r'"subject_id"\s*:\s*"(?:[^"\\]++|\\.)*+"'


def hash_subject_id(subject_id: Column | str = "subject_id") -> Column:
    return unhex(sha2(subject_id, 256)).alias("account")


def close_accounts(blocklist: Table, account_hashes: DataFrame) -> None:
    """Add :func:`hash_subject_id` values to the ``blocklist`` of closed accounts, blocking their future input."""
    blocklist.append(
        account_hashes.dropna().distinct().join(blocklist.read(), _JOIN_KEY, "anti")
    )


def filter_open_accounts(aggregates: DataFrame, blocklist: Table) -> DataFrame:
    """Drop subjects that are in the ``blocklist``. Input must be aggregated by day or time slot to avoid hot keys."""
    if not blocklist.version:
        return aggregates
    closed = blocklist.read()
    closed = broadcast(closed) if closed.count() <= MAX_BROADCAST_ACCOUNTS else closed
    return (
        aggregates.withColumn("account", hash_subject_id())
        .join(closed, _JOIN_KEY, "anti")
        .drop(*_JOIN_KEY)
    )


def block_closed_account_records(
    store: Store, records: DataFrame, spec: LandingFileSpec, source: str
) -> DataFrame:
    """Drop the landed ``records`` of closed accounts, tracking them in the store's ``blocked`` table only for counting.

    Malformed lines are also blocked if a closed account's id can still be extracted from them.
    """
    if not store.closed_accounts.version:
        return records
    fallback_id = get_json_object(
        format_string(
            "{%s}", regexp_extract("unreadable", _SUBJECT_ID_JSON_PATTERN, 0)
        ),
        "$.subject_id",
    )
    keyed = records.withColumn(
        "account", hash_subject_id(coalesce("subject_id", fallback_id))
    )
    closed = store.closed_accounts.read()
    can_broadcast = closed.count() <= MAX_BROADCAST_ACCOUNTS
    closed, hot_keys = (
        (broadcast(closed), None)
        if can_broadcast
        else (closed, find_hot_keys(keyed, _JOIN_KEY))
    )

    def join_closed_accounts(how: str) -> DataFrame:
        return salted_join(keyed, closed, _JOIN_KEY, hot_keys, list(spec.required), how)

    record_id = sha2(to_json(struct(lit(source), *spec.required, "unreadable")), 256)
    # Deduplicate before hashing: raw keys compress in a shuffle, but their hashes do not.
    blocked = (
        join_closed_accounts("semi")
        .select(*_JOIN_KEY, *spec.required, "unreadable")
        .distinct()
    )
    store.blocked.upsert(
        blocked.select(
            *_JOIN_KEY, lit(source).alias("source"), record_id.alias("record_id")
        )
    )
    return join_closed_accounts("anti").select(records.columns)


def build_account_report(store: Store, accounts: DataFrame) -> DataFrame:
    """Report the ``closed`` flag, ``blocked`` record count and stored row counts for each distinct ``subject_id``."""
    report = (
        accounts.withColumn("account", hash_subject_id())
        .join(
            store.closed_accounts.read().withColumn("closed", lit(True)),
            _JOIN_KEY,
            "left",
        )
        .join(
            store.blocked.read().groupBy(_JOIN_KEY).agg(count("*").alias("blocked")),
            _JOIN_KEY,
            "left",
        )
        .drop("account")
    )
    tables_to_count = {
        "log_rows": store.measurements,
        "marker_rows": store.markers,
        "quarantined": store.quarantine,
    }
    for name, table in tables_to_count.items():
        report = report.join(
            table.read().groupBy("subject_id").agg(count("*").alias(name)),
            "subject_id",
            "left",
        )
    return report.fillna(0).fillna(False)
