"""Collect task read and shuffle metrics from the Spark event log."""

import json
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class QueryMetrics:
    """Rows read (``rows``) and scan metadata (``scans``) per stored table, plus shuffle and input totals."""

    rows: Counter = field(default_factory=Counter)
    scans: dict[str, list[dict]] = field(default_factory=dict)
    shuffled: int = 0
    shuffled_bytes: int = 0
    input_rows: int = 0


@contextmanager
def metered(spark: SparkSession, folder: Path) -> Iterator[QueryMetrics]:
    """Log the block's Spark events to ``folder``, which must be empty. The yielded metrics are populated on exit."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = QueryMetrics()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty(120_000)
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty(120_000)
        context.removeSparkListener(listener)
        listener.stop()

    table_by_accumulator = {}
    rows_by_accumulator = Counter()
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        for node in _iter_plan_nodes(event.get("sparkPlanInfo")):
            if table := re.search(
                r"/(\w+)/segment=", node["metadata"].get("Location", "")
            ):
                metrics.scans.setdefault(table[1], []).append(node["metadata"])
                table_by_accumulator |= {
                    m["accumulatorId"]: table[1]
                    for m in node["metrics"]
                    if m["name"].endswith("output rows")
                }
        if event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            metrics.shuffled += event["Task Metrics"]["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics.shuffled_bytes += event["Task Metrics"]["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            metrics.input_rows += event["Task Metrics"]["Input Metrics"]["Records Read"]
            for update in event["Task Info"]["Accumulables"]:
                if update.get("Name") == "number of output rows":
                    rows_by_accumulator[update["ID"]] += int(update["Update"])
    for accumulator_id, table in table_by_accumulator.items():
        metrics.rows[table] += rows_by_accumulator[accumulator_id]


def _iter_plan_nodes(plan: dict | None) -> Iterator[dict]:
    if plan:
        yield plan
        for child in plan["children"]:
            yield from _iter_plan_nodes(child)
