"""Pure-Python reference implementation that builds the measurement log by applying a snapshot's deliveries sequentially."""

import math
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from itertools import count

import pyarrow.parquet as pq

from scaletrend import schemas
from scaletrend.plans.inputs_sql import PAYLOADS_CTE
from scaletrend.sources.snapshot import SNAPSHOT_CLOCK, table_path
from tests.builders import make_arrow_table
from tests.compare import run_sql

NOW = SNAPSHOT_CLOCK.now
TODAY = SNAPSHOT_CLOCK.today
COLUMNS = ["subject_id", "doc_id", "date", "weight", "body_fat", "source", "entry_seq"]


class ReferenceAccount:
    def __init__(self):
        self.rows, self.entries = {}, set()
        self.markers = {
            "summary": date(2025, 1, 1),
            "group": TODAY - timedelta(days=300),
        }

    def summary(self, payloads):
        accepted = [
            p
            for p in payloads
            if p["weight"] is not None and self.markers["summary"] <= p["date"] <= TODAY
        ]
        for payload in accepted:
            if all(
                row["weight"] != payload["weight"] for row in self._on(payload["date"])
            ):
                self._append(payload | {"source": "summary"})
            self.markers["summary"] = max(self.markers["summary"], payload["date"])

    def group(self, records):
        start_epoch = datetime.combine(
            self.markers["group"], datetime.min.time(), UTC
        ).timestamp()
        for measure_group in filter(None, records[0]["measuregrps"] or []):
            measures = (
                m
                for m in measure_group["measures"] or []
                if m and None not in m.values()
            )
            values_by_type = {
                m["type"]: m["value"] * float(f"1e{m['unit']}") for m in measures
            }
            if (
                1 in values_by_type
                and measure_group["date"] is not None
                and start_epoch <= measure_group["date"] <= NOW.timestamp()
            ):
                reading_date = datetime.fromtimestamp(measure_group["date"], UTC).date()
                self.rows[f"{reading_date}"] = dict(
                    date=reading_date,
                    weight=values_by_type[1],
                    body_fat=values_by_type.get(6),
                    source="group",
                )
                self.markers["group"] = max(self.markers["group"], reading_date)

    def manual(self, records):
        weight, body_fat, entry_seq = (
            records[0][name] for name in ("weight", "body_fat", "entry_seq")
        )
        if (
            entry_seq not in self.entries
            and 30 <= (weight or 0) <= 200
            and 0 <= (body_fat or 0) <= 100
        ):
            values = {
                "weight": round(weight, 2),
                "body_fat": round(body_fat, 1) if body_fat else None,
                "entry_seq": entry_seq,
            }
            self._append(
                values | {"date": records[0]["date"] or TODAY, "source": "manual"}
            )

    def _on(self, reading_date):
        return [row for row in self.rows.values() if row["date"] == reading_date]

    def _append(self, row):
        candidate_ids = (
            f"{row['date']}_{n}" for n in count(len(self._on(row["date"])) + 1)
        )
        self.rows[
            next(doc_id for doc_id in candidate_ids if doc_id not in self.rows)
        ] = row


def one_at_a_time(data_dir):
    def read_rows(table_name):
        return pq.read_table(table_path(data_dir, table_name)).to_pylist()

    accounts = defaultdict(ReferenceAccount)
    deliveries = defaultdict(list)
    enrolled_ids = {s["subject_id"] for s in read_rows("subjects")}
    for row in read_rows("measurements"):
        accounts[row["subject_id"]].rows[row["doc_id"]] = row
        accounts[row["subject_id"]].entries.add(row["entry_seq"])
    for marker in read_rows("sync_markers"):
        if marker["last_date"]:
            accounts[marker["subject_id"]].markers[marker["source"]] = marker[
                "last_date"
            ]
    payloads = run_sql(f"WITH {PAYLOADS_CTE} FROM payloads", data_dir).to_pylist()
    for source_rank, records in enumerate(
        [payloads, read_rows("group_feed"), read_rows("manual_entries")]
    ):
        for record in records:
            if source_rank == 2 or record["subject_id"] in enrolled_ids:
                deliveries[
                    record["subject_id"],
                    record.get("fetch_seq", record.get("entry_seq")),
                    source_rank,
                ].append(record)
    for (subject_id, _, source_rank), records in sorted(deliveries.items()):
        (ReferenceAccount.summary, ReferenceAccount.group, ReferenceAccount.manual)[
            source_rank
        ](accounts[subject_id], records)

    measurements = [
        row | {"subject_id": subject_id, "doc_id": doc_id}
        for subject_id, account in accounts.items()
        for doc_id, row in account.rows.items()
    ]
    for row in measurements:
        row |= {
            name: None
            for name in ("weight", "body_fat")
            if not math.isfinite(row[name] or 0)
        }
    return make_arrow_table(schemas.MEASUREMENTS, measurements).select(COLUMNS)
