"""Schemas for all input and stored tables. Weights are in kg, body fat in percent."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SUMMARY = "summary"
GROUP = "group"
MANUAL = "manual"
FEEDS = (SUMMARY, GROUP)

DAY_KEY = ["subject_id", "date"]
DOC_KEY = ["subject_id", "doc_id"]
FEED_KEY = ["subject_id", "source"]

_TEXT = StringType()
_BYTES = BinaryType()
_FLAG = BooleanType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE, _TIME = DateType(), TimestampType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with ``fields`` appended."""
    return StructType([*schema, *_struct(**fields)])


# Inputs

SUBJECTS = _struct(
    subject_id=_TEXT,
    competition_id=_TEXT,
    is_anchor=_FLAG,
    start_weight=_DOUBLE,
    start_date=_DATE,
    end_date=_DATE,
    monthly_rate=_DOUBLE,
)
MEASUREMENTS = _struct(
    subject_id=_TEXT,
    doc_id=_TEXT,
    date=_DATE,
    weight=_DOUBLE,
    body_fat=_DOUBLE,
    source=_TEXT,
    ingested_at=_TIME,
    entry_seq=_LONG,
)
SYNC_MARKERS = _struct(subject_id=_TEXT, source=_TEXT, last_date=_DATE)
SUMMARY_FEED = _struct(subject_id=_TEXT, fetch_seq=_LONG, date=_DATE, payload=_TEXT)
_MEASURE = _struct(type=_INT, value=_LONG, unit=_INT)
GROUP_FEED = _struct(
    subject_id=_TEXT,
    fetch_seq=_LONG,
    measuregrps=ArrayType(_struct(date=_LONG, measures=ArrayType(_MEASURE))),
)
MANUAL_ENTRIES = _struct(
    subject_id=_TEXT, entry_seq=_LONG, date=_DATE, weight=_DOUBLE, body_fat=_DOUBLE
)
RAW_DOCUMENTS = _struct(subject_id=_TEXT, doc_id=_TEXT, body=_TEXT)
VIEW_REQUESTS = _struct(
    request_id=_LONG,
    subject_id=_TEXT,
    requested_at=_TIME,
    time_range=_TEXT,
    trend_type=_TEXT,
    show_trends=_FLAG,
    force_refresh=_FLAG,
)

# Stored tables

LOG = extend_schema(MEASUREMENTS, fetch_seq=_LONG)
QUARANTINE = _struct(
    record_id=_TEXT,
    source=_TEXT,
    subject_id=_TEXT,
    item_id=_TEXT,
    date=_DATE,
    reason=_TEXT,
    body=_TEXT,
    record=_TEXT,
)
FETCHES = _struct(subject_id=_TEXT, source=_TEXT, fetch_seq=_LONG, last_date=_DATE)
SUBMISSIONS = _struct(subject_id=_TEXT, entry_seq=_LONG)
CLOSED_ACCOUNTS = _struct(account=_BYTES)
BLOCKED_RECORDS = _struct(account=_BYTES, source=_TEXT, record_id=_TEXT)
RUN_FILES = _struct(run=_INT, source=_TEXT, path=_TEXT, length=_LONG, modified_at=_TIME)
RUN_REPORTS = _struct(
    run=_INT,
    subject_id=_TEXT,
    source=_TEXT,
    delivered=_LONG,
    rejected=_LONG,
    no_weight=_LONG,
    inserted=_LONG,
    replaced=_LONG,
    skipped=_LONG,
)
_DAY_MEANS = _struct(subject_id=_TEXT, date=_DATE, weight=_DOUBLE, body_fat=_DOUBLE)
DAILY = extend_schema(_DAY_MEANS, readings=_LONG, last_ingested_at=_TIME)
_SUM_FIELD_TYPES = {"count": _LONG, "infinite": _LONG, "high": _DOUBLE, "low": _DOUBLE}
DAILY_SUMS = extend_schema(
    DAILY,
    timed=_LONG,
    **{
        f"{metric}_{suffix}": data_type
        for metric in ("weight", "body_fat")
        for suffix, data_type in _SUM_FIELD_TYPES.items()
    },
)
CACHED_DAILY = extend_schema(_DAY_MEANS, refreshed_at=_TIME)
CACHE_MANIFEST = _struct(subject_id=_TEXT, months=ArrayType(_INT), refreshed_at=_TIME)

# Serving tables for the progress page

DAILY_SERIES = _struct(
    subject_id=_TEXT,
    date=_DATE,
    point_idx=_INT,
    weight=_DOUBLE,
    body_fat=_DOUBLE,
    readings=_LONG,
)
CHART_SERIES = _struct(
    subject_id=_TEXT, series=_TEXT, point_idx=_INT, date=_DATE, value=_DOUBLE
)
VIEW_AXES = _struct(
    subject_id=_TEXT,
    preset=_TEXT,
    window_start=_DATE,
    window_end=_DATE,
    range_min=_DOUBLE,
    range_max=_DOUBLE,
)
REFRESH_COUNTS = _struct(subject_id=_TEXT, refreshes=_INT)
PUBLISHED_SETTINGS = _struct(
    subject_id=_TEXT, competition_id=_TEXT, digest=_BYTES, pending=_FLAG
)
PROGRESS = _struct(
    subject_id=_TEXT,
    status=_TEXT,
    start_weight=_DOUBLE,
    latest_weight=_DOUBLE,
    goal_weight=_DOUBLE,
    loss=_DOUBLE,
    pct_of_goal=_DOUBLE,
)
PROGRESS_REPORT = _struct(
    subject_id=_TEXT,
    start_label=_TEXT,
    latest_label=_TEXT,
    loss_label=_TEXT,
    goal_label=_TEXT,
)

# Tables maintained by streaming jobs

LIVE_PROGRESS = _struct(
    subject_id=_TEXT,
    start_weight=_DOUBLE,
    latest_date=_DATE,
    latest_weight=_DOUBLE,
    pct_of_goal=_DOUBLE,
)
PROGRESS_ENDPOINTS = _struct(
    subject_id=_TEXT, start_date=_DATE, date=_DATE, weight=_DOUBLE
)
FEED_HEALTH = _struct(
    date=_DATE,
    payloads=_LONG,
    with_weight=_LONG,
    no_weight=_LONG,
    malformed=_LONG,
    malformed_share=_DOUBLE,
)
WEIGHIN_SESSIONS = _struct(
    subject_id=_TEXT,
    started_at=_TIME,
    ended_at=_TIME,
    weighins=_LONG,
    min_weight=_DOUBLE,
    max_weight=_DOUBLE,
)
WEIGHIN_SLOTS = extend_schema(WEIGHIN_SESSIONS, slot=_LONG)
SLOTTED_SESSIONS = extend_schema(WEIGHIN_SESSIONS, first_slot=_LONG, last_slot=_LONG)
SUBJECT_WRITES = _struct(
    subject_id=_TEXT,
    window_start=_TIME,
    writes=_LONG,
    first_date=_DATE,
    last_date=_DATE,
    slot=_LONG,
)
REFRESH_SIGNALS = _struct(
    competition_id=_TEXT,
    window_start=_TIME,
    writes=_LONG,
    changed_subjects=_LONG,
    first_date=_DATE,
    last_date=_DATE,
)
