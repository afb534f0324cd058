"""Schemas for tables, files and messages."""

from pyspark.sql.types import (
    BinaryType,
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

_TEXT = StringType()
_DOUBLE = DoubleType()
_INT = IntegerType()
_LONG = LongType()
_DATE, _TIME = DateType(), TimestampType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# The custom_track values for the funnel stages.
CLICK = "click"
CONVERSION = "conversion"
QUALIFIED = "qualified"
UNQUALIFIED = "unqualified"
FUNNEL_TRACKS = (CLICK, CONVERSION, QUALIFIED, UNQUALIFIED)

# Columns that identify the ad an event belongs to.
AD_IDS = ("job_id", "publisher_id", "campaign_id", "group_id")

# Tracking columns in export order: the primary key, then the rest alphabetically.
TRACKING = _build_schema(
    create_time=_TEXT,
    bid=_DOUBLE,
    bn=_TEXT,
    campaign_id=_DOUBLE,
    cd=_DOUBLE,
    custom_track=_TEXT,
    de=_TEXT,
    dl=_TEXT,
    dt=_TEXT,
    ed=_TEXT,
    ev=_DOUBLE,
    group_id=_DOUBLE,
    id=_TEXT,
    job_id=_DOUBLE,
    md=_TEXT,
    publisher_id=_DOUBLE,
    rl=_TEXT,
    sr=_TEXT,
    ts=_TEXT,
    tz=_DOUBLE,
    ua=_TEXT,
    uid=_TEXT,
    utm_campaign=_TEXT,
    utm_content=_TEXT,
    utm_medium=_TEXT,
    utm_source=_TEXT,
    utm_term=_TEXT,
    v=_DOUBLE,
    vp=_TEXT,
)

# Each export line contains a sequential row index followed by the tracking columns.
EXPORT_CELLS = StructType([StructField("number", _INT), *TRACKING])
EXPORT_LINES = _build_schema(
    line_id=_LONG, load_date=_DATE, file_name=_TEXT, line_no=_LONG, line_text=_TEXT
)

TOPIC = _build_schema(
    msg_offset=_LONG, msg_partition=_INT, appended_at=_TIME, msg_value=BinaryType()
)

# Event message payload. create_time lets consumers detect replayed messages.
MESSAGE = _build_schema(
    ts=_TEXT,
    job_id=_DOUBLE,
    custom_track=_TEXT,
    bid=_DOUBLE,
    campaign_id=_DOUBLE,
    group_id=_DOUBLE,
    publisher_id=_DOUBLE,
    create_time=_TEXT,
)
EVENT_VALUES = (
    "job_id",
    "custom_track",
    "bid",
    "campaign_id",
    "group_id",
    "publisher_id",
)
EVENT_FIELDS = ("ts", *EVENT_VALUES)

JOBS = _build_schema(
    id=_LONG,
    company_id=_INT,
    title=_TEXT,
    category=_TEXT,
    city=_TEXT,
    description=_TEXT,
)
JOB_RECORDS = _build_schema(record_no=_LONG, record_text=_TEXT)
JOB_CHANGES = _build_schema(
    change_id=_LONG, id=_LONG, changed_at=_TIME, op=_TEXT, company_id=_INT, title=_TEXT
)

# Report schema exposed to downstream consumers.
REPORT = _build_schema(
    job_id=_DOUBLE,
    ts=_TIME,
    dates=_DATE,
    hours=_INT,
    publisher_id=_DOUBLE,
    company_id=_INT,
    campaign_id=_DOUBLE,
    group_id=_DOUBLE,
    bid_set=_DOUBLE,
    clicks=_LONG,
    spend_hour=_DOUBLE,
    conversion=_LONG,
    qualified_application=_LONG,
    disqualified_application=_LONG,
    sources=_TEXT,
)
REPORT_REQUIRED = ("job_id", "sources")
REPORT_KEYS = ("job_id", "ts", "publisher_id", "campaign_id", "group_id")
REPORT_COUNTS = {
    CLICK: "clicks",
    CONVERSION: "conversion",
    QUALIFIED: "qualified_application",
    UNQUALIFIED: "disqualified_application",
}
