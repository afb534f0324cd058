"""Funnel metrics computed in batch over the whole topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from adfunnel.functions.event_time import date_and_hour
from adfunnel.operators.events import fill_missing, job_messages
from adfunnel.operators.funnel import funnel
from adfunnel.schemas import CLICK, CONVERSION, QUALIFIED, REPORT_KEYS, UNQUALIFIED

_GROUP_COLUMNS = (
    "job_id",
    "ts",
    "dates",
    "hours",
    "publisher_id",
    "campaign_id",
    "group_id",
)


def clicks_per_group(messages: DataFrame) -> DataFrame:
    """Compute clicks, mean bid and spend per report group. Includes clicks with a null `ts`, as they are billed too."""
    groups = funnel(fill_missing(job_messages(messages, [CLICK]))).withColumns(
        date_and_hour()
    )
    return groups.select(*_GROUP_COLUMNS, "bid_set", "clicks", "spend_hour")


def applications_per_group(messages: DataFrame) -> DataFrame:
    """Count applications and qualification outcomes per report group and event type, even if `ts` is null."""
    events = fill_missing(job_messages(messages, [CONVERSION, QUALIFIED, UNQUALIFIED]))
    groups = events.groupBy(*REPORT_KEYS, "custom_track").agg(
        count("*").alias("applications")
    )
    return groups.withColumns(date_and_hour()).select(
        *_GROUP_COLUMNS, "custom_track", "applications"
    )
