"""Job co-occurrence and PageRank based on visitor clicks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, to_date, unix_seconds, when

from adfunnel.operators.companions import top_cooccurring_items
from adfunnel.operators.events import stored_clicks
from adfunnel.operators.random_walks import page_rank
from adfunnel.operators.sequences import with_previous_visitor_event
from adfunnel.plans.visitors.sessions import SESSION_GAP_SECONDS
from adfunnel.scratch import materialize


def jobs_clicked_together(tracking: DataFrame, top_n: int = 5) -> DataFrame:
    """For each job, return the `top_n` jobs most often clicked by the same visitor on the same day.

    `confidence` is the share of the job's visitor-days that include the related job.
    """
    visitor_day = struct("uid", to_date("ts").alias("dates"))
    clicks = stored_clicks(tracking.filter(col("uid").isNotNull()))
    basket_items = materialize(
        clicks.select(
            visitor_day.alias("basket"), col("job_id").alias("item")
        ).distinct()
    )
    return (
        top_cooccurring_items(basket_items, top_n)
        .join(basket_items.groupBy("item").count(), "item")
        .select(
            col("item").alias("job_id"),
            "place",
            col("companion").alias("related_job_id"),
            col("shared").alias("shared_days"),
            (col("shared") / col("count")).alias("confidence"),
        )
    )


def navigation_rank(
    tracking: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Compute the PageRank of every clicked job over the graph of visitor transitions between job ads."""
    clicks = stored_clicks(tracking).select("uid", "ts", "create_time", "job_id")
    elapsed = unix_seconds("ts") - unix_seconds("previous.ts")
    is_transition = (col("previous.job_id") != col("job_id")) & (elapsed <= gap_seconds)
    edges = materialize(
        with_previous_visitor_event(clicks, ["ts", "job_id"])
        .groupBy(
            when(is_transition, col("previous.job_id")).alias("source"),
            col("job_id").alias("target"),
        )
        .agg(count_if(is_transition).alias("weight"))
    )
    jobs = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("moves_in")
    )
    scores = page_rank(jobs.select("node"), edges.filter(col("weight") > 0))
    return scores.join(jobs, "node").withColumnRenamed("node", "job_id")
