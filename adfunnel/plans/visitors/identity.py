"""Identity resolution: link browsers that share a signed-in account."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from adfunnel.operators.components import connected_components
from adfunnel.operators.keyed import join_lookup
from adfunnel.scratch import materialize


def identity_groups(tracking: DataFrame) -> DataFrame:
    """Return each `uid` with its identity group's minimum uid and counts of `browsers` and `accounts`.

    Each of an account's browsers is linked to its anchor (the minimum uid), which needs one edge per browser.
    Only browsers that share an account are included in the graph.
    """
    sign_ins = materialize(
        tracking.filter(col("uid").isNotNull()).select("uid", "id").distinct()
    )
    anchors = (
        sign_ins.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("uid").alias("anchor"))
    )
    edges = materialize(join_lookup(sign_ins, anchors, ["id"]).select("uid", "anchor"))
    is_anchor = col("uid") == col("anchor")
    components = connected_components(edges.filter(~is_anchor).toDF("left", "right"))
    # Each account is counted once, at its anchor.
    browsers = edges.groupBy("uid").agg(count_if(is_anchor).alias("own_accounts"))
    browsers = materialize(
        browsers.join(components.withColumnRenamed("node", "uid"), "uid", "left")
    )
    groups = browsers.groupBy("component").agg(
        F.min("uid").alias("group_uid"),
        count("*").alias("browsers"),
        F.sum("own_accounts").alias("accounts"),
    )
    linked = join_lookup(browsers, groups, ["component"], "inner").select(
        "uid", "group_uid", "browsers", "accounts"
    )
    unlinked = browsers.filter(col("component").isNull())
    return linked.union(
        unlinked.select("uid", col("uid").alias("group_uid"), lit(1), "own_accounts")
    )
