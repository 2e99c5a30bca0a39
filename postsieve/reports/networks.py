"""Reports on the graph of mentions between accounts, built from live tweets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.operators import graphs, stored
from postsieve.operators.frames import join_skewed
from postsieve.scratch import checkpoint_dataframe, stashed


def flagged_mention_groups(live_df: DataFrame) -> DataFrame:
    """Return each account's connected component and its size in the graph of flagged mentions."""
    mentions_df = _tweets(live_df.filter("flagged")).select(
        "account", F.explode("targets").alias("other")
    )
    endpoints = F.least("account", "other"), F.greatest("account", "other")
    edges_df = stashed(
        mentions_df.select(*endpoints).toDF("source", "target").distinct()
    )
    components_df = graphs.connected_components(edges_df).toDF("account", "group_name")
    sizes_df = checkpoint_dataframe(
        components_df.groupBy("group_name").agg(F.count("*").alias("group_size"))
    )
    degrees_df = (
        edges_df.select(F.explode(F.array("source", "target")).alias("account"))
        .groupBy("account")
        .agg(F.count("*").alias("neighbours"))
    )
    joined_df = join_skewed(components_df, sizes_df, "group_name", "group_size").join(
        degrees_df, "account"
    )
    return joined_df.select("account", "group_name", "group_size", "neighbours")


def offender_influence(live_df: DataFrame) -> DataFrame:
    """Return each account's flagged post count and ``influence``, its mention graph PageRank."""
    # Add a null-target row for the tweet itself, so that one pass yields both nodes and edges.
    target = F.explode(F.array_append("targets", F.lit(None).cast("string"))).alias(
        "target"
    )
    pairs_df = stashed(
        _tweets(live_df)
        .select(F.col("account").alias("source"), "flagged", target)
        .groupBy("source", "target")
        .agg(F.count_if(F.col("flagged") & F.isnull("target")).alias("flagged_posts"))
    )
    accounts_df = pairs_df.groupBy(F.coalesce("target", "source").alias("node")).agg(
        F.sum("flagged_posts").alias("flagged_posts")
    )
    edges_df = pairs_df.filter(F.isnotnull("target")).select("source", "target")
    ranks_df = graphs.page_rank(accounts_df.select("node"), edges_df)
    return accounts_df.join(ranks_df, "node").toDF(
        "account", "flagged_posts", "influence"
    )


def _tweets(live_df: DataFrame) -> DataFrame:
    authored_tweets_df = live_df.filter(
        (F.col("social_media") == "twitter") & F.isnotnull("author")
    )
    return stored.with_mention_targets(authored_tweets_df).withColumn(
        "account", F.lower("author")
    )
