"""Item co-occurrence counts for market basket analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_co_occurrences(baskets: DataFrame) -> DataFrame:
    """Count co-occurring item pairs, returning item_a, item_b, together, total_a and total_b.

    ``baskets`` has one row per distinct itemset, with ``items`` sorted ascending and its frequency
    in ``weight``, so even a very frequent itemset is exploded only once. Items must come from a
    fixed vocabulary, which bounds both the itemset size and the output size.
    """
    exploded_df = baskets.select("*", F.posexplode("items").alias("index", "item_a"))
    remaining_items = F.slice("items", F.col("index") + 1, F.size("items"))
    pairs_df = exploded_df.select(
        "item_a", F.explode(remaining_items).alias("item_b"), "weight"
    )
    counts_df = pairs_df.groupBy("item_a", "item_b").agg(
        F.sum("weight").alias("together")
    )

    # An item's total frequency is the count of its self-pair.
    item_total = F.max(F.when(F.col("item_a") == F.col("item_b"), F.col("together")))
    return counts_df.select(
        "*",
        item_total.over(Window.partitionBy("item_a")).alias("total_a"),
        item_total.over(Window.partitionBy("item_b")).alias("total_b"),
    ).filter(F.col("item_a") != F.col("item_b"))
