"""An exact edit-distance similarity join that avoids comparing all pairs in a group.

If a string has one more segment than the allowed edits, at least one segment is unchanged and
appears in the other string at nearly the same offset (Li, Deng, Wang and Feng, "Pass-Join", 2011).
Strings in large groups are therefore bucketed by segment and compared only within a bucket. Common
segments, such as the suffix "comércio ltda", are not selective, so their buckets are split
recursively on the remaining text until every bucket is small. There are no false negatives.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.signatures import SIGNATURE_FIELDS, may_be_within, signature
from firmatlas.operators.frames import union_all
from firmatlas.operators.joins import join_skewed, prefilter_by_keys
from firmatlas.workspace import ScratchSpace, materialize

# Comparing a signature with about this many others costs as much as another split.
BUCKET_SIZE = 512
# Expected sample count for a bucket of that size. Estimation errors only affect performance.
SAMPLES_PER_BUCKET = 32


def find_similar_texts(
    texts: DataFrame, most_edits: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Find each group's unique pairs of different texts within Levenshtein distance ``most_edits``.

    ``texts`` must contain distinct (``group``, ``text``) rows. The result has group, text_a, text_b
    and distance. Candidate pairs are generated from ids and signatures only, then joined back to
    their texts to compute the exact distance.
    """
    with_signatures = texts.withColumn("signature", signature("text")).select(
        "group", "text", "signature.*"
    )
    indexed = materialize(
        with_signatures.withColumn("id", F.monotonically_increasing_id())
    )
    with ScratchSpace(texts.sparkSession) as scratch:
        bucketed = _assign_buckets(indexed, most_edits, bucket_size, scratch)
        candidates = materialize(_candidates(bucketed, most_edits))

    def get_texts(side: str) -> DataFrame:
        names = [f"{column}_{side}" for column in ("id", "group", "text")]
        return prefilter_by_keys(
            indexed.select("id", "group", "text").toDF(*names), candidates, names[0]
        )

    pairs = candidates.join(get_texts("a"), "id_a").join(get_texts("b"), "id_b")
    distance = F.levenshtein("text_a", "text_b", most_edits)
    return pairs.filter((F.col("group_a") == F.col("group_b")) & (distance > 0)).select(
        F.col("group_a").alias("group"),
        F.least("text_a", "text_b").alias("text_a"),
        F.greatest("text_a", "text_b").alias("text_b"),
        distance.alias("distance"),
    )


def _assign_buckets(
    texts: DataFrame, most_edits: int, bucket_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Assign each text to one or more buckets so any two similar texts in a group share one."""
    fraction = min(SAMPLES_PER_BUCKET / bucket_size, 1.0)
    split = partial(_split_buckets, most_edits=most_edits)

    def find_oversized(sample: DataFrame) -> DataFrame:
        counts = (
            sample.filter(_segment_width(F.length("rest"), most_edits) > 0)
            .groupBy("bucket")
            .count()
        )
        return scratch.table(
            counts.filter(F.col("count") > bucket_size * fraction).select("bucket")
        )

    initial_bucket = F.xxhash64("group").alias("bucket")
    rows = texts.select(
        "id", *SIGNATURE_FIELDS, initial_bucket, F.col("text").alias("rest")
    )
    oversized = find_oversized(rows.sample(fraction=fraction, seed=0))
    completed = []
    while not oversized.isEmpty():
        completed.append(
            join_skewed(rows, oversized, "bucket", "left_anti", salt_by="id")
        )
        pending = scratch.table(
            join_skewed(rows, oversized, "bucket", "left_semi", salt_by="id")
        )
        rows = split(pending)
        oversized = find_oversized(split(pending.sample(fraction=fraction, seed=0)))
    return union_all([*completed, rows])


def _split_buckets(texts: DataFrame, most_edits: int) -> DataFrame:
    """Assign each text to a sub-bucket for every segment extracted from its ``rest`` column.

    Two texts match at the segment width of the longer one. At least one unchanged segment has no
    more edits than segments before it, and likewise after it. The last segment is therefore taken
    from the end, and the nth of the others at n + 1 adjacent offsets, any two of which may match.
    """
    length = F.col("length")
    width = F.col("width")
    start = F.col("start")
    widths = F.array(
        *(_segment_width(length + delta, most_edits) for delta in range(most_edits + 1))
    )
    offsets = [
        (index, width * index + sum(range(index)) + shift)
        for index in range(most_edits)
        for shift in range(index + 1)
    ]
    offsets.append((most_edits, F.greatest(length - width, F.lit(0))))
    segments = (
        F.struct(F.lit(index).alias("piece"), offset.alias("start"))
        for index, offset in offsets
    )
    return (
        texts.withColumn("length", F.length("rest"))
        .withColumn("width", F.explode(F.array_distinct(widths)))
        .select("*", F.inline(F.array(*segments)))
        .select(
            "id",
            *SIGNATURE_FIELDS,
            F.xxhash64("bucket", "piece", F.substring("rest", start + 1, width)).alias(
                "bucket"
            ),
            F.overlay("rest", F.lit(""), start + 1, width).alias("rest"),
        )
    )


def _segment_width(length: Column, most_edits: int) -> Column:
    """Return the segment width for a length, rounded down so similar lengths usually share one."""
    slack = sum(range(most_edits))
    max_width = F.greatest(
        F.floor((length - slack) / (most_edits + 1)).cast("int"), F.lit(0)
    )
    return F.when(max_width > 4, max_width - max_width % 2).otherwise(max_width)


def _candidates(bucketed: DataFrame, most_edits: int) -> DataFrame:
    """Return the distinct id pairs that share a bucket and pass the signature filter."""
    # Repartition before renaming columns so both sides of the self-join reuse one shuffle.
    entries = bucketed.select("bucket", "id", *SIGNATURE_FIELDS).repartition("bucket")
    left, right = (
        entries.withColumnsRenamed(
            {name: name + suffix for name in ("id", *SIGNATURE_FIELDS)}
        )
        for suffix in ("_a", "_b")
    )
    is_candidate = (F.col("id_a") < F.col("id_b")) & may_be_within(
        most_edits, "_a", "_b"
    )
    pairs = left.join(right, "bucket").filter(is_candidate)
    return pairs.select("id_a", "id_b").distinct()
