"""Contact coverage of establishments, and companies linked by shared e-mails and phones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions import contacts
from firmatlas.operators.frames import with_computed_columns
from firmatlas.operators.graphs import connected_components
from firmatlas.operators.joins import join_skewed
from firmatlas.operators.ranking import top_n_per_group
from firmatlas.sizing import scan_position
from firmatlas.sources.registry import Registry
from firmatlas.workspace import materialize_for_join


def contact_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count establishments with an e-mail and with a phone per state, under two definitions.

    The ``*_filter`` columns use the list filter predicates and the ``*_metric`` columns use the
    list metric predicates. This is why a list filtered on phones can report fewer phones than rows.
    """
    by_state = Registry(spark, source_dir).establishments.groupBy("uf")
    return by_state.agg(
        F.count("*").alias("total"),
        F.count_if(contacts.email_filled_in()).alias("email_filter"),
        F.count_if(contacts.phone_filled_in()).alias("phone_filter"),
        F.count_if(contacts.shows_email()).alias("email_metric"),
        F.count_if(contacts.shows_phone()).alias("phone_metric"),
    )


def shared_contacts(
    spark: SparkSession, source_dir: str, least_companies: int = 3
) -> DataFrame:
    """Find e-mails and phones shared by several companies. These often belong to an accountant."""
    contact_rows = extract_contacts(Registry(spark, source_dir).establishments)
    counts = contact_rows.groupBy("contact_type", "contact").agg(
        F.count_distinct("cnpj_basico").alias("companies"), F.count("*").alias("total")
    )
    return counts.filter(F.col("companies") >= least_companies)


def contact_clusters(
    spark: SparkSession, source_dir: str, most_sharers: int = 10
) -> DataFrame:
    """Cluster companies transitively by shared e-mails and phones, so each cluster is called once.

    A contact shared by more than ``most_sharers`` companies is assumed to belong to a third party
    rather than a common owner, and creates no edges.
    """
    candidates = _find_shared_contact_candidates(
        Registry(spark, source_dir).establishments
    ).distinct()
    # Spark sorts fastest with the high-cardinality key first.
    contact_key = ["contact", "contact_type"]
    # Keeping one company over the limit is enough to detect contacts that exceed it.
    capped = top_n_per_group(
        candidates, contact_key, [F.asc("cnpj_basico")], most_sharers + 1
    )
    by_contact = capped.groupBy(*contact_key).agg(
        F.collect_list("cnpj_basico").alias("companies")
    )
    edges = by_contact.filter(F.size("companies").between(2, most_sharers)).select(
        F.array_min("companies"), F.explode("companies")
    )
    return connected_components(edges).toDF("cnpj_basico", "cluster_id", "cluster_size")


def frequent_email_domains(
    spark: SparkSession, source_dir: str, least_share: float = 0.0075
) -> DataFrame:
    """Find public e-mail providers: domains with at least ``least_share`` of all e-mails.

    Counts are exact. Map-side aggregation makes frequent domains cheap to shuffle, and the
    overall total reuses the same shuffle.
    """
    establishments = Registry(spark, source_dir).establishments
    domains = with_computed_columns(establishments, domain=contacts.email_domain())
    counts = (
        domains.filter(F.isnotnull("domain"))
        .groupBy("domain")
        .agg(F.count("*").alias("total"))
    )
    return counts.filter(
        F.col("total") >= counts.agg(F.sum("total")).scalar() * least_share
    )


def extract_contacts(establishments: DataFrame) -> DataFrame:
    """Return a (cnpj_basico, contact_type, contact) row per establishment and cleaned contact."""
    contact_map = F.create_map(
        F.lit("email"), contacts.clean_email(), F.lit("phone"), contacts.clean_phone()
    )
    exploded = establishments.select(
        "cnpj_basico", F.explode(contact_map).alias("contact_type", "contact")
    )
    return exploded.filter(F.isnotnull("contact"))


def _find_shared_contact_candidates(establishments: DataFrame) -> DataFrame:
    """Return the rows of contacts that occur more than once, possibly with false positives.

    Most contacts are unique. Counting hashes filters them out before any strings are sorted, and
    a hash collision only retains an extra candidate.
    """
    hashed = with_computed_columns(
        extract_contacts(establishments), hash=F.xxhash64("contact")
    )
    duplicates = materialize_for_join(
        hashed.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    return join_skewed(
        hashed, duplicates, "hash", "left_semi", salt_by=scan_position()
    ).drop("hash")
