"""Fuzzy matching and entity resolution for companies and people."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.codes import is_head_office, city_code_or_null
from firmatlas.functions.lookups import value_at
from firmatlas.functions.text import empty_to_null, strip, words
from firmatlas.operators.frames import union_all
from firmatlas.operators.joins import join_skewed, join_company
from firmatlas.operators.similarity import find_similar_texts
from firmatlas.sources.registry import Registry
from firmatlas.sources.schemas import FOREIGN_PARTNER, PERSON_PARTNER
from firmatlas.workspace import ScratchSpace, materialize

PARTNER_ROW = ("cnpj_basico", "nome_socio", "cnpj_cpf_socio", "faixa_etaria")

# Particles in Portuguese names, which are recorded inconsistently.
NAME_PARTICLES = ("da", "das", "de", "do", "dos", "e")
# The registry's placeholder for a missing personal ID number.
NO_NUMBER = "***000000**"
# A word is a typo candidate if at most this number or this share of people have it in their name.
RARE_WORD_BEARERS, RARE_WORD_SHARE = 10, 1e-4
# A candidate counts as a typo if the other spelling has at least this many times its support.
LEAST_LEAD = 4

# Match keys for incomplete records, in priority order. A key must match exactly one known person.
CLUES = {
    "name and number": ("name", "number"),
    "name within company": ("name", "cnpj_basico"),
    "number within company": ("number", "cnpj_basico"),
    "name, age and city": ("name", "age", "city"),
    "number, age and city": ("number", "age", "city"),
}

_ALIAS = ["number", "name", "age"]
_MAIN_ALIAS = ["number", "main_name", "main_age"]


def similar_company_names(
    spark: SparkSession, source_dir: str, most_edits: int = 2, shortest_name: int = 12
) -> DataFrame:
    """Find pairs of companies based in the same city with names within ``most_edits`` edits.

    Such pairs look like duplicates in a list. Short names are excluded because they match too
    easily. Names are deduplicated before comparison, then joined back to their companies.
    """
    registry = Registry(spark, source_dir)
    names = registry.companies.groupBy("cnpj_basico").agg(
        F.min(F.lower(F.trim("razao_social"))).alias("text")
    )
    cities = _get_head_office_cities(registry.establishments).toDF(
        "cnpj_basico", "group"
    )
    candidates = materialize(
        names.filter(F.length("text") >= shortest_name).join(cities, "cnpj_basico")
    )
    name_counts = materialize(candidates.groupBy("group", "text").count())

    exact_matches = name_counts.filter(F.col("count") > 1).select(
        "group", "text", "text", F.lit(0)
    )
    pairs = find_similar_texts(name_counts, most_edits).union(exact_matches)
    for id_col, text_col in (("id_a", "text_a"), ("id_b", "text_b")):
        companies = candidates.toDF(id_col, text_col, "group")
        pairs = join_skewed(
            companies, materialize(pairs), ["group", text_col], salt_by=id_col
        )
    return pairs.filter(
        (F.col("distance") > 0) | (F.col("id_a") < F.col("id_b"))
    ).select(
        F.least("id_a", "id_b").alias("cnpj_a"),
        F.greatest("id_a", "id_b").alias("cnpj_b"),
        F.col("group").alias("municipio_codigo"),
        "distance",
    )


def partner_identity_resolution(
    spark: SparkSession, source_dir: str, most_edits: int = 2
) -> DataFrame:
    """Assign a ``person_id`` and match ``evidence`` to each distinct natural-person partner record.

    Neither a name nor a masked ID number is unique: hundreds of people share a masked number. Each
    person therefore has a canonical name and age band, and records are matched to those, never to
    another variant. A match requires equal numbers, equal or adjacent age bands, and names within
    ``most_edits`` edits. Differing names also require a shared company, or a rare word where the
    canonical name has a much more frequent one.

    A record missing its name, number or age is linked to a known person only if a match key in
    ``CLUES`` identifies that person uniquely. Incomplete records never merge two people, and those
    without an unambiguous match stay separate as ``unmatched``.
    """
    registry = Registry(spark, source_dir)
    people = registry.partners.filter(
        F.col("identificador_socio").isin(PERSON_PARTNER, FOREIGN_PARTNER)
    )
    with_city = join_company(
        people, _get_head_office_cities(registry.establishments), "left"
    )
    records = materialize(
        _with_person_fields(with_city.select(*PARTNER_ROW, "city").distinct())
    )

    is_complete = F.isnotnull("name") & F.isnotnull("number") & F.isnotnull("age")
    reference = _resolve_complete_records(records.filter(is_complete), most_edits)
    resolved = union_all(
        [
            reference,
            _resolve_incomplete_records(records.filter(~is_complete), reference),
        ]
    )
    return resolved.select(*PARTNER_ROW, F.md5("person").alias("person_id"), "evidence")


def _get_head_office_cities(establishments: DataFrame) -> DataFrame:
    """Return each company's head office ``city``, using the smallest code if there are several."""
    head_offices = establishments.filter(is_head_office())
    return (
        head_offices.groupBy("cnpj_basico")
        .agg(F.min(city_code_or_null()).alias("city"))
        .dropna()
    )


def _with_person_fields(partners: DataFrame) -> DataFrame:
    """Add normalized ``name``, ``number`` and ``age``, with null for missing or invalid values."""
    name_words = F.filter(words("nome_socio"), lambda word: ~word.isin(*NAME_PARTICLES))
    age_band = F.col("faixa_etaria").try_cast("int")
    return partners.select(
        "*",
        empty_to_null(F.array_join(name_words, " ")).alias("name"),
        F.nullif(empty_to_null(strip("cnpj_cpf_socio")), F.lit(NO_NUMBER)).alias(
            "number"
        ),
        F.when(age_band.between(1, 9), age_band).alias("age"),
    )


def _build_identity_key(*fields: Column | str) -> Column:
    return F.concat_ws("|", *fields)


def _resolve_complete_records(rows: DataFrame, most_edits: int) -> DataFrame:
    """Add a ``person`` key of number, name and age, using the canonical values for variants."""
    with ScratchSpace(rows.sparkSession) as scratch:
        variants = materialize(_match_identity_variants(rows, most_edits, scratch))
    return join_skewed(rows, variants, _ALIAS, "left", salt_by="cnpj_basico").select(
        *rows.columns,
        F.coalesce("main", _build_identity_key(*_ALIAS)).alias("person"),
        F.when(F.isnull("main"), "complete")
        .otherwise("complete, as a variant")
        .alias("evidence"),
    )


def _match_identity_variants(
    rows: DataFrame, most_edits: int, scratch: ScratchSpace
) -> DataFrame:
    """Map each (number, name, age) variant to its closest canonical identity (``main``)."""
    aliases = scratch.table(rows.groupBy(*_ALIAS).agg(F.count("*").alias("seats")))
    spellings = scratch.table(_count_name_spellings(aliases))
    similar_names = find_similar_texts(
        spellings.select("number", "name").toDF("group", "text"), most_edits
    )
    similar_names = scratch.table(
        similar_names.drop("distance").toDF("number", "name", "main_name")
    )
    self_pairs = spellings.select("number", "name", "name")
    name_pairs = _find_misspellings(similar_names, spellings, rows).union(self_pairs)

    age_band_diff = F.abs(F.col("age") - F.col("main_age"))
    is_preferred_age = F.array("main_seats", -F.col("main_age")) > F.array(
        "seats", -F.col("age")
    )
    candidates = scratch.table(
        name_pairs.join(aliases, _ALIAS[:2])
        .join(aliases.toDF(*_MAIN_ALIAS, "main_seats"), _MAIN_ALIAS[:2])
        .filter(
            (age_band_diff <= 1)
            & ((F.col("main_name") != F.col("name")) | is_preferred_age)
        )
    )
    # A variant cannot also be canonical, which prevents transitive matches.
    matches = candidates.join(
        candidates.select(*_ALIAS).toDF(*_MAIN_ALIAS), _MAIN_ALIAS, "left_anti"
    )
    distance = F.levenshtein("name", "main_name") + age_band_diff
    sort_key = F.struct(distance, -F.col("main_seats"), *_MAIN_ALIAS)
    return matches.groupBy(_ALIAS).agg(
        F.min_by(_build_identity_key(*_MAIN_ALIAS), sort_key).alias("main")
    )


def _count_name_spellings(aliases: DataFrame) -> DataFrame:
    """Count rows per number and name (``seats``) and distinct numbers per word (``bearers``)."""
    spellings = aliases.groupBy("number", "name").agg(F.sum("seats").alias("seats"))
    name_words = spellings.withColumn(
        "word", F.explode(F.array_distinct(F.split("name", " ")))
    )
    word_counts = name_words.groupBy("word").agg(
        F.count_distinct("number").alias("count")
    )
    by_spelling = join_skewed(
        name_words, word_counts, "word", salt_by="number"
    ).groupBy("number", "name", "seats")
    word_freqs = F.map_from_entries(F.collect_list(F.struct("word", "count")))
    return by_spelling.agg(word_freqs.alias("bearers"))


def _find_misspellings(
    similar_names: DataFrame, spellings: DataFrame, rows: DataFrame
) -> DataFrame:
    """Pair each ``number`` and ``name`` with every better-supported ``main_name`` candidate."""
    canonical = spellings.toDF("number", "main_name", "main_seats", "main_bearers")
    pairs = similar_names.union(similar_names.select("number", "main_name", "name"))
    pairs = pairs.join(spellings, ["number", "name"]).join(
        canonical, ["number", "main_name"]
    )

    def min_unshared_word_freq(freqs_col: str, other_freqs_col: str) -> Column:
        unshared = F.map_filter(
            freqs_col, lambda word, _: ~F.map_contains_key(other_freqs_col, word)
        )
        return F.coalesce(F.array_min(F.map_values(unshared)), F.lit(1))

    word_freq = min_unshared_word_freq("bearers", "main_bearers")
    canonical_support = F.col("main_seats") * min_unshared_word_freq(
        "main_bearers", "bearers"
    )
    support_ratio = canonical_support / (F.col("seats") * word_freq)
    is_rare = word_freq <= max(RARE_WORD_BEARERS, RARE_WORD_SHARE * spellings.count())
    pair_cols = ["number", "name", "main_name"]
    typos = pairs.filter(is_rare & (support_ratio >= LEAST_LEAD)).select(*pair_cols)

    candidates = pairs.filter(
        (support_ratio > 1)
        | ((support_ratio == 1) & (F.col("main_name") < F.col("name")))
    )
    partners = rows.select("number", "name", "cnpj_basico")
    variant_partners = join_skewed(
        partners,
        candidates.select(*pair_cols),
        ["number", "name"],
        salt_by="cnpj_basico",
    )
    canonical_partners = partners.withColumnRenamed("name", "main_name")
    same_company = variant_partners.join(
        canonical_partners, canonical_partners.columns, "left_semi"
    )
    return typos.union(same_company.select(*pair_cols)).distinct()


def _resolve_incomplete_records(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Assign a known ``person`` by the highest-priority unambiguous match key, else a new one."""
    match_keys = [
        _build_identity_key(F.lit(rank), *fields)
        for rank, fields in enumerate(CLUES.values())
    ]
    applicable_keys = [
        F.when(_is_match_key_applicable(fields), key)
        for fields, key in zip(CLUES.values(), match_keys)
    ]
    keyed_rows = materialize(
        rows.select("*", F.posexplode(F.array(*applicable_keys)).alias("rank", "clue"))
    )

    known_keys = known.select("person", F.explode(F.array(*match_keys)).alias("clue"))
    unambiguous_keys = (
        join_skewed(
            known_keys, keyed_rows.select("clue").distinct(), "clue", "left_semi"
        )
        .groupBy("clue")
        .agg(F.min("person").alias("person"), F.max("person").alias("rival"))
        .filter(F.col("person") == F.col("rival"))
    )
    ranked_match = F.when(F.isnotnull("person"), F.struct("rank", "person"))
    by_record = join_skewed(keyed_rows, unambiguous_keys, "clue", "left").groupBy(
        *rows.columns
    )

    has_name_and_number = F.isnotnull("name") & F.isnotnull("number")
    fallback_key = _build_identity_key(
        "number",
        "name",
        F.when(~has_name_and_number, _build_identity_key("age", "cnpj_basico")),
    )
    return by_record.agg(F.min(ranked_match).alias("best")).select(
        *rows.columns,
        F.coalesce("best.person", fallback_key).alias("person"),
        F.coalesce(value_at(list(CLUES), "best.rank"), F.lit("unmatched")).alias(
            "evidence"
        ),
    )


def _is_match_key_applicable(fields: Sequence[str]) -> Column:
    """Check that all key fields are non-null and that they include any non-null name or number."""
    unused_fields = [field for field in ("name", "number") if field not in fields]
    return reduce(and_, [*map(F.isnotnull, fields), *map(F.isnull, unused_fields)])
