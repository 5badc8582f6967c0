"""Edge-case tests for column expressions."""

import sys
import unicodedata
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmatlas.functions import codes, contacts, keys, lookups, text
from firmatlas.functions.html import extract_hrefs
from firmatlas.functions.parsing import parse_amount, parse_date
from firmatlas.functions.signatures import SIGNATURE_FIELDS, may_be_within, signature
from firmatlas.functions.urls import resolve_url


def evaluate_expression(
    spark, expression: Column, values: Iterable[str | None]
) -> dict:
    df = spark.range(1).select(F.explode(F.lit(list(values))).alias("value"))
    return dict(df.select("value", expression).collect())


def assert_evaluates_to(spark, expression: Column, expected: dict) -> None:
    assert evaluate_expression(spark, expression, expected) == expected


def test_parse_date_accepts_only_three_formats(spark):
    valid = ["20050102", " 20050102 ", "2005-1-2", "2005/01/02", "2005-01-02 10:00:00"]
    invalid = [
        *(
            None,
            "",
            "0",
            "00000000",
            "00000101",
            "20050231",
            "20050101.0",
            "2005",
            "2005-01",
        ),
        *(
            "2005111",
            "31/01/2005",
            "2005-01/02",
            "2005-01-02T10",
            "\t20050102",
            "20050102\n",
        ),
        *("19000229", "２００５０１０２"),
    ]
    boundaries = {
        "00010101": date.min,
        "99991231": date.max,
        "20000229": date(2000, 2, 29),
    }
    expected = (
        dict.fromkeys(valid, date(2005, 1, 2)) | dict.fromkeys(invalid) | boundaries
    )
    assert_evaluates_to(spark, parse_date("value"), expected)


def test_parse_amount_accepts_decimal_comma_only_when_enabled(spark):
    plain = {
        "1000.00": 1000,
        " 12 ": 12,
        "1e3": 1000,
        "-.5": -0.5,
        "+5.": 5,
        "00010E-1": 1,
    }
    with_comma = {"1000,50": 1000.5, ",5": 0.5, "1,5e1": 15}
    invalid = [
        None,
        "",
        ".",
        "1.000,00",
        "R$ 5,00",
        "12d",
        "1_000",
        "Infinity",
        "nan",
        "1\n",
    ]
    common = plain | dict.fromkeys(invalid)
    assert_evaluates_to(spark, parse_amount("value"), common | with_comma)
    assert_evaluates_to(
        spark,
        parse_amount("value", decimal_comma=False),
        common | dict.fromkeys(with_comma),
    )


def test_strip_removes_unicode_whitespace(spark):
    chars = map(chr, range(sys.maxunicode + 1))
    separators = {char for char in chars if unicodedata.category(char).startswith("Z")}
    assert set(text.WHITE_SPACE) == separators | set("\t\n\v\f\r\x85")
    assert_evaluates_to(
        spark,
        text.strip("value"),
        {f"{text.WHITE_SPACE}a\tà{text.WHITE_SPACE}": "a\tà"},
    )
    edge_cases = {
        "a\xa0": "a",
        "\ta": "a",
        "a b": "a b",
        "~~": "~~",
        "": "",
        None: None,
    }
    assert_evaluates_to(spark, text.strip("value"), edge_cases)


def test_tab_counts_as_non_space_but_not_as_text(spark):
    common = {None: False, "": False, " \xa0": False, " x": True}
    assert_evaluates_to(spark, text.has_non_space("value"), common | {"\t": True})
    assert_evaluates_to(
        spark, text.has_text("value"), common | {text.WHITE_SPACE: False}
    )


def test_contains_term_matches_literally_unless_wildcards_are_enabled(spark):
    names = ["100% SUL", "100 SUL", "100\nE\nSUL", "A\\_B", "A\\xB", None]

    def find_matches(term: str, wildcards: bool) -> list[str]:
        results = evaluate_expression(
            spark, text.contains_term("value", term, wildcards), names
        )
        return [name for name, is_match in results.items() if is_match]

    assert find_matches("0% s", wildcards=False) == ["100% SUL"]
    assert find_matches("0%_sul", wildcards=True) == names[:3]
    assert find_matches("a\\_b", wildcards=False) == ["A\\_B"]
    assert find_matches("a\\_b", wildcards=True) == ["A\\_B", "A\\xB"]


def test_words_lowercases_and_removes_accents(spark):
    decomposed = unicodedata.normalize("NFD", "Pão d'Água")
    expected = {
        "CONSTRUÇÕES 2000": ["construcoes"],
        decomposed: ["pao", "d", "agua"],
        "*": [],
    }
    assert_evaluates_to(spark, text.words("value"), expected)


def test_label_code_ends_at_first_separator(spark):
    assert_evaluates_to(
        spark,
        lookups.label_code("value"),
        {"01 - a - b": "01", "01": "01", "01-a": "01-a"},
    )


def test_index_of_and_value_at_round_trip(spark):
    index = lookups.index_of(["01", "03"], "value")
    assert_evaluates_to(spark, index, {"01": 0, "03": 1, "3": None, None: None})
    assert_evaluates_to(
        spark,
        lookups.value_at(["01", "03"], index),
        {"03": "03", "3": None, None: None},
    )


def test_descending_sort_key_reverses_string_order(spark):
    values = ["", " ", "0", "00", "02", "020", "1", "a", "é", "\N{SNOWMAN}"]
    sort_keys = evaluate_expression(spark, keys.descending_sort_key("value"), values)
    assert sorted(values, key=sort_keys.get) == sorted(values, reverse=True)


def test_fingerprint_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    values = [None, "", "a", "aa", "hash_1", "hash_2"]
    pairs_df = spark.createDataFrame(
        [(x, y) for x in values for y in values], "x string, y string"
    )
    assert (
        pairs_df.select(keys.fingerprint(["x", "y"])).distinct().count()
        == len(values) ** 2
    )


def test_signature_filter_keeps_similar_strings_and_drops_others(spark):
    name = "padaria são joão ltda"
    similar = [name, name[2:], f"\0{name}\N{BREAD}", name.replace("ã", "a")]
    dissimilar = ["", "oficina são joão ltda", "padaria boa vista ltda"]
    df = spark.createDataFrame(
        [(name, other) for other in similar + dissimilar], "a string, b string"
    )
    signature_cols = [
        signature(side)[field].alias(field + side)
        for field in SIGNATURE_FIELDS
        for side in "ab"
    ]
    candidates_df = df.select("b", *signature_cols).filter(may_be_within(2, "a", "b"))
    assert [row.b for row in candidates_df.collect()] == similar


def test_ids_are_padded_truncated_and_formatted(spark):
    id_parts = [("345", "1", "9"), ("123456789", "", "123"), ("12345678", None, "00")]
    df = spark.createDataFrame(
        id_parts, "cnpj_basico string, cnpj_ordem string, cnpj_dv string"
    )
    formatted = df.select(codes.format_full_id(codes.full_id())).collect()
    assert formatted == [("00.000.345/0001-09",), ("12.345.678/0000-12",), (None,)]


def test_check_digits_support_numeric_and_alphanumeric_ids(spark):
    # Synthetic data: these IDs do not belong to any company.
    assert_evaluates_to(
        spark,
        codes.compute_check_digits("value"),
        {"112223330001": "81", "12ABC34501DE": "35"},
    )


def test_city_codes_are_zero_padded_and_never_truncated(spark):
    expected = {
        "417": "0417",
        " 0417 ": "0417",
        "12345": "12345",
        " ": None,
        None: None,
    }
    assert_evaluates_to(spark, codes.city_code_or_null("value"), expected)


def test_contacts_are_normalized_for_comparison(spark):
    # Synthetic data.
    data = [
        (" A@B@Mail.example\xa0", " 11", "5550\t"),
        ("x@", "", "5550"),
        ("none", None, "1"),
    ]
    df = spark.createDataFrame(data, ["correio_eletronico", "ddd_1", "telefone_1"])
    cleaned_df = df.select(
        contacts.clean_email(), contacts.email_domain(), contacts.clean_phone()
    )
    assert cleaned_df.collect() == [
        ("a@b@mail.example", "mail.example", "11 5550"),
        ("x@", None, None),
        (None, None, None),
    ]


def test_resolve_url_matches_rfc_3986_examples(spark):
    paths = {
        **{
            "g": "/b/c/g",
            "./g": "/b/c/g",
            "g/": "/b/c/g/",
            "/g": "/g",
            "?y": "/b/c/d;p?y",
        },
        **{
            "g?y": "/b/c/g?y",
            "#s": "/b/c/d;p?q#s",
            "g;x?y#s": "/b/c/g;x?y#s",
            "": "/b/c/d;p?q",
        },
        **{".": "/b/c/", "..": "/b/", "../g": "/b/g", "../..": "/", "../../../g": "/g"},
        **{
            "/./g": "/g",
            "/../g": "/g",
            "g.": "/b/c/g.",
            "..g": "/b/c/..g",
            "./g/.": "/b/c/g/",
        },
        **{"g/../h": "/b/c/h", "g?y/../x": "/b/c/g?y/../x", "%2E%20g": "/b/c/%2E%20g"},
    }
    expected = {href: f"http://a{path}" for href, path in paths.items()}
    expected |= {"g:h": "g:h", "//g": "http://g", "https://z/./x": "https://z/x"}
    assert_evaluates_to(
        spark, resolve_url(F.lit("http://a/b/c/d;p?q"), "value"), expected
    )


def test_file_name_resolves_relative_to_base_url_directory(spark):
    expected = {
        "http://a": "http://a/f",
        "http://a?x=/y/": "http://a/f",
        "http://a/b/?x=/y/": "http://a/b/f",
        "http://a/b/../c/i.html": "http://a/c/f",
        "http://a/b//c/": "http://a/b//c/f",
    }
    assert_evaluates_to(spark, resolve_url("value", F.lit("f")), expected)


def test_extract_hrefs_reads_only_anchor_tags(spark):
    expected = {
        "<A HREF=a.zip><a\nclass='x>' href = 'b c'><a href=\"d\"/>": [
            "a.zip",
            "b c",
            "d",
        ],
        "<!-- <a href=x> --><abbr href=x><link href=x><a href=a href=b>": ["a"],
        "<script>'<a href=x>'</script><img alt='<a href=x>'><a data-href=x href=a>": [
            "a"
        ],
        '<a title="href=x" name=top><a href="">': ["", ""],
        '<a href="a&amp;b&#46;&#x7A;&ccedil;&amp;lt;&nothing;?x&copy=1">': [
            "a&b.zç&lt;&nothing;?x&copy=1"
        ],
        "<a href=&#150;&#x80;&#129;&#159;&#160;>": ["–€\x81Ÿ\xa0"],
        "<a href=a> <!-- never closed <a href=x>": ["a"],
        None: None,
    }
    assert_evaluates_to(spark, extract_hrefs("value"), expected)
