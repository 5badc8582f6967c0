"""Tests for partner identity resolution against known ground truth. All people are fictitious."""

import itertools
import math
import random
from collections import Counter, defaultdict
from collections.abc import Iterable

from firmatlas.plans.identities import PARTNER_ROW, partner_identity_resolution
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    read_parquet_rows,
    write_registry,
)

PEOPLE = {
    "with variants and gaps": [
        ("1", "JOÃO DA SILVA PRADO", "***111111**", "4"),
        ("2", " joao silva prado\xa0", "***111111**", "4"),
        ("3", "JOAO DA SYLVA PRADO", "***111111**", "5"),
        ("4", "JOÃO DA SILVA PRADO", "***111111**", None),
        ("1", None, "***111111**", "4"),
        ("2", "JOÃO DA SILVA PRADO", "***000000**", "4"),
        ("5", "JOÃO DA SILVA PRADO", None, "4"),
    ],
    "namesake": [("6", "JOÃO DA SILVA PRADO", "***222222**", "4")],
    "same number": [("7", "MARIA LIMA COSTA", "***111111**", "4")],
    "same name and number, far older": [
        ("8", "JOÃO DA SILVA PRADA", "***111111**", "9")
    ],
    "grew older": [
        ("1", "ANA REIS", "***333333**", "2"),
        ("2", "ANA REIS", "***333333**", "3"),
    ],
    "twin": [("9", "RUI MELO", "***444444**", "6")],
    "other twin": [("9", "RUI MELO", "***555555**", "6")],
    "either twin": [("9", "RUI MELO", None, "6")],
    "nameless": [("1", None, None, None)],
    "other nameless": [("2", None, None, None)],
    "two spellings in one company": [
        ("3", "LUIZ SOUZA", "***777777**", "5"),
        ("3", "LUIS SOUSA", "***777777**", "5"),
    ],
    # These share a masked CPF, and each is within two edits and one age band of the next.
    **{
        name: [(f"1{age_band}", f"{name} SILVA", "***666666**", str(age_band))]
        for age_band, name in enumerate(
            ["MARIA", "MARIO", "MARCOS", "CARLOS", "CARLA"], start=2
        )
    },
}


def test_resolved_identities_match_ground_truth(spark, tmp_path):
    partners = [
        dict(zip(PARTNER_ROW, row), identificador_socio="2")
        for rows in PEOPLE.values()
        for row in rows
    ]
    corporate_partner = {
        "cnpj_basico": "1",
        "identificador_socio": "1",
        "nome_socio": "HOLDING",
    }
    head_offices = [
        {
            "cnpj_basico": company_id,
            "identificador_matriz_filial": "1",
            "municipio": city,
        }
        for company_id, city in [("1", "0417"), ("5", "417"), ("6", "0001")]
    ]
    source = write_registry(
        tmp_path,
        socios=[corporate_partner, *partners * 2],
        estabelecimentos=head_offices,
    )

    rows_by_person = defaultdict(set)
    for row in partner_identity_resolution(spark, source).collect():
        rows_by_person[row.person_id].add(row[: len(PARTNER_ROW)])
    assert set(map(frozenset, rows_by_person.values())) == set(
        map(frozenset, PEOPLE.values())
    )


def test_each_row_has_one_person_id_without_conflicting_cpfs(spark, odd_dir):
    sql = f"""
        SELECT DISTINCT {", ".join(PARTNER_ROW)} FROM socios WHERE identificador_socio IN ('2', '3')
    """
    rows = partner_identity_resolution(spark, odd_dir).collect()
    with connect_duckdb(odd_dir) as connection:
        assert_same_rows(
            [row[: len(PARTNER_ROW)] for row in rows], connection.sql(sql).fetchall()
        )
    person_cpf_pairs = {
        (r.person_id, r.cnpj_cpf_socio) for r in rows if "*" in (r.cnpj_cpf_socio or "")
    }
    assert len(dict(person_cpf_pairs)) == len(person_cpf_pairs) and all(
        row.person_id for row in rows
    )


def count_pairs_within_groups(group_keys: Iterable) -> int:
    return sum(math.comb(size, 2) for size in Counter(group_keys).values())


def test_pairwise_precision_and_recall_on_noisy_rows(spark, small_dir, tmp_path):
    rng = random.Random(6)
    partners = []
    ground_truth = {}
    for row in read_parquet_rows(small_dir, "socios"):
        if row["identificador_socio"] == "2" and all(
            row[field] for field in PARTNER_ROW
        ):
            name = row["nome_socio"]
            position = rng.randrange(len(row["nome_socio"]))
            # Synthetic noise: about half of the rows get a typo or a null value.
            typo = {"nome_socio": name[:position] + "K" + name[position + 1 :]}
            corruptions = [typo, typo, *({field: None} for field in PARTNER_ROW[1:])]
            partners.append(row | rng.choice([*corruptions, *[{}] * len(corruptions)]))
            noisy_row = tuple(partners[-1][field] for field in PARTNER_ROW)
            ground_truth[noisy_row] = name.strip().upper(), row["cnpj_cpf_socio"]
    establishments = read_parquet_rows(small_dir, "estabelecimentos")
    source = write_registry(tmp_path, socios=partners, estabelecimentos=establishments)

    rows = partner_identity_resolution(spark, source).collect()
    true_positives = count_pairs_within_groups(
        (row.person_id, ground_truth[row[: len(PARTNER_ROW)]]) for row in rows
    )
    assert (
        true_positives / count_pairs_within_groups(row.person_id for row in rows)
        >= 0.99
    )
    # 20% of the rows lack a name or a CPF, so only 64% of the pairs have both fields on both sides.
    assert true_positives / count_pairs_within_groups(ground_truth.values()) >= 0.6


def test_hundreds_of_people_sharing_a_masked_cpf_are_not_merged(spark, tmp_path):
    first_names = "MARIA MARIO MARCOS CARLOS CARLA PAULO PAULA JULIO JULIA BRUNO BRUNA LUCAS LUCIA"
    first_names += " ANA ANDRE"
    last_names = "SILVA SILVEIRA SOUZA COSTA LIMA LINS MELO MELLO REIS RIOS ROCHA ROSA DIAS PIRES PERES"
    names = list(
        map(" ".join, itertools.product(first_names.split(), last_names.split()))
    )
    rng = random.Random(8)
    partners = []
    ground_truth = {}
    for cpf_index in range(16):
        for name in rng.sample(names, 200):
            age_band = str(rng.randint(2, 8))
            for occurrence in range(rng.randint(1, 3)):
                position = rng.randrange(len(name))
                typo = name[:position] + rng.choice("KWXYQ") + name[position + 1 :]
                row = (
                    str(len(ground_truth)),
                    typo if occurrence == 2 else name,
                    f"***{cpf_index + 1:06}**",
                    age_band,
                )
                partners.append(dict(zip(PARTNER_ROW, row), identificador_socio="2"))
                ground_truth[row] = name, cpf_index
    rows = partner_identity_resolution(
        spark, write_registry(tmp_path, socios=partners)
    ).collect()

    true_positives = count_pairs_within_groups(
        (row.person_id, ground_truth[row[: len(PARTNER_ROW)]]) for row in rows
    )
    assert (
        true_positives / count_pairs_within_groups(row.person_id for row in rows) >= 0.9
    )
    assert true_positives / count_pairs_within_groups(ground_truth.values()) >= 0.85
    correctly_spelled = {
        (row.person_id, row.nome_socio) for row in rows if row.nome_socio in names
    }
    assert len(dict(correctly_spelled)) == len(correctly_spelled)
