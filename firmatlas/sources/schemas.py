"""File schemas and code values for the registry.

All registry columns are strings. Schema inference would drop leading zeros from IDs and codes, and
allow schema drift between files.
"""

from pyspark.sql.types import StringType, StructField, StructType

LARGE_TABLES = ("empresas", "estabelecimentos", "socios", "simples")
LOOKUP_TABLES = (
    "paises",
    "municipios",
    "qualificacoes",
    "naturezas",
    "cnaes",
    "motivos",
)

# Columns for each file kind, in the order published by the registry.
COLUMNS = {
    "empresas": (
        "cnpj_basico",
        "razao_social",
        "natureza_juridica",
        "qualificacao_responsavel",
        "capital_social",
        "porte_empresa",
        "ente_federativo_responsavel",
    ),
    "estabelecimentos": (
        "cnpj_basico",
        "cnpj_ordem",
        "cnpj_dv",
        "identificador_matriz_filial",
        "nome_fantasia",
        "situacao_cadastral",
        "data_situacao_cadastral",
        "motivo_situacao_cadastral",
        "nome_cidade_exterior",
        "pais",
        "data_inicio_atividade",
        "cnae_fiscal_principal",
        "cnae_fiscal_secundaria",
        "tipo_logradouro",
        "logradouro",
        "numero",
        "complemento",
        "bairro",
        "cep",
        "uf",
        "municipio",
        "ddd_1",
        "telefone_1",
        "ddd_2",
        "telefone_2",
        "ddd_fax",
        "fax",
        "correio_eletronico",
        "situacao_especial",
        "data_situacao_especial",
    ),
    "socios": (
        "cnpj_basico",
        "identificador_socio",
        "nome_socio",
        "cnpj_cpf_socio",
        "qualificacao_socio",
        "data_entrada_sociedade",
        "pais",
        "representante_legal",
        "nome_representante",
        "qualificacao_representante_legal",
        "faixa_etaria",
    ),
    "simples": (
        "cnpj_basico",
        "opcao_simples",
        "data_opcao_simples",
        "data_exclusao_simples",
        "opcao_mei",
        "data_opcao_mei",
        "data_exclusao_mei",
    ),
    **dict.fromkeys(LOOKUP_TABLES, ("codigo", "descricao")),
}

KINDS = tuple(COLUMNS)
UNKNOWN_KIND = "desconhecido"

# Maps a file name substring to its file kind. Order matters: the first matching entry is used.
KIND_BY_NAME_SUBSTRING = {
    "empre": "empresas",
    "estab": "estabelecimentos",
    "socio": "socios",
    "simples": "simples",
    "pais": "paises",
    "munic": "municipios",
    "quals": "qualificacoes",
    "natju": "naturezas",
    "cnae": "cnaes",
    "moti": "motivos",
}

# Field values treated as null. Matching is case- and whitespace-sensitive.
NULL_MARKERS = (
    "NULL",
    "null",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Registration statuses (situacao_cadastral).
STATUS_NAMES = {
    "01": "Nula",
    "02": "Ativa",
    "03": "Suspensa",
    "04": "Inapta",
    "08": "Baixada",
}
ACTIVE = "02"
CLOSED = "08"

# Company sizes (porte_empresa).
SIZE_NAMES = {
    "00": "Não Informado",
    "01": "Micro Empresa",
    "03": "Empresa de Pequeno Porte",
    "05": "Demais",
}
REPORTED_SIZES = ("01", "03", "05")

# The 27 states (uf), in alphabetical order.
STATES = (
    "AC",
    "AL",
    "AM",
    "AP",
    "BA",
    "CE",
    "DF",
    "ES",
    "GO",
    "MA",
    "MG",
    "MS",
    "MT",
    "PA",
    "PB",
    "PE",
    "PI",
    "PR",
    "RJ",
    "RN",
    "RO",
    "RR",
    "RS",
    "SC",
    "SE",
    "SP",
    "TO",
)
ABROAD = "EX"

HEAD_OFFICE = "1"
COMPANY_PARTNER = "1"
PERSON_PARTNER = "2"
FOREIGN_PARTNER = "3"
OPTED_IN = "S"

# Composite key for an establishment: company ID and branch number.
ESTABLISHMENT_KEY = ("cnpj_basico", "cnpj_ordem")
FULL_CNPJ_COLUMNS = (*ESTABLISHMENT_KEY, "cnpj_dv")

# Schemas for the supporting tables: downloads, portal pages, saved forms and ingestion metadata.
WORKING_TABLES = {
    "landed_files": (
        "file_id bigint, folder string, file_name string, landed_at timestamp, content binary"
    ),
    "listing_pages": "page_id bigint, folder string, url string, fetched_at timestamp, html string",
    "saved_filters": (
        "filter_id bigint, form string, submitted_at timestamp, razao_social string, "
        "nome_fantasia string, situacao string, porte string, portes array<string>, "
        "ufs array<string>, cnaes array<string>, cidades array<string>, apenas_ativos boolean, "
        "apenas_com_email boolean, apenas_com_telefone boolean, capital_minimo double, limite int"
    ),
    "members": "file_id bigint, folder string, file_name string, member string, kind string",
    "quarantine": (
        "file_id bigint, folder string, file_name string, member string, kind string, "
        "record_no bigint, fields int, record string"
    ),
}


def string_schema(*columns: str) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in columns])


def table_schema(name: str) -> StructType | str:
    """Return the declared schema of a registry table or a working table."""
    return (
        WORKING_TABLES[name]
        if name in WORKING_TABLES
        else string_schema(*COLUMNS[name])
    )
