"""DuckDB reference query for contact cleansing."""

CONTACT_CLEANSING = r"""
WITH active AS (FROM estabelecimentos WHERE situacao_cadastral = '02'),
pieces AS (
    SELECT cnpj_basico, cnpj_ordem,
        unnest(regexp_split_to_array(correio_eletronico, '[;,\t-\r\x{85}\p{Z}]')) AS piece
    FROM active
), phones AS (
    SELECT cnpj_basico, cnpj_ordem,
        ltrim(regexp_replace(unnest([ddd_1, ddd_2]), '\D', '', 'g'), '0') AS area,
        regexp_replace(unnest([telefone_1, telefone_2]), '\D', '', 'g') AS number
    FROM active
), shown AS (
    SELECT cnpj_basico, cnpj_ordem, lower(piece) AS contact, 'email' AS contact_type FROM pieces
    WHERE regexp_full_match(piece, '[\w.%+-]+@([[:alnum:]-]+\.)+[[:alnum:]-]+')
    UNION
    SELECT cnpj_basico, cnpj_ordem, '+55' || area || number, 'phone' FROM phones
    WHERE length(area) = 2 AND length(number) IN (8, 9) AND trim(number, number[1]) <> ''
)
SELECT cnpj_basico, contact, contact_type, count(*) AS establishments FROM shown GROUP BY ALL
"""
