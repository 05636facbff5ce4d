WITH leads AS (
    SELECT e.cnae_fiscal_principal AS activity, nullif(e.uf, '') AS state, nullif(c.porte_empresa, '') AS size,
           coalesce(trim(e.correio_eletronico, ' ') <> '', false) AS email,
           coalesce(trim(e.telefone_1, ' ') <> '', false) AS phone
    FROM estabelecimentos e JOIN empresas c USING (cnpj_basico)
    WHERE e.situacao_cadastral = '02' AND e.cnae_fiscal_principal <> ''
), choices AS (
    SELECT activity, state, size, email, phone FROM leads WHERE state IS NOT NULL AND size IS NOT NULL
    UNION ALL SELECT activity, state, NULL, email, phone FROM leads WHERE state IS NOT NULL
    UNION ALL SELECT activity, NULL, size, email, phone FROM leads WHERE size IS NOT NULL
    UNION ALL SELECT activity, NULL, NULL, email, phone FROM leads
)
SELECT activity, state, size, count(*) AS leads, count(*) FILTER (email) AS with_email,
       count(*) FILTER (phone) AS with_phone, count(*) FILTER (email AND phone) AS with_both
FROM choices GROUP BY activity, state, size
