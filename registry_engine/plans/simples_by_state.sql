WITH heads AS (
  SELECT DISTINCT cnpj_basico, uf FROM estabelecimentos
  WHERE identificador_matriz_filial = '1' AND uf IS NOT NULL AND uf <> '')
SELECT h.uf,
  count(DISTINCT CASE WHEN s.opcao_simples = 'S' THEN h.cnpj_basico END) AS simples_companies,
  count(DISTINCT CASE WHEN s.opcao_mei = 'S' THEN h.cnpj_basico END) AS mei_companies
FROM heads h LEFT JOIN simples s ON h.cnpj_basico = s.cnpj_basico GROUP BY h.uf
