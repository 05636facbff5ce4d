SELECT trim(codigo) AS codigo, trim(codigo) || ' - ' || trim(descricao) AS label FROM municipios
