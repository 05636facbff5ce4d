SELECT codigo, codigo || ' - ' || descricao AS label FROM cnaes
