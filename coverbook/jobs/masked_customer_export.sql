SELECT * REPLACE (
    'Cliente_' || cliente_id AS nome, nullif(estado, '') AS estado, nullif(segmento, '') AS segmento
)
FROM clientes
