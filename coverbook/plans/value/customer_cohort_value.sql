WITH members AS (
    SELECT
        cliente_id,
        segmento,
        date_trunc('quarter', data_cadastro)::DATE AS coorte,
        count(*) OVER (PARTITION BY segmento, coorte) AS clientes_coorte
    FROM clientes
),
ages AS (
    SELECT
        segmento,
        coorte,
        date_diff('quarter', coorte, data_vencimento) AS idade,
        clientes_coorte,
        count(DISTINCT cliente_id) AS clientes_pagantes,
        coalesce(sum(valor), 0) AS received
    FROM (SELECT DISTINCT * FROM pagamentos WHERE status = 'Pago')
    JOIN (SELECT DISTINCT apolice_id, cliente_id FROM apolices) USING (apolice_id)
    JOIN members USING (cliente_id)
    WHERE data_vencimento BETWEEN coorte AND DATE '2024-01-31'
    GROUP BY ALL
)
SELECT
    * EXCLUDE (received),
    received::DOUBLE AS premio_recebido,
    sum(received) OVER (PARTITION BY segmento, coorte ORDER BY idade) / clientes_coorte
        AS ltv_acumulado
FROM ages
