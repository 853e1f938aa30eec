WITH summaries AS (
    SELECT
        apolice_id,
        ramo,
        max(data_vencimento) AS ultimo_pgto,
        count(DISTINCT pagamento_id) AS total_pgtos,
        count(DISTINCT pagamento_id) FILTER (status = 'Inadimplente') AS pgtos_inadimplentes,
        DATE '2024-02-01' - ultimo_pgto AS dias_sem_pagamento
    FROM pagamentos
    JOIN (SELECT DISTINCT apolice_id, ramo FROM apolices WHERE status = 'Ativa') USING (apolice_id)
    GROUP BY apolice_id, ramo
)
SELECT *, {{plans/billing/lapse_band}} AS risco_lapso FROM summaries WHERE ultimo_pgto IS NOT NULL
