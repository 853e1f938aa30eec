WITH aged AS (
    SELECT data_base, apolice_id, data_base - max(data_vencimento) AS dias_sem_pagamento
    FROM (SELECT last_day(DATE '2023-02-01' + to_months(range::INT)) AS data_base FROM range(12))
    JOIN pagamentos ON data_vencimento <= data_base
    GROUP BY data_base, apolice_id
)
SELECT
    data_base,
    ramo,
    {{plans/billing/lapse_band}} AS risco_lapso,
    count(*) AS total_apolices,
    coalesce(sum(premio_anual), 0)::DOUBLE AS total_premios
FROM (SELECT DISTINCT * FROM apolices WHERE status = 'Ativa') JOIN aged USING (apolice_id)
GROUP BY ALL
