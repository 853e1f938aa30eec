WITH fallen_due AS (
    SELECT
        *,
        max(data_vencimento) FILTER (status = 'Pago') OVER (PARTITION BY apolice_id) AS ultimo_pago,
        status IN ('Atrasado', 'Inadimplente') AND coalesce(data_vencimento > ultimo_pago, true)
            AS owed
    FROM (SELECT DISTINCT * FROM pagamentos WHERE data_vencimento <= DATE '2024-02-01')
)
SELECT
    apolice_id,
    cliente_id,
    ramo,
    premio_anual::DOUBLE AS premio_anual,
    ultimo_pago,
    DATE '2024-02-01' - coalesce(ultimo_pago, data_inicio) AS dias_sem_pagar,
    count(*) FILTER (owed) AS pgtos_em_aberto,
    coalesce(sum(valor) FILTER (owed), 0)::DOUBLE AS valor_em_aberto
FROM (SELECT DISTINCT * FROM apolices WHERE status = 'Ativa')
LEFT JOIN fallen_due USING (apolice_id)
WHERE dias_sem_pagar > 90
GROUP BY ALL
