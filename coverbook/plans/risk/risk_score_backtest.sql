WITH held AS (
    SELECT DISTINCT score_risco, apolice_id, if(status = 'Ativa', premio_anual, NULL) AS premium
    FROM apolices JOIN clientes USING (cliente_id)
),
entries AS (
    SELECT score_risco, cliente_id FROM clientes
    UNION ALL BY NAME
    FROM held
    UNION ALL BY NAME
    SELECT DISTINCT score_risco, sinistro_id, if(status = 'Pago', valor_pago, NULL) AS paid
    FROM sinistros JOIN held USING (apolice_id)
    UNION ALL BY NAME
    SELECT DISTINCT score_risco, pagamento_id, status = 'Inadimplente' AS defaulted
    FROM pagamentos JOIN held USING (apolice_id)
)
SELECT
    score_risco,
    count(cliente_id) AS total_clientes,
    count(apolice_id) AS total_apolices,
    count(sinistro_id) AS qtd_sinistros,
    qtd_sinistros / nullif(total_apolices, 0) AS frequencia,
    100 * coalesce(sum(paid), 0) / nullif(sum(premium), 0) AS sinistralidade_pct,
    100 * count(*) FILTER (defaulted) / nullif(count(pagamento_id), 0) AS taxa_inadimplencia_pct
FROM entries
GROUP BY score_risco
