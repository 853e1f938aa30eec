SELECT
    sinistro_id,
    apolice_id,
    data_ocorrencia,
    count(*) AS pgtos_inadimplentes,
    max(data_vencimento) AS ultima_inadimplencia,
    coalesce(sum(valor), 0)::DOUBLE AS valor_inadimplente
FROM (SELECT DISTINCT * FROM sinistros)
JOIN (SELECT DISTINCT * FROM pagamentos WHERE status = 'Inadimplente') USING (apolice_id)
WHERE data_ocorrencia - data_vencimento BETWEEN 0 AND 60
GROUP BY ALL
