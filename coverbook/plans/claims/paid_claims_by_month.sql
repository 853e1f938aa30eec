SELECT
    date_trunc('month', data_ocorrencia)::DATE AS mes,
    count(*) AS qtd_sinistros,
    sum(valor_pago)::DOUBLE AS valor_total_pago
FROM sinistros
WHERE status = 'Pago'
GROUP BY ALL
