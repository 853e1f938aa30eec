SELECT
    apolice_id,
    max(data_vencimento) AS ultimo_pgto,
    count(*) AS total_pgtos,
    count(*) FILTER (status = 'Inadimplente') AS pgtos_inadimplentes
FROM pagamentos
GROUP BY ALL
