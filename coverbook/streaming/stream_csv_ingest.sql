SELECT DISTINCT
    cells[1]::BIGINT AS pagamento_id,
    cells[2]::BIGINT AS apolice_id,
    cells[3]::DOUBLE AS valor,
    cells[4]::DATE AS data_vencimento,
    cells[5] AS status
FROM ({{jobs/csv_verdicts}})
WHERE tabela = 'pagamentos' AND loads
