SELECT
    cells[1]::BIGINT AS sinistro_id,
    cells[2]::BIGINT AS apolice_id,
    cells[3] AS causa,
    cells[4]::DOUBLE AS valor_reclamado,
    cells[5]::DATE AS data_ocorrencia,
    cells[6] AS status,
    cells[7]::BIGINT AS dias_resolucao,
    cells[8]::DOUBLE AS valor_pago
FROM ({{jobs/csv_verdicts}})
WHERE tabela = 'sinistros' AND loads
