SELECT
    sinistro_id,
    apolice_id,
    valor_reclamado::DOUBLE AS valor_reclamado,
    lag(sinistro_id) OVER alike AS sinistro_anterior_id,
    data_ocorrencia - lag(data_ocorrencia) OVER alike AS dias_entre,
    coalesce(status = 'Pago' AND lag(status) OVER alike = 'Pago', false) AS ambos_pagos
FROM (SELECT DISTINCT * FROM sinistros)
WHERE COLUMNS(['apolice_id', 'causa', 'valor_reclamado', 'data_ocorrencia']) IS NOT NULL
WINDOW alike AS (
    PARTITION BY apolice_id, causa, valor_reclamado ORDER BY data_ocorrencia, sinistro_id
)
QUALIFY dias_entre <= 7
