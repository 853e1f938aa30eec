WITH entries AS (
    SELECT 'premio' AS tipo, pagamento_id AS origem_id, apolice_id, data_vencimento AS dia, valor
    FROM pagamentos WHERE status = 'Pago'
    UNION
    SELECT 'sinistro', sinistro_id, apolice_id, data_ocorrencia, -valor_pago
    FROM sinistros WHERE status = 'Pago'
)
SELECT
    * REPLACE (valor::DOUBLE AS valor),
    (sum(valor) OVER (PARTITION BY apolice_id ORDER BY dia, tipo, origem_id))::DOUBLE AS saldo
FROM entries
WHERE COLUMNS(*) IS NOT NULL
