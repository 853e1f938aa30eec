SELECT ramo, count(*) AS total_sinistros, sum(valor_pago)::DOUBLE AS total_pago
FROM (FROM sinistros WHERE status = 'Pago') JOIN apolices USING (apolice_id)
GROUP BY ALL
