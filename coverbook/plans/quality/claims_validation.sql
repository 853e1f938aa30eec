SELECT DISTINCT
    sinistro_id,
    concat_ws(
        ',',
        if(policy.apolice_id IS NULL, 'apolice', NULL),
        if(claim.status IN ('Pago', 'Em análise', 'Negado', 'Em recurso'), NULL, 'status'),
        if(data_ocorrencia IS NULL, 'data', NULL),
        if(valor_reclamado > 0, NULL, 'reclamado'),
        CASE
            WHEN valor_pago IS NULL THEN 'pago'
            WHEN claim.status IS DISTINCT FROM 'Pago' THEN if(valor_pago = 0, NULL, 'pago')
            WHEN valor_pago > valor_reclamado THEN 'pago'
            WHEN valor_pago::DECIMAL(30, 2) + 0.01 <= valor_reclamado::DECIMAL(30, 2) * 0.6
                THEN 'pago'
        END
    ) AS falhas,
    falhas = '' AS valido,
    coalesce(data_ocorrencia < data_inicio OR data_ocorrencia >= data_fim, false) AS fora_vigencia
FROM sinistros AS claim LEFT JOIN apolices AS policy ON policy.apolice_id = claim.apolice_id
