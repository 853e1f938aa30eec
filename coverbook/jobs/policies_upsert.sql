SELECT *
    EXCLUDE (movimento_id, operacao, recebido_em)
    REPLACE (
        premio_anual::DOUBLE AS premio_anual, importancia_segurada::DOUBLE AS importancia_segurada
    )
FROM ({{jobs/current_policies}})
