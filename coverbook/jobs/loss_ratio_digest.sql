SELECT
    'loss_ratio_by_line' AS relatorio,
    row_number() OVER (ORDER BY sinistralidade_pct DESC NULLS LAST, ramo NULLS LAST) AS posicao,
    ramo AS chave,
    total_sinistros AS quantidade,
    sinistralidade_pct AS valor
FROM ({{plans/loss/loss_ratio_by_line}})
