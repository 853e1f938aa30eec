SELECT
    *,
    round(avg(qtd_sinistros) OVER (in_time ROWS 2 PRECEDING), 2) AS media_movel_3m,
    lag(qtd_sinistros) OVER in_time AS sinistros_mes_anterior,
    qtd_sinistros - sinistros_mes_anterior AS variacao_qtd,
    (sum(valor_total_pago::DECIMAL(38, 2)) OVER in_year)::DOUBLE AS acumulado_ano
FROM ({{plans/claims/paid_claims_by_month}})
WINDOW in_time AS (ORDER BY mes NULLS LAST), in_year AS (PARTITION BY year(mes) ORDER BY mes)
ORDER BY mes NULLS LAST
