WITH months AS (
    SELECT
        ramo,
        estado,
        date_trunc('month', data_ocorrencia)::DATE AS mes,
        count(*) AS claims,
        sum(valor_pago) AS paid
    FROM (SELECT DISTINCT * FROM sinistros WHERE status = 'Pago' AND data_ocorrencia IS NOT NULL)
    JOIN (SELECT DISTINCT apolice_id, cliente_id, ramo FROM apolices) USING (apolice_id)
    LEFT JOIN clientes USING (cliente_id)
    GROUP BY ALL
),
calendar AS (
    SELECT ramo, estado, unnest(generate_series(min(mes), max(mes), INTERVAL 1 MONTH))::DATE AS mes
    FROM months
    GROUP BY ramo, estado
),
filled AS (
    SELECT
        ramo,
        estado,
        mes,
        coalesce(sum(claims), 0)::BIGINT AS claims,
        coalesce(sum(paid), 0) AS paid
    FROM (FROM months UNION ALL BY NAME FROM calendar)
    GROUP BY ALL
)
SELECT
    ramo,
    estado,
    mes,
    claims AS qtd_sinistros,
    paid::DOUBLE AS valor_total_pago,
    avg(claims) OVER (series ROWS 2 PRECEDING) AS media_movel_3m,
    claims - lag(claims) OVER series AS variacao_qtd,
    claims - lag(claims, 12) OVER series AS variacao_anual_qtd,
    (sum(paid) OVER (PARTITION BY ramo, estado, year(mes) ORDER BY mes))::DOUBLE AS acumulado_ano
FROM filled
WINDOW series AS (PARTITION BY ramo, estado ORDER BY mes)
