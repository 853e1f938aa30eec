SELECT
    tabela,
    arquivo,
    count(*) AS linhas,
    count(*) FILTER (loads) AS carregadas,
    count(*) FILTER (NOT loads) AS rejeitadas,
    coalesce(sum(len(cells) - list_count(cells)) FILTER (loads), 0)::BIGINT AS campos_nulos
FROM ({{jobs/csv_verdicts}})
GROUP BY ALL
