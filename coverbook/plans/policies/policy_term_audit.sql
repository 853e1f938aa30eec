SELECT DISTINCT
    apolice_id,
    data_inicio,
    data_fim,
    (data_inicio + INTERVAL 1 YEAR)::DATE AS data_fim_esperada,
    data_fim - data_fim_esperada AS desvio_dias,
    CASE
        WHEN data_inicio IS NULL THEN 'sem_inicio'
        WHEN data_fim IS NULL THEN 'sem_fim'
        WHEN data_fim <= data_inicio THEN 'invertida'
        WHEN desvio_dias < 0 THEN 'curta'
        ELSE 'longa'
    END AS motivo
FROM apolices
WHERE desvio_dias IS DISTINCT FROM 0
