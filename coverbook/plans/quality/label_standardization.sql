WITH spellings (tabela, coluna, valor, labels) AS (
    SELECT 'clientes', 'estado', estado, 'SP,RJ,MG,RS,PR,BA,PE,CE' FROM clientes
    UNION ALL
    SELECT 'clientes', 'segmento', segmento, 'PF,PJ' FROM clientes
    UNION ALL
    SELECT 'apolices', 'ramo', ramo, 'Auto,Vida,Residencial,Saúde,Empresarial' FROM apolices
    UNION ALL
    SELECT 'apolices', 'status', status, 'Ativa,Cancelada,Vencida' FROM apolices
    UNION ALL
    SELECT 'sinistros', 'status', status, 'Pago,Em análise,Negado,Em recurso' FROM sinistros
    UNION ALL
    SELECT 'pagamentos', 'status', status, 'Pago,Atrasado,Inadimplente' FROM pagamentos
)
SELECT
    tabela,
    coluna,
    valor,
    [
        label FOR label IN split(labels, ',')
        IF lower(strip_accents(label)) = lower(strip_accents(trim(valor, ' ')))
    ][1] AS padrao,
    linhas,
    coalesce(padrao <> valor, false) AS alterado
FROM (SELECT *, count(*) AS linhas FROM spellings GROUP BY ALL)
