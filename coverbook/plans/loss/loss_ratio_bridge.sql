WITH policies AS (
    SELECT DISTINCT 0 AS state, apolice_id, ramo, status, premio_anual FROM apolices
    UNION ALL
    SELECT 1, apolice_id, ramo, status, premio_anual FROM ({{jobs/current_policies}})
),
claims AS (
    SELECT DISTINCT 0 AS state, sinistro_id, apolice_id, status, valor_pago FROM sinistros
    UNION ALL
    SELECT 1, sinistro_id, apolice_id, status, valor_pago FROM ({{jobs/current_claims}})
),
taken (state, medida, id, ramo, amount) AS (
    SELECT state, 'premio', apolice_id, ramo, coalesce(premio_anual, 0)
    FROM policies WHERE status = 'Ativa'
    UNION ALL
    SELECT state, 'sinistro', sinistro_id, ramo, coalesce(valor_pago, 0)
    FROM claims JOIN policies USING (state, apolice_id) WHERE claims.status = 'Pago'
),
steps AS (
    SELECT
        this.ramo,
        this.medida,
        CASE
            WHEN other.id IS NULL THEN if(this.state = 1, 'entrada', 'saida')
            WHEN this.ramo IS DISTINCT FROM other.ramo THEN 'transferencia'
            WHEN this.amount <> other.amount THEN 'ajuste'
            ELSE 'igual'
        END AS motivo,
        count(DISTINCT this.id) AS itens,
        sum(if(this.state = 0, this.amount, 0)) AS old,
        sum(if(this.state = 1, this.amount, 0)) AS new
    FROM taken AS this
    LEFT JOIN taken AS other
        ON this.medida = other.medida AND this.id = other.id AND this.state <> other.state
    GROUP BY ALL
),
lines AS (
    SELECT
        *,
        sum(if(medida = 'premio', old, 0)) OVER line::DOUBLE AS p0,
        sum(if(medida = 'premio', new, 0)) OVER line::DOUBLE AS p1,
        sum(if(medida = 'sinistro', old, 0)) OVER line::DOUBLE AS s0
    FROM steps
    WINDOW line AS (PARTITION BY ramo)
)
SELECT
    ramo,
    medida,
    motivo,
    itens,
    old::DOUBLE AS valor_antes,
    new::DOUBLE AS valor_depois,
    100 * (new - old)::DOUBLE * if(medida = 'premio', -s0, p0) / nullif(p0 * p1, 0) AS efeito_pp
FROM lines
