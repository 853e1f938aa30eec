SELECT
    sinistro_id,
    ramo,
    status,
    valor_reclamado::DOUBLE AS valor_reclamado,
    count(*) OVER stratum AS tamanho_estrato,
    tamanho_estrato / ceil(tamanho_estrato / 50) AS peso
FROM (SELECT DISTINCT * FROM sinistros)
LEFT JOIN (SELECT DISTINCT apolice_id, ramo FROM apolices) USING (apolice_id)
WINDOW stratum AS (PARTITION BY ramo, status)
QUALIFY row_number() OVER (stratum ORDER BY sha256('42:' || sinistro_id))
    <= ceil(tamanho_estrato / 50)
