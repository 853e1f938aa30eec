SELECT cliente_id, count(*) AS qtd_sinistros, sum(valor_pago)::DOUBLE AS total_sinistros_pagos
FROM apolices JOIN sinistros USING (apolice_id)
GROUP BY ALL
