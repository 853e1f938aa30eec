CASE
    WHEN dias_sem_pagamento > 180 THEN 'Crítico'
    WHEN dias_sem_pagamento > 90 THEN 'Alto'
    WHEN dias_sem_pagamento > 60 THEN 'Moderado'
    ELSE 'Normal'
END
