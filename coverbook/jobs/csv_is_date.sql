(regexp_full_match(field, '\d{4}-\d\d-\d\d') AND coalesce(year(try_cast(field AS DATE)) > 0, false))
