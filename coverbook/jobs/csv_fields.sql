-- Every archived line with its unquoted fields, which are null if its quoting is broken.
SELECT
    *,
    CASE WHEN regexp_full_match(texto || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') THEN [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(texto || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
    ] END AS fields
FROM linhas_csv
