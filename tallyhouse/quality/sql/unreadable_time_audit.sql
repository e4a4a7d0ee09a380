SELECT column_name, regexp_replace(written, '\d', '9', 'g') AS shape, count(*) AS raw_rows, min(written) AS example
FROM (SELECT unnest(['created_at', 'updated_at']) AS column_name, unnest([created_at, updated_at]) AS written
      FROM contacts_raw)
WHERE written IS NOT NULL AND try_cast(regexp_extract(written,
    '^(\d{4}-\d\d-\d\d)T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?Z$', 1) AS DATE) IS NULL
GROUP BY 1, 2
