-- Every cursor that reading a pull arrives at, with its page if it has one.
WITH RECURSIVE bodies AS (
    SELECT source_name, run_date, pull_id, request_cursor, attempt,
           CASE WHEN json_valid(response_body)
                THEN if(json_type(response_body) = 'OBJECT', response_body, NULL) END AS body
    FROM api_responses
    WHERE http_status = 200 AND attempt BETWEEN 1 AND 3
    QUALIFY row_number() OVER (PARTITION BY source_name, run_date, pull_id, request_cursor ORDER BY attempt) = 1
), pages AS (
    SELECT * EXCLUDE (body), body IS NOT NULL AS readable,
           CASE source_name WHEN 'payments' THEN json_extract(body, '$.data[*]')
                            WHEN 'contacts' THEN json_extract(body, '$.results[*]')
                            ELSE json_extract(body, '$.tickets[*]') END AS listed,
           nullif(CASE source_name
               WHEN 'payments' THEN if((body ->> '$.has_more') = 'true', body ->> '$.data[#-1].id', NULL)
               WHEN 'contacts' THEN body ->> '$.paging.next.after'
               ELSE body ->> '$.next_page' END, '') AS next_cursor
    FROM bodies
), walk(source_name, run_date, pull_id, request_cursor, visited) AS (
    SELECT DISTINCT source_name, run_date, pull_id, '', [''] FROM api_responses
    WHERE source_name IN ('payments', 'contacts', 'tickets')
    UNION ALL
    SELECT source_name, run_date, pull_id, next_cursor, list_append(visited, next_cursor)
    FROM walk JOIN pages USING (source_name, run_date, pull_id, request_cursor)
    WHERE NOT list_contains(visited, next_cursor)
)
SELECT * EXCLUDE (visited), len(visited) AS page_number
FROM walk LEFT JOIN pages USING (source_name, run_date, pull_id, request_cursor)
