-- uses: reached_cursors
WITH failures AS (
    SELECT DISTINCT source_name, run_date, pull_id, request_cursor, logged.attempt, http_status
    FROM api_responses AS logged JOIN reached_cursors AS page USING (source_name, run_date, pull_id, request_cursor)
    WHERE logged.attempt >= 1 AND logged.attempt < coalesce(page.attempt, 4)
), waits AS (
    SELECT source_name, run_date, pull_id, count(*) AS failed, sum(if(http_status = 429, 60, 2 ** attempt)) AS waited
    FROM failures GROUP BY ALL
), pulls AS (
    SELECT source_name, run_date, pull_id, count(*) FILTER (readable AND next_cursor IS NULL) = 1 AS succeeded,
           count(*) FILTER (readable) AS pages, coalesce(sum(len(listed)), 0)::BIGINT AS records
    FROM reached_cursors GROUP BY ALL
)
SELECT pulls.*, coalesce(failed, 0) AS failed_attempts, coalesce(waited, 0)::BIGINT AS wait_seconds
FROM pulls LEFT JOIN waits USING (source_name, run_date, pull_id)
