WITH RECURSIVE ties AS (
    SELECT DISTINCT customer_id,
           nullif(lower(regexp_replace(email, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), '') AS address
    FROM (SELECT customer_id, email FROM contacts_raw UNION SELECT customer_id, receipt_email FROM payments_raw)
    WHERE customer_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other FROM ties AS a JOIN ties AS b USING (address)
), reached(customer_id, other) AS (
    SELECT customer_id, customer_id FROM ties
    UNION
    SELECT customer_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT customer_id, min(other) AS identity_id, count(*) AS identity_size FROM reached GROUP BY customer_id
