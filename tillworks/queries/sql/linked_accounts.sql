WITH RECURSIVE
visits AS (SELECT DISTINCT session, customer_id FROM accepted_web_events WHERE session != ''),
links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other
    FROM visits AS a
    JOIN visits AS b USING (session)
),
reached(customer_id, group_id) AS (
    -- Only an account without a smaller neighbour can name a group.
    SELECT customer_id, customer_id FROM dim_customers
    WHERE customer_id NOT IN (SELECT customer_id FROM links WHERE other < customer_id)
    UNION
    SELECT other, group_id FROM reached JOIN links USING (customer_id) WHERE group_id < other
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_id, min(group_id) AS group_id FROM reached GROUP BY customer_id)
