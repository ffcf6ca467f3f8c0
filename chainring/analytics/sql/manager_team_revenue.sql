WITH RECURSIVE people AS (
    SELECT DISTINCT staff_id FROM raw_staffs WHERE staff_id IS NOT NULL
),
routes (leader, member, route) AS (
    SELECT staff_id, staff_id, [staff_id] FROM people
    UNION
    SELECT leader, staff_id, list_append(route, staff_id)
    FROM routes JOIN raw_staffs ON manager_id = member
    WHERE NOT list_contains(route, staff_id)
),
teams AS (
    SELECT leader, member, min(len(route))::INTEGER - 1 AS links FROM routes GROUP BY ALL
)
SELECT leader AS staff_id, count(*) AS team_size, max(links) AS levels_below,
       coalesce(sum(revenue) FILTER (links = 0), 0)::DOUBLE AS own_revenue,
       coalesce(sum(revenue), 0)::DOUBLE AS team_revenue
FROM teams
LEFT JOIN (SELECT staff_id AS member, sum(per_line) AS revenue FROM sales GROUP BY ALL)
    USING (member)
GROUP BY leader
