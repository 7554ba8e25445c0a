WITH RECURSIVE ranked AS (
    SELECT *, abs(lat) <= 90 AND abs(lng) <= 180 AS located,
        row_number() OVER (ORDER BY population DESC NULLS LAST, city, country) AS node
    FROM cities
), links AS (
    SELECT a.node, b.node AS other
    FROM (SELECT node, lat AS latitude, lng AS longitude FROM ranked WHERE located) a
    JOIN (SELECT * FROM ranked WHERE located) b ON ${metres} <= 10000
), leads(node, lead) USING KEY (node) AS (
    SELECT node, node FROM ranked
    UNION ALL
    SELECT links.other, min(leads.lead)
    FROM leads JOIN links USING (node) JOIN recurring.leads known ON known.node = links.other
    WHERE leads.lead < known.lead
    GROUP BY ALL
)
SELECT member.city, member.country, head.city AS lead_city, head.country AS lead_country,
    count(*) OVER (PARTITION BY lead) AS members,
    sum(member.population) OVER (PARTITION BY lead)::BIGINT AS total_population
FROM ranked member JOIN leads USING (node) JOIN ranked head ON head.node = lead
