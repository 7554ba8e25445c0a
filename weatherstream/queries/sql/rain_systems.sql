WITH RECURSIVE wet AS (
    SELECT date_trunc('hour', utc_time) AS hour, floor(4 * latitude)::INT AS y,
        floor(4 * (longitude + 180))::INT % 1440 AS x, max(precipitation) AS peak
    FROM ${labelled_readings}
    WHERE precipitation > 0 AND utc_time IS NOT NULL AND located
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY hour, y, x) AS node FROM wet
), links AS (
    SELECT a.node, b.node AS other FROM numbered a JOIN numbered b
    ON b.hour BETWEEN a.hour - INTERVAL 1 HOUR AND a.hour + INTERVAL 1 HOUR
        AND abs(a.y - b.y) <= 1 AND abs(a.x - b.x) IN (0, 1, 1439)
), systems(node, least_node) USING KEY (node) AS (
    SELECT node, node FROM numbered
    UNION ALL
    SELECT links.other, min(systems.least_node)
    FROM systems JOIN links USING (node) JOIN recurring.systems known ON known.node = links.other
    WHERE systems.least_node < known.least_node
    GROUP BY ALL
)
SELECT min(hour) AS first_hour, arg_min(y, node) AS first_y, arg_min(x, node) AS first_x,
    max(hour) AS last_hour, count(*) AS spots, count(DISTINCT (y, x)) AS cells, max(peak) AS peak
FROM numbered JOIN systems USING (node)
GROUP BY least_node
