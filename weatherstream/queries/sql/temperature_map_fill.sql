WITH RECURSIVE filled(event_date, cell_y, cell_x, temperature, fill_round)
USING KEY (event_date, cell_y, cell_x) AS (
    SELECT event_time::DATE, floor(4 * latitude)::INT, floor(4 * (longitude + 180))::INT % 1440,
        avg(celsius), 0
    FROM ${labelled_readings}
    WHERE event_time IS NOT NULL AND located AND celsius IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT event_date, cell_y, cell_x, avg(temperature), fill_round + 1
    FROM (
        SELECT * REPLACE (
            (cell_y + move // 3 - 1)::INT AS cell_y,
            (cell_x + move % 3 + 1439)::INT % 1440 AS cell_x
        )
        FROM (SELECT *, unnest(range(9)) AS move FROM filled WHERE fill_round < 6)
    ) ANTI JOIN recurring.filled USING (event_date, cell_y, cell_x)
    WHERE abs(cell_y) <= 360
    GROUP BY ALL
)
SELECT * FROM filled
