WITH RECURSIVE moves AS (
    SELECT split_part(uri, '?', 1) AS page, lead(page) OVER (PARTITION BY session_id ORDER BY place) AS next_page
    FROM $session_events
    WHERE uri IS NOT NULL
), chances AS (
    SELECT 0 AS step, page, count(*) AS visits, (page = '/purchase')::DOUBLE AS chance FROM moves GROUP BY page
    UNION ALL
    SELECT here.step + 1, moves.page, count(*), if(moves.page = '/purchase', 1, avg(ifnull(there.chance, 0)))
    FROM moves
    JOIN chances here ON here.page = moves.page AND here.step < 10
    LEFT JOIN chances there ON there.page = moves.next_page
    GROUP BY here.step, moves.page
)
SELECT page, visits, chance AS purchase_probability FROM chances WHERE step = 10
