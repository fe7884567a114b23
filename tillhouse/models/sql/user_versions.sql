-- The type 2 history of the accounts, worked out run by run. `since` and `opened` describe the open version.
WITH RECURSIVE runs AS (
    SELECT extracted_at AS run, row_number() OVER (ORDER BY extracted_at) AS n FROM user_extracts GROUP BY extracted_at
), steps AS (
    SELECT DISTINCT id, 0::BIGINT AS n, NULL::TIMESTAMP AS run, NULL::TIMESTAMP AS since, NULL::TIMESTAMP AS opened,
           false AS seen
    FROM user_extracts
    UNION ALL
    SELECT s.id, r.n, r.run,
           CASE WHEN e.id IS NULL THEN NULL
                WHEN NOT s.seen THEN coalesce(e.updated_at, r.run)
                WHEN s.since IS NULL THEN r.run
                ELSE greatest(s.since, e.updated_at) END,
           CASE WHEN e.id IS NULL THEN NULL WHEN s.since IS NULL OR e.updated_at > s.since THEN r.run ELSE s.opened END,
           s.seen OR e.id IS NOT NULL
    FROM steps s
    JOIN runs r ON r.n = s.n + 1
    LEFT JOIN user_extracts e ON e.id = s.id AND e.extracted_at = r.run
), turns AS (
    SELECT * FROM steps QUALIFY opened IS DISTINCT FROM lag(opened) OVER (PARTITION BY id ORDER BY n)
), spans AS (
    SELECT id, opened, since AS valid_from, lead(coalesce(since, run)) OVER later AS valid_to,
           lead(run) OVER later AS closed
    FROM turns
    WINDOW later AS (PARTITION BY id ORDER BY n)
)
SELECT md5(e.id || '|' || opened) AS scd_id, e.* EXCLUDE (extracted_at), valid_from, valid_to, opened, closed
FROM spans s
JOIN user_extracts e ON e.id = s.id AND e.extracted_at = s.opened
