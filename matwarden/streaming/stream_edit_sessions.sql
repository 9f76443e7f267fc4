-- uses: change_log
WITH pauses AS (
    SELECT *, changed_at > lag(changed_at) OVER edits + INTERVAL 30 MINUTE AS follows_pause
    FROM change_log
    WHERE changed_by IS NOT NULL
    WINDOW edits AS (PARTITION BY changed_by ORDER BY changed_at)
), numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER edits AS session_no
    FROM pauses
    WINDOW edits AS (PARTITION BY changed_by ORDER BY changed_at)
)
SELECT changed_by, min(changed_at) AS started_at, max(changed_at) AS ended_at, count(*) AS changes,
       count(DISTINCT material) AS materials, count(*) FILTER (violates) AS violations
FROM numbered
GROUP BY changed_by, session_no
