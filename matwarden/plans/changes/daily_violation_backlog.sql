-- uses: violation_episodes
WITH days AS (
    SELECT DISTINCT plant, unnest([started_at::DATE, ended_at::DATE]) AS backlog_date
    FROM violation_episodes
)
SELECT plant, backlog_date,
       count(*) FILTER (started_at::DATE = backlog_date) AS opened,
       count(*) FILTER (ended_at::DATE = backlog_date) AS closed,
       count(*) FILTER (started_at::DATE <= backlog_date
                        AND coalesce(ended_at::DATE > backlog_date, true)) AS still_open
FROM days JOIN violation_episodes USING (plant)
WHERE backlog_date IS NOT NULL
GROUP BY plant, backlog_date
