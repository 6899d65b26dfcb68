WITH days AS (
    SELECT author_id, make_timestamp(believable_at // 1000 * 1000000)::DATE AS day, misdated
    FROM sightings
    WHERE author_id IS NOT NULL
), cohorts AS (
    SELECT author_id, min(day) AS cohort, count(*) OVER (PARTITION BY min(day)) AS members
    FROM days
    GROUP BY author_id
)
SELECT cohort, (day - cohort)::INTEGER AS days_later, count(DISTINCT author_id) AS authors,
       count(*) FILTER (misdated) AS misdated, authors / members AS share
FROM days JOIN cohorts USING (author_id)
GROUP BY cohort, days_later, members
