SELECT lang, language_name AS language, count(capture_id) AS statuses,
       CASE WHEN lang IS NULL THEN 'missing' WHEN language_name IS NULL THEN 'unknown'
            WHEN statuses = 0 THEN 'unused' ELSE 'known' END AS verdict,
       min(capture_id) AS first_capture_id
FROM archive_statuses FULL JOIN language_names USING (lang)
GROUP BY lang, language_name
