-- Frequency of each event code over distinct plays.
SELECT event_cd, CAST(COUNT(*) AS BIGINT) AS frequency
FROM (SELECT DISTINCT * FROM plays) AS p
GROUP BY event_cd
