-- The dated observations whose hour is spelled HH:00, with their time.
SELECT *, date + to_hours(try_cast(hour[:2] AS INT)) AS observed_at
FROM ${dated_observations}
WHERE regexp_full_match(hour, '([01][0-9]|2[0-3]):00')
