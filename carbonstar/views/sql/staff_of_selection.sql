SELECT * FROM staff
WHERE office IN ('PARIS', 'BERLIN') AND job IN (SELECT unnest(all_jobs) FROM listed)
