SELECT * FROM listed_staff WHERE job IN (SELECT unnest(all_jobs) FROM listed)
