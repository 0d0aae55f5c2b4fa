SELECT request_id, start_date, date_trunc('month', start_date)::DATE AS first_day,
       last_day(start_date) AS last_day
FROM report_requests
