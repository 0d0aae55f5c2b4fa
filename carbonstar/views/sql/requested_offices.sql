SELECT request_id, offices, [upper(office) FOR office IN offices] AS codes FROM report_requests
