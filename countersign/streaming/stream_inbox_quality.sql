SELECT
    received_at::DATE AS received_day,
    count(*) AS deliveries,
    count(DISTINCT record_id) AS records,
    count(DISTINCT record_id) FILTER (v.dsr_id IS NULL) AS invalid_records,
    count(DISTINCT record_id) FILTER (received_at > v.updated_date_time + INTERVAL 24 HOUR)
        AS late_records
FROM dsr_inbox LEFT JOIN $valid_records v USING (record_id)
GROUP BY received_day
