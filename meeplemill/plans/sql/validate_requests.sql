-- uses: checked_requests
SELECT request_id, players, max_duration_minutes, mode, top_k, errors, len(errors) = 0 AS valid
FROM checked_requests
