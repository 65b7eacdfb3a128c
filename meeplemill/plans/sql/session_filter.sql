-- uses: session_candidates
SELECT players, max_duration_minutes, mode, count(*) AS requests, fit_players, fit_duration, fit_mode
FROM session_candidates JOIN checked_requests USING (request_id)
GROUP BY ALL
