-- uses: checked_requests
SELECT request_day, count(*) AS requests,
    count(*) FILTER (len(errors) > 0 AND invalid_game_ids IS NULL) AS bad_fields,
    count(invalid_game_ids) AS unknown_games,
    count(*) FILTER (len(errors) = 0 AND len(liked_game_ids) < 3) AS cold_start,
    count(*) FILTER (len(errors) = 0 AND len(liked_game_ids) >= 3) AS hybrid
FROM checked_requests
JOIN (SELECT DISTINCT request_id, requested_at::DATE AS request_day FROM recommend_requests)
    USING (request_id)
GROUP BY request_day
