-- uses: checked_requests
SELECT request_id, unnest(list_distinct(liked_game_ids)) AS game_id, list_unique(liked_game_ids) AS n
FROM checked_requests
WHERE len(errors) = 0
