-- uses: checked_requests
-- Every valid request beside every game, with the filters that the game passes.
SELECT request_id, players, max_duration_minutes, mode, top_k,
    len(liked_game_ids) < 3 AS cold_start, game_id, bayes_average,
    players BETWEEN min_players AND max_players AS seated,
    seated AND playing_time <= max_duration_minutes AS in_time,
    in_time AND CASE mode WHEN 'cooperative' THEN is_cooperative
        WHEN 'competitive' THEN NOT is_cooperative ELSE true END AS in_mode,
    list_contains(liked_game_ids, game_id) AS liked
FROM checked_requests, unique_games
WHERE len(errors) = 0
