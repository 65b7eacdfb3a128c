-- uses: clean_games
SELECT game_id, name, min_players, max_players, playing_time, is_cooperative, bayes_average
FROM clean_games
WHERE 2 BETWEEN min_players AND max_players
