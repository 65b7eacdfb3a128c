-- uses: clean_games
SELECT (row_number() OVER (ORDER BY bayes_average DESC NULLS LAST, game_id, row_no))::INTEGER AS rank,
    game_id, name, bayes_average, playing_time
FROM clean_games
WHERE 2 BETWEEN min_players AND max_players
QUALIFY rank <= 20
