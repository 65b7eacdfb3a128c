-- uses: clean_games
SELECT count(*) AS clean_games, count(*) FILTER (is_cooperative) AS cooperative_games FROM clean_games
