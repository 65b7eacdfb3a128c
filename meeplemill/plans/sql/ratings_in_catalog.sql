-- uses: filter_valid_ratings, clean_games
SELECT * FROM filter_valid_ratings WHERE game_id IN (SELECT game_id FROM clean_games)
