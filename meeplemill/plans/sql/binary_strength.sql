-- uses: clean_ratings
SELECT username, game_id, rating, (rating >= 7)::DOUBLE AS implicit_strength FROM clean_ratings
