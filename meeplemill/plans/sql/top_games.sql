-- uses: clean_games
SELECT measure,
    (row_number() OVER (PARTITION BY measure ORDER BY score DESC NULLS LAST, game_id, row_no))::INTEGER AS rank,
    game_id, name, score, num_ratings
FROM clean_games UNPIVOT INCLUDE NULLS (score FOR measure IN (bayes_average, avg_rating))
QUALIFY rank <= 20
