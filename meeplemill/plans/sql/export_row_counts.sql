-- uses: clean_games, clean_ratings
SELECT 'games_features' AS table_name, count(*) AS rows_written FROM clean_games
UNION ALL SELECT 'ratings_implicit', count(*) FROM clean_ratings
