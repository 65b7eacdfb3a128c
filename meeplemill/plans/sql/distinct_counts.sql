-- uses: clean_ratings
SELECT count(*) AS ratings, count(DISTINCT username) AS users, count(DISTINCT game_id) AS games
FROM clean_ratings
