-- uses: clean_ratings
SELECT rating_count, count(*) AS games
FROM (SELECT count(*) AS rating_count FROM clean_ratings GROUP BY game_id)
GROUP BY rating_count
