-- uses: clean_ratings, unique_games
SELECT game_id, count(rating) AS ratings, count(*) FILTER (rating >= 7) AS likes,
    avg(rating) AS mean_rating, num_ratings, avg_rating,
    CASE WHEN num_ratings > 0 THEN count(rating) / num_ratings END AS coverage
FROM unique_games LEFT JOIN clean_ratings USING (game_id)
GROUP BY game_id, num_ratings, avg_rating
