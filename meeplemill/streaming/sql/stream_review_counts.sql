-- uses: ratings_in_catalog
SELECT game_id, count(*) AS reviews, count(*) FILTER (rating >= 7) AS likes, avg(rating) AS mean_rating
FROM (SELECT DISTINCT * FROM ratings_in_catalog)
GROUP BY game_id
