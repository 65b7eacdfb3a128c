-- uses: clean_ratings
SELECT username, count(*) AS ratings, count(*) FILTER (rating >= 7) AS likes,
    avg(rating) AS mean_rating, likes < 3 AS cold_start
FROM clean_ratings
GROUP BY username
