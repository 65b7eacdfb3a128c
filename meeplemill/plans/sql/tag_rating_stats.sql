-- uses: catalog_tags, clean_ratings
SELECT family, tag, count(rating) AS ratings, count(DISTINCT username) AS raters,
    avg(rating) AS mean_rating
FROM catalog_tags LEFT JOIN clean_ratings USING (game_id)
GROUP BY family, tag
