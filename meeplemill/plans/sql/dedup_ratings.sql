-- uses: filter_valid_ratings
SELECT DISTINCT username, game_id, rating
FROM filter_valid_ratings
QUALIFY review_id = min(review_id) OVER (PARTITION BY username, game_id)
