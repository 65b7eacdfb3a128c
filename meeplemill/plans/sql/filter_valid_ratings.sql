-- uses: typed_reviews
SELECT review_id, username, game_id, rating
FROM typed_reviews
WHERE username <> '' AND game_id IS NOT NULL AND rating IS NOT NULL
