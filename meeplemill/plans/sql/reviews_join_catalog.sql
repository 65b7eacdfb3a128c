-- uses: typed_reviews, clean_games
SELECT review_id, username, rating_text AS rating, id, game_id
FROM typed_reviews JOIN clean_games USING (game_id)
