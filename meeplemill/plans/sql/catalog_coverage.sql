-- uses: typed_reviews, unique_games
SELECT count(*) AS reviews, count(name) AS covered_reviews, count(name) / nullif(count(*), 0) AS share
FROM typed_reviews LEFT JOIN unique_games USING (game_id)
