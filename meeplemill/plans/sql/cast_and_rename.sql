-- uses: typed_games
SELECT * EXCLUDE (mechanics, categories, designers, publishers, outcome) FROM typed_games
