-- uses: filter_valid_ratings
SELECT *, rating / 10 AS implicit_strength FROM filter_valid_ratings
