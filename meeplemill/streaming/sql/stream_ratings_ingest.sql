-- uses: clean_ratings
SELECT * FROM clean_ratings
