-- uses: clean_games
SELECT * EXCLUDE (row_no) FROM clean_games
