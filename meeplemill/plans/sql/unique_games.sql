-- uses: clean_games
SELECT * EXCLUDE (row_no) FROM clean_games QUALIFY row_no = min(row_no) OVER (PARTITION BY game_id)
