-- uses: typed_games
SELECT row_no, mechanics, categories, designers, publishers FROM typed_games
