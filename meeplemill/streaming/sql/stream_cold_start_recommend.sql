-- uses: cold_start_recommend
SELECT * FROM cold_start_recommend
