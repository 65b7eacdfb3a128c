-- uses: tag_frequency
SELECT rank, entry AS mechanic, occurrences FROM tag_frequency WHERE column_name = 'mechanics'
