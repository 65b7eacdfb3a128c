-- uses: tag_vocabulary
SELECT family, tag, (row_number() OVER (ORDER BY family DESC, position) - 1)::INTEGER AS position
FROM tag_vocabulary
