-- uses: folder_indexes
SELECT * EXCLUDE (state) FROM folder_indexes WHERE state = 'earlier'
