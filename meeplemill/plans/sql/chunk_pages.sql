-- uses: folder_chunks
SELECT * EXCLUDE (state) FROM folder_chunks WHERE state = 'earlier'
