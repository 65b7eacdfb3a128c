-- uses: folder_vectors
SELECT * EXCLUDE (state) FROM folder_vectors WHERE state = 'earlier'
