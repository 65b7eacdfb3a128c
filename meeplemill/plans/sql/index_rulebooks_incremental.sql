-- uses: folder_indexes, manifest_diff
SELECT folder_indexes.* EXCLUDE (state), status <> 'unchanged' AS embedded_now
FROM folder_indexes JOIN manifest_diff ON filename = source_file
WHERE state = 'later'
