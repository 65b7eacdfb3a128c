-- uses: folder_pages
SELECT filename, page, text, len(words)::INTEGER AS token_count FROM folder_pages WHERE state = 'earlier'
