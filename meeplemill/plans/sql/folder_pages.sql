-- uses: folder_states
SELECT *, regexp_extract_all(text, '[^\t-\r\x{85}\p{Z}]+') AS words
FROM (
    SELECT state, filename, generate_subscripts(pages, 1)::INTEGER AS page, unnest(pages) AS text
    FROM (SELECT state, filename, string_split(try(decode(content)), chr(12)) AS pages FROM folder_states)
)
WHERE len(words) > 0
