-- uses: filter_required_fields
SELECT * FROM filter_required_fields
WHERE year_published IS NULL OR year_published BETWEEN 1900 AND 2026
