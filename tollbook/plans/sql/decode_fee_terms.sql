-- The terms of the snapshot's paid publications.
-- uses: publication_terms
SELECT profile_id, pub_id, publication_terms.* EXCLUDE (source, record_id)
FROM publications
JOIN publication_terms ON source = 'publications' AND record_id = row_id
