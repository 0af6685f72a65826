-- The snapshot's valid paid publications with their terms.
-- uses: publication_terms
SELECT
    profile_id AS root_profile_id,
    pub_id AS root_pub_id,
    lower(pub_type) AS pub_type,
    block_time AS published,
    publication_terms.* EXCLUDE (source, record_id, decodes)
FROM publications
JOIN publication_terms ON source = 'publications' AND record_id = row_id
WHERE decodes AND pub_type IS NOT NULL
