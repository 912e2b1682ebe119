SELECT doc_id,
    sha256(text) AS fingerprint,
    strlen(text) AS n_bytes,
    nullif(count(text) OVER (PARTITION BY text), 0) AS n_refs
FROM documents
