SELECT min(doc_id) AS doc_id, sha256(text) AS fingerprint FROM documents GROUP BY text
