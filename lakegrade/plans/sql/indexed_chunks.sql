-- The chunks of the documents as the index reads them, with every line ending in one line feed.
WITH saved AS (FROM kb_documents),
kb_documents AS (SELECT source, regexp_replace(text, '\r\n?', E'\n', 'g') AS text FROM saved)
SELECT * FROM (
-- insert: chunk_documents
)
