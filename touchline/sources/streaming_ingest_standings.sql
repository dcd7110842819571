-- Once every payload has landed, the streamed raw table equals a batch ingest of all of them.
SELECT * FROM ({{ingest_standings}})
