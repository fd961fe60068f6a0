-- One landed row per ingest_seq.
SELECT DISTINCT ON (ingest_seq) * FROM position_reports
