-- Clean records with their snapshot's unit and day in place of their own.
SELECT c.* REPLACE (s.unit_id AS unit_id, s.as_of AS as_of)
FROM clean_register c JOIN snapshots s ON s.upload_id = c.upload_id
