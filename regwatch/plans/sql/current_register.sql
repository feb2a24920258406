-- Records of each unit's latest snapshot (greatest as_of, then upload_id), with that snapshot's unit and day.
SELECT c.* REPLACE (l.unit_id AS unit_id, l.as_of AS as_of) FROM clean_register c
JOIN (
    SELECT unit_id, arg_max(upload_id, (as_of, upload_id)) AS upload_id, max(as_of) AS as_of
    FROM snapshots GROUP BY unit_id
) l ON c.upload_id = l.upload_id
