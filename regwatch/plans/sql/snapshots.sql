-- One row per upload: the unit and day most of its records carry, ties to the lowest unit and the latest day.
SELECT u.upload_id, u.unit_id, a.as_of
FROM (
    SELECT upload_id, first(unit_id ORDER BY n DESC, unit_id ASC) AS unit_id
    FROM (SELECT upload_id, unit_id, count(*) AS n FROM clean_register GROUP BY upload_id, unit_id) x
    GROUP BY upload_id
) u
JOIN (
    SELECT upload_id, first(as_of ORDER BY n DESC, as_of DESC) AS as_of
    FROM (SELECT upload_id, as_of, count(*) AS n FROM clean_register GROUP BY upload_id, as_of) y
    GROUP BY upload_id
) a ON a.upload_id = u.upload_id
