-- Per station, the highest numeric version as stored, and the next number as text.
SELECT station_id, version, CAST(CAST(num AS DECIMAL(38, 0)) + 1 AS VARCHAR) AS next_version FROM (
    SELECT station_id, version, CAST(trim(version) AS DECIMAL(38, 0)) AS num,
           row_number() OVER (PARTITION BY station_id
                              ORDER BY CAST(trim(version) AS DECIMAL(38, 0)) DESC, length(version), version) AS rn
    FROM model_versions WHERE regexp_full_match(trim(version), '[0-9]+')
) WHERE rn = 1
