-- Event time and name form of every distinct landing file name.
SELECT filename,
       CASE WHEN regexp_full_match(filename, '\d{4}-\d{2}-\d{2}T\d{2}-\d{2}-\d{2}Z\.json')
                THEN try_strptime(substr(filename, 1, 19), '%Y-%m-%dT%H-%M-%S')
            WHEN regexp_full_match(filename, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\.json')
                THEN try_strptime(substr(filename, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS ts,
       CASE WHEN regexp_full_match(filename, '\d{4}-\d{2}-\d{2}T\d{2}-\d{2}-\d{2}Z\.json')
                 AND try_strptime(substr(filename, 1, 19), '%Y-%m-%dT%H-%M-%S') IS NOT NULL THEN 'dash'
            WHEN regexp_full_match(filename, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\.json')
                 AND try_strptime(substr(filename, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL THEN 'colon' END AS form
FROM (SELECT DISTINCT filename FROM snapshots)
