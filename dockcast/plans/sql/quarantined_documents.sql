-- Documents that cannot yield station rows, with the first failed check.
SELECT filename, ingestion_time, reason FROM (
    SELECT filename, ingestion_time,
           CASE WHEN (CASE WHEN regexp_full_match(filename, '\d{4}-\d{2}-\d{2}T\d{2}-\d{2}-\d{2}Z\.json')
                THEN try_strptime(substr(filename, 1, 19), '%Y-%m-%dT%H-%M-%S')
            WHEN regexp_full_match(filename, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\.json')
                THEN try_strptime(substr(filename, 1, 19), '%Y-%m-%dT%H:%M:%S') END) IS NULL THEN 'bad_filename'
                WHEN countries IS NULL THEN 'null_document'
                WHEN len(countries) = 0 THEN 'no_country'
                WHEN countries[1].cities IS NULL OR len(countries[1].cities) = 0 THEN 'no_city'
                WHEN countries[1].cities[1].places IS NULL OR len(countries[1].cities[1].places) = 0 THEN 'no_places'
                WHEN NOT coalesce(list_aggregate(list_transform(countries[1].cities[1].places,
                                                 lambda x: coalesce(x.spot, false)), 'bool_or'), false)
                    THEN 'no_stations'
           END AS reason
    FROM snapshots
) WHERE reason IS NOT NULL
