-- The predictions table after upserting every scoring run in time order: the latest run per slot.
SELECT station_id, make_timestamp(epoch_us(ts)) AS ts, bikes, model_version,
       make_timestamp(epoch_us(prediction_date)) AS prediction_date FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, ts ORDER BY prediction_date DESC) AS rn FROM forecasts
) WHERE rn = 1
