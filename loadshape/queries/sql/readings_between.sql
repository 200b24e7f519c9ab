-- uses: weather_ingest
SELECT *
FROM weather_ingest
WHERE valid_at BETWEEN TIMESTAMP '2017-02-13 17:30:00' AND TIMESTAMP '2017-02-13 22:00:00'
