-- The layers that the CSV files give hide the stored tables of the same names.
WITH bronze_readings AS ${ingest_bronze},
fact_hourly_observation AS ${bronze_to_silver},
dim_location AS ${silver_dim_location},
dim_date_time AS ${silver_dim_date_time}
SELECT * FROM ${gold_monthly_climate}
