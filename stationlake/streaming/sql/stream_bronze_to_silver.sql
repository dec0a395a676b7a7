SELECT * FROM ${bronze_to_silver}
