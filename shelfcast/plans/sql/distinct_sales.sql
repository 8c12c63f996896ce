SELECT DISTINCT * EXCLUDE (loaded_on, remark) FROM raw_sales
