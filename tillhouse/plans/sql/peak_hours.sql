SELECT * REPLACE (total_sales::DOUBLE AS total_sales) FROM ${report_peak_hours}
