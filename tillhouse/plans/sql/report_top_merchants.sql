SELECT merchant_name, year_month, city_id, purchase_total, rank FROM ${top_merchants}
