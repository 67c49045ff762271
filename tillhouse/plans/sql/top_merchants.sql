SELECT * FROM ${merchant_ranking} WHERE rank <= 5
