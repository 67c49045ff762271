SELECT transaction_id, file_id, line_no, found = '' AS accepted, nullif(found, '') AS reasons
FROM (SELECT *, concat_ws(',',
          if(raw.purchase_date IS NOT NULL AND purchase_date IS NULL, 'bad_date', NULL),
          if(raw.purchase_amount IS NOT NULL AND purchase_amount IS NULL, 'bad_amount', NULL),
          if(raw.installments IS NOT NULL AND installments IS NULL, 'bad_installments', NULL)
      ) AS found
      FROM ${typed_feed})
