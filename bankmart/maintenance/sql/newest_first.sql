ORDER BY transaction_date DESC NULLS LAST, transaction_time DESC NULLS LAST,
         transaction_id DESC NULLS LAST, arrival_id DESC
