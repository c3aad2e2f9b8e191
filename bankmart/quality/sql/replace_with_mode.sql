SELECT s.* REPLACE (m.location AS location, m.customer_dob AS customer_dob)
FROM staged_transactions s JOIN (${quality/mode_per_customer}) m USING (customer_id)
