WITH saved (report, row_count, counted) AS (
    SELECT 'report_age_groups', count(*), sum(total_transactions)
    FROM (${reports/report_age_groups})
    UNION ALL SELECT 'report_gender_quarter', count(*), sum(transaction_count)
    FROM (${reports/report_gender_quarter})
    UNION ALL SELECT 'report_location_hour', count(*), sum(transaction_count)
    FROM (${reports/report_location_hour})
    UNION ALL SELECT 'report_balance_bands', count(*), sum(customer_count)
    FROM (${reports/report_balance_bands})
    UNION ALL SELECT 'report_top_locations', count(*), sum(transaction_count)
    FROM (${reports/report_top_locations})
    UNION ALL SELECT 'report_time_of_day', count(*), sum(transaction_count)
    FROM (${reports/report_time_of_day})
    UNION ALL SELECT 'report_customer_frequency', count(*), sum(customer_count)
    FROM (${reports/report_customer_frequency})
    UNION ALL SELECT 'report_quarterly_growth', count(*), sum(transaction_count)
    FROM (${reports/report_quarterly_growth})
    UNION ALL SELECT 'time_table', count(*), NULL FROM mart_dates
)
SELECT report, row_count, counted::BIGINT AS counted FROM saved
