{
    row_count: count(*),
    non_null: count(nullif(COLUMNS(*)::VARCHAR, '')),
    distinct_values: count(DISTINCT nullif(COLUMNS(*)::VARCHAR, '')),
    text_length: if(
        typeof(min(COLUMNS(*))) = 'VARCHAR',
        coalesce(sum(length(COLUMNS(*)::VARCHAR)), 0)::BIGINT,
        NULL
    )
}
