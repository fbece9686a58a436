-- The sorts of row rule that the text `value` of a declared column breaks.
list_distinct([
    CASE WHEN required AND value IS NULL THEN 'required' END,
    CASE WHEN length(IF(type = 'text', value, ltrim(value, '-'))) > size_limit THEN 'size' END,
    CASE WHEN TRY_CAST(value AS DOUBLE) < lowest THEN 'range' END,
    CASE WHEN NOT CASE column_name
        WHEN 'email' THEN regexp_full_match(value, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]+')
        WHEN 'health_card' THEN regexp_full_match(value, '[0-9]+')
        WHEN 'phone' THEN regexp_matches(value, '[0-9]{3} ?[0-9]{3} ?[0-9]{3}')
        WHEN 'postcode' THEN regexp_matches(value, '[0-9]{5}')
        WHEN 'id_card' THEN regexp_matches(value, '[A-Z]{2}[0-9]{6}')
    END THEN 'format' END,
    CASE WHEN NOT CASE column_name
        WHEN 'bank_account' THEN
            ${account_holds}
        WHEN 'company_id' THEN coalesce(TRY_CAST(value[8] AS INT) =
            ${company_digit}, false)
    END THEN 'checksum' END
])
