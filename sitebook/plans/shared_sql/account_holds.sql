-- Whether the text `value` is a bank account with right checksums. The list holds the weights.
coalesce(
    regexp_full_match(value, '([0-9]{2,6}-)?[0-9]{1,10}/[0-9]{4}')
    AND list_max([
        list_sum([
            TRY_CAST(lpad(piece, 10, '0')[i] AS INT) * [6, 3, 7, 9, 10, 5, 8, 4, 2, 1][i]
            FOR i IN range(1, 11)
        ]) % 11
        FOR piece IN string_split(split_part(value, '/', 1), '-')
    ]) = 0,
    false
)
