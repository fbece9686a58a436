-- The check digit due for the company id `value`, if well-formed. The list holds the weights.
CASE WHEN regexp_matches(value, '^[0-9]{8}') THEN (
    (11 - list_sum([
        TRY_CAST(value[i] AS INT) * [8, 7, 6, 5, 4, 3, 2][i] FOR i IN range(1, 8)
    ]) % 11) % 10
)::INT END
