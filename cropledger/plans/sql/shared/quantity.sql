-- The column reading as a number truncated to three decimals, else 0.
coalesce(
    CASE WHEN regexp_full_match(trim(reading, {{spaces}}),
                                '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN try_cast(
             trunc(try_cast(trim(reading, {{spaces}}) AS decimal(38, 22)), 3) AS decimal(18, 3))
    END,
    0)
