-- The caller's `cells`, with their `text` read as each type that it fits.
SELECT *,
       try_cast(regexp_extract(bare, '^([+-]?[0-9]+)(\.0*)?$', 1) AS BIGINT) AS as_integer,
       try_cast(number AS DECIMAL(18, 2)) AS as_money,
       try_cast(number AS DECIMAL(9, 4)) AS as_rate,
       try_cast(regexp_extract(bare, '^\d{4}-\d\d-\d\d$') AS DATE) AS as_date,
       try_cast(regexp_extract(bare, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$')
                AS TIMESTAMP) AS as_time
FROM (SELECT *, trim(text, ' ') AS bare,
             regexp_extract(bare, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS number
      FROM cells)
