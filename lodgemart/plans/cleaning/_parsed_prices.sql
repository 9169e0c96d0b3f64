-- Every price text that is a finite number once dollar signs and commas are gone.
SELECT text, TRY_CAST(digits AS DOUBLE) AS amount
FROM (
    SELECT price AS text, regexp_replace(translate(price, '$,', ''), '^\s+|\s+$', '', 'g') AS digits
    FROM (SELECT price FROM listings_detailed
          UNION SELECT unnest([price, adjusted_price]) FROM calendar)
)
WHERE regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
  AND isfinite(TRY_CAST(digits AS DOUBLE))
