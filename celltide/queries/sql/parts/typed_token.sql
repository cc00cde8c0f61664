-- Every reading of the raw text `token`: as text, number, whole number and time.
struct_pack(
    text := nullif(token, ''),
    number := CASE WHEN regexp_full_match(token, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                   THEN TRY_CAST(token AS DOUBLE) END,
    whole := CASE WHEN regexp_full_match(token, '[+-]?\d+') THEN TRY_CAST(token AS INT) END,
    time := CASE WHEN regexp_full_match(
                     token, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                 THEN TRY_CAST(token AS TIMESTAMP) END
)
