-- Header report per delivered survey file: column count, expected columns missing
-- (case-insensitive, in expected order), unexpected columns (as written, in header
-- order), byte-order mark, CRLF ending, and whether the header is exactly standard.
WITH heads AS (
    SELECT file_name, line AS raw,
           regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS clean
    FROM survey_lines
    WHERE line_no = 1
),
named AS (
    SELECT file_name, raw, list_transform(string_split(clean, ','), lambda x: trim(x)) AS names
    FROM heads
)
SELECT file_name,
       CAST(len(names) AS INTEGER) AS n_columns,
       list_filter(['CRIM', 'ZN', 'INDUS', 'CHAS', 'NOX', 'RM', 'AGE', 'DIS', 'RAD', 'TAX',
                    'PTRATIO', 'B', 'LSTAT', 'PRICE'],
                   lambda e: NOT list_contains(list_transform(names, lambda x: lower(x)), lower(e))) AS missing_columns,
       list_filter(names, lambda n: NOT list_contains(['crim', 'zn', 'indus', 'chas', 'nox', 'rm', 'age', 'dis',
                                                  'rad', 'tax', 'ptratio', 'b', 'lstat', 'price',
                                                  'tract_id'], lower(n))) AS extra_columns,
       starts_with(raw, chr(65279)) AS has_bom,
       ends_with(raw, chr(13)) AS crlf,
       names = ['CRIM', 'ZN', 'INDUS', 'CHAS', 'NOX', 'RM', 'AGE', 'DIS', 'RAD', 'TAX',
                'PTRATIO', 'B', 'LSTAT', 'PRICE'] AS is_standard
FROM named
