-- uses: checked_files
WITH numbered AS (
    SELECT
        file_path, modified_at, folder, len(string_split(header, ',')) AS n_fields,
        unnest(lines) AS line, unnest(range(1, len(lines) + 1)) AS line_no
    FROM checked_files
    WHERE status = 'loaded'
), cut AS (
    SELECT
        *,
        list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
        ) AS fields
    FROM numbered
    WHERE line_no > 1 AND line <> ''
), typed AS (
    SELECT
        *,
        list_transform(
            fields, lambda f: if(regexp_full_match(f, '-?[0-9]+'), TRY_CAST(f AS BIGINT), NULL)
        ) AS integers,
        list_transform(fields, lambda f: if(
            regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(TRY_CAST(f AS DOUBLE)),
            TRY_CAST(f AS DOUBLE),
            NULL
        )) AS decimals,
        list_transform(fields[5:], lambda f: TRY_CAST(f AS FLOAT)) AS floats
    FROM cut
)
SELECT
    *,
    CASE
        WHEN NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*') THEN 'bad_quoting'
        WHEN len(fields) <> n_fields THEN 'wrong_field_count'
        WHEN integers[1] IS NULL THEN 'bad_number'
        WHEN folder = 'targets/' AND integers[2] IS NULL THEN 'bad_number'
        WHEN folder = 'box_params/' AND list_count(decimals[3:]) < 6 THEN 'bad_number'
        WHEN folder = 'embeddings/' AND (
            list_count(decimals) < 68 OR len(list_filter(floats, lambda v: isfinite(v))) < 64
        ) THEN 'bad_number'
    END AS reason
FROM typed
