"""DuckDB SQL queries for the drop folder audits."""

from deskline.sources.schemas import FILE_COLUMNS

FOLDER_COUNTS = """
WITH ancestors AS (
    SELECT parts, unnest(range(len(parts))) AS depth
    FROM (SELECT string_split(file_path, '/') AS parts FROM call_files)
)
SELECT if(depth = 0, '.', array_to_string(parts[1:depth], '/')) AS folder,
       count(*) FILTER (depth = len(parts) - 1) AS n_files,
       count(*) AS n_files_below
FROM ancestors
GROUP BY ALL
"""

HEADER_DRIFT = f"""
WITH layouts AS (
    SELECT lower(translate(split_part(file_text, chr(10), 1), chr(65279) || chr(13) || '"', '')) AS header,
           min(file_path) AS first_file, count(*) AS n_files
    FROM call_files
    GROUP BY header
    HAVING header != ''
), named AS (
    SELECT *, list_position({list(FILE_COLUMNS)}, name) AS expected
    FROM (SELECT first_file, n_files, unnest(string_split(header, ',')) AS name,
                 generate_subscripts(string_split(header, ','), 1) AS actual
          FROM layouts)
)
SELECT first_file, n_files,
       count(*)::INT AS n_columns,
       (129 - count(DISTINCT expected))::INT AS n_missing,
       coalesce(string_agg(DISTINCT name, ',' ORDER BY name) FILTER (expected IS NULL), '') AS extra_columns,
       list(expected ORDER BY actual) FILTER (expected > 0)
           IS DISTINCT FROM list(expected ORDER BY expected) FILTER (expected > 0) AS reordered
FROM named
GROUP BY first_file, n_files
"""
