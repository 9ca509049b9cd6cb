"""DuckDB SQL for deduplicating call records."""

DISTINCT_RECORDS = """
SELECT pkid, datetimeorigination, callingpartynumber, destdevicename, first_file, copies
FROM (
    SELECT * EXCLUDE (source_file), min(source_file) AS first_file, count(*) AS copies
    FROM call_records
    WHERE cdrrecordtype IS DISTINCT FROM 'INTEGER'
    GROUP BY ALL
)
"""
