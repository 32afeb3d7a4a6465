-- What became of the records of each delivered file.
SELECT file_name, count(ts) AS loaded_rows, count(reject_reason) AS rejected_rows,
       count(line_id) - count(ts) - count(reject_reason) AS bad_time_rows,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT file_name FROM call_file_lines)
LEFT JOIN (SELECT *, ${time_of_text} AS ts FROM ${ingest_call_files}) USING (file_name)
GROUP BY file_name
