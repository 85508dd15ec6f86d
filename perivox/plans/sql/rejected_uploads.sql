-- uses: checked_files, checked_lines
SELECT file_path, line_no, reason, line AS rejected_line FROM checked_lines WHERE reason IS NOT NULL
UNION ALL
SELECT file_path, NULL, status, NULL FROM checked_files WHERE status IN ('unreadable', 'bad_header')
