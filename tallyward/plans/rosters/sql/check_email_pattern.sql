SELECT file_id, line_no, id, email FROM ${read_roster_csv}
WHERE email IS NULL OR NOT regexp_full_match(email, '[\pL\pN_.-]+@[\pL\pN_.-]+\.[\pL\pN_]+')
